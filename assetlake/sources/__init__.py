"""Readers for landed exports and the layer tables of the lake."""
