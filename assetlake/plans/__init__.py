"""The charging-network tables, the layers, the refresh runs and the reports."""
