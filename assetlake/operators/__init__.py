"""Reusable DataFrame -> DataFrame steps.  Each takes column names and rules as
arguments; the charging-network constants live in ``assetlake.plans.rules``."""
