"""Reusable DataFrame operators: aggregation, packing, reconciliation, profiles, quality."""
