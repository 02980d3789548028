"""Aggregates for dashboards. Amounts are never summed across currencies."""
