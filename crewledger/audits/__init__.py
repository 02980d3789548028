"""Audits for actionable issues: problems hidden by the reporting tables and inconsistencies between sources."""
