"""Data quality rules, cross-table checks and the quality gate that aggregates their results."""
