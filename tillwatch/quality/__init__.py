"""Data quality checks: profiling, duplicate keys, date coverage, currency validation and layer reconciliation."""
