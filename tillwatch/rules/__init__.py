"""Fraud and monitoring rules, the labels they assign, and rule tuning tools."""
