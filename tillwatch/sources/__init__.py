"""Readers and writers for input tables, catalog tables and monthly CSV directories."""
