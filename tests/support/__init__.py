"""Test helpers: row builders, synthetic datasets and result comparison."""
