"""Card transaction monitoring on Spark: ingest, cleanse, label, validate and report."""

__version__ = "0.1.0"
