"""Web archive support: legacy ARC parsing, ARC-to-WARC conversion, and WARC reading and writing."""
