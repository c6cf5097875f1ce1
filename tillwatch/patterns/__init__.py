"""Detect complete suspicious patterns that the rules label only partially or miss entirely."""
