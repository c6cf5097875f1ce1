"""Merchant rules and validation of payments against them."""
