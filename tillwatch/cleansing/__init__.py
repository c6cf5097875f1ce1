"""Conversions between the raw feed format and typed, standardised transactions."""
