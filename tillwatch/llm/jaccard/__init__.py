"""Exact near-duplicate detection by the Jaccard similarity of word shingles."""
