"""Models trained on transaction history: scores, segments, categories, volumes and candidate rules."""
