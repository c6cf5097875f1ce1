"""Account master data and transaction activity for known and external accounts."""
