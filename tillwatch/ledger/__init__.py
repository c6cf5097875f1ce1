"""Account balances: row-level and continuity checks, ledger replay and statements."""
