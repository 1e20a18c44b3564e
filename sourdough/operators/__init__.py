"""Reusable DataFrame operators: as-of and interval joins, line handling, the ledger fold."""
