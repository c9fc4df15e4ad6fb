"""Read-only reports on accounts, balances, activity and the run log."""
