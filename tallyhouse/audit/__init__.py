"""Data-quality checks, reconciliations and audit screens."""
