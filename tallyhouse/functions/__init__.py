"""Column expressions for monetary amounts, account attributes and extract field parsing."""
