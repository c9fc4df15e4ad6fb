"""Column expressions derived from account number, account type and currency code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, regexp_extract, substring

# The two account types are Cyrillic capitals (U+0410, U+041F). A Latin "A" is an unknown type.
ASSET = "А"
LIABILITY = "П"

# The ruble's numeric currency codes, before and after its redenomination.
RUBLE_CODES = ("810", "643")

# The two sides of a posting, spelled as in column names.
SIDES = ("credit", "debet")


def debit_sign(type_col: str = "char_type") -> Column:
    """Return a debit's effect on the balance: 1 for assets, -1 for liabilities, otherwise null."""
    return expr(
        f"CASE {type_col} WHEN '{ASSET}' THEN 1BD WHEN '{LIABILITY}' THEN -1BD END"
    )


def is_ruble(
    currency_col: str = "currency_code", codes: Sequence[str] = RUBLE_CODES
) -> Column:
    return col(currency_col).isin(*codes)


def ledger_account_prefix(account_number_col: str = "account_number") -> Column:
    """Return the ledger account as a string: the first five characters of the account number."""
    return substring(account_number_col, 1, 5)


def ledger_account_key(account_number_col: str = "account_number") -> Column:
    """Return the chart of accounts join key, or null unless the number starts with five digits."""
    return regexp_extract(account_number_col, r"\A[0-9]{5}", 0).try_cast("bigint")
