"""Warehouse table schemas: columns, keys, constraints and partition columns.

`_rk` marks a surrogate key. The spellings `debet` and `cource` come from the bank's extracts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

MONEY = "decimal(23,8)"
RATE = "decimal(14,8)"
TOTAL = "decimal(38,8)"


@dataclass(frozen=True)
class Field:
    """A column definition. `max_length` counts characters, not bytes."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Rows are partitioned by `slice_by` and overwritten per partition."""

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    slice_by: str | None = None

    @property
    def full_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


def required(name: str, data_type: str) -> Field:
    return Field(name, data_type, required=True)


def text(name: str, max_length: int, required: bool = False) -> Field:
    return Field(name, "string", required, max_length)


def optional(data_type: str, *names: str) -> tuple[Field, ...]:
    return tuple(Field(name, data_type) for name in names)


SNAPSHOTS = TableSpec(
    "ds",
    "ft_balance_f",
    (
        required("on_date", "date"),
        required("account_rk", "bigint"),
        Field("currency_rk", "bigint"),
        Field("balance_out", MONEY),
    ),
    key=("on_date", "account_rk"),
    slice_by="on_date",
)

POSTINGS = TableSpec(
    "ds",
    "ft_posting_f",
    (
        required("oper_date", "date"),
        required("credit_account_rk", "bigint"),
        required("debet_account_rk", "bigint"),
        *optional(MONEY, "credit_amount", "debet_amount"),
    ),
    slice_by="oper_date",
)

ACCOUNTS = TableSpec(
    "ds",
    "md_account_d",
    (
        required("data_actual_date", "date"),
        required("data_actual_end_date", "date"),
        required("account_rk", "bigint"),
        text("account_number", 20, required=True),
        text("char_type", 1, required=True),
        required("currency_rk", "bigint"),
        text("currency_code", 3, required=True),
    ),
    key=("account_rk", "data_actual_date"),
)

CURRENCIES = TableSpec(
    "ds",
    "md_currency_d",
    (
        required("currency_rk", "bigint"),
        required("data_actual_date", "date"),
        Field("data_actual_end_date", "date"),
        text("currency_code", 3),
        text("code_iso_char", 3),
    ),
    key=("currency_rk", "data_actual_date"),
)

RATES = TableSpec(
    "ds",
    "md_exchange_rate_d",
    (
        required("data_actual_date", "date"),
        Field("data_actual_end_date", "date"),
        required("currency_rk", "bigint"),
        Field("reduced_cource", RATE),
        text("code_iso_num", 3),
    ),
    key=("currency_rk", "data_actual_date"),
)

CHART_OF_ACCOUNTS = TableSpec(
    "ds",
    "md_ledger_account_s",
    (
        text("chapter", 1),
        text("chapter_name", 16),
        Field("section_number", "int"),
        text("section_name", 22),
        text("subsection_name", 21),
        Field("ledger1_account", "int"),
        text("ledger1_account_name", 47),
        required("ledger_account", "bigint"),
        text("ledger_account_name", 153),
        text("characteristic", 1),
        *optional("int", "is_resident", "is_reserve", "is_reserved", "is_loan"),
        *optional("int", "is_reserved_assets", "is_overdue", "is_interest"),
        text("pair_account", 5),
        required("start_date", "date"),
        Field("end_date", "date"),
        Field("is_rub_only", "int"),
        text("min_term", 1),
        text("min_term_measure", 1),
        text("max_term", 1),
        text("max_term_measure", 1),
        text("ledger_acc_full_name_translit", 1),
        text("is_revaluation", 1),
        text("is_correct", 1),
    ),
    key=("ledger_account", "start_date"),
)

TURNOVER = TableSpec(
    "dm",
    "dm_account_turnover_f",
    (
        required("on_date", "date"),
        required("account_rk", "bigint"),
        *optional(
            MONEY,
            "credit_amount",
            "credit_amount_rub",
            "debet_amount",
            "debet_amount_rub",
        ),
    ),
    key=("on_date", "account_rk"),
    slice_by="on_date",
)

BALANCES = TableSpec(
    "dm",
    "dm_account_balance_f",
    (
        required("on_date", "date"),
        required("account_rk", "bigint"),
        *optional(MONEY, "balance_out", "balance_out_rub"),
    ),
    key=("on_date", "account_rk"),
    slice_by="on_date",
)

# Each measure is reported in rubles for ruble accounts, foreign-currency accounts and all accounts.
REPORT_MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
REPORT_AMOUNTS = tuple(
    f"{measure}_{suffix}"
    for measure in REPORT_MEASURES
    for suffix in ("rub", "val", "total")
)

# Form 101 reserves an empty `r_` column after every amount except the last. A reporting period is
# always one month, so `to_date` uniquely identifies it.
REPORT = TableSpec(
    "dm",
    "dm_f101_round_f",
    (
        *optional("date", "from_date", "to_date"),
        text("chapter", 1),
        text("ledger_account", 5),
        text("characteristic", 1),
        *(
            Field(prefix + name, MONEY)
            for name in REPORT_AMOUNTS[:-1]
            for prefix in ("", "r_")
        ),
        Field(REPORT_AMOUNTS[-1], MONEY),
    ),
    key=("from_date", "to_date", "ledger_account", "characteristic"),
    slice_by="to_date",
)

REPORT_COPY = replace(REPORT, name="dm_f101_round_f_v2", slice_by=None)

_RUN_FIELDS = (
    required("log_id", "bigint"),
    required("start_time", "timestamp_ntz"),
    Field("end_time", "timestamp_ntz"),
    Field("records_count", "bigint"),
    text("status", 50),
)

LOG = TableSpec(
    "logs",
    "logs",
    (
        *_RUN_FIELDS,
        Field("message", "string"),
        text("table_name", 50),
        text("method", 50),
    ),
)

LEGACY_LOG = replace(LOG, fields=(*_RUN_FIELDS, Field("error_message", "string")))

# Lineage columns that identify the source of each extract line.
LINEAGE_FIELDS = (
    required("delivery_no", "bigint"),
    required("extract_name", "string"),
    required("file_no", "bigint"),
    required("line_no", "bigint"),
)

REFUSED_ROWS = TableSpec(
    "quarantine",
    "refused_rows",
    (
        required("table_name", "string"),
        required("refused_at", "timestamp_ntz"),
        required("rule", "string"),
        required("row_json", "string"),
    ),
)

QUARANTINE = TableSpec(
    "quarantine",
    "rejected_lines",
    (*LINEAGE_FIELDS, required("line_bytes", "binary"), required("reason", "string")),
    key=tuple(field.name for field in LINEAGE_FIELDS),
    slice_by="delivery_no",
)

DETAIL_TABLES = (SNAPSHOTS, POSTINGS, ACCOUNTS, CURRENCIES, RATES, CHART_OF_ACCOUNTS)
MARTS = (TURNOVER, BALANCES, REPORT, REPORT_COPY)
WAREHOUSE_TABLES = (*DETAIL_TABLES, LOG, *MARTS)
TABLES_BY_NAME = {
    spec.name: spec for spec in (*WAREHOUSE_TABLES, QUARANTINE, REFUSED_ROWS)
}
