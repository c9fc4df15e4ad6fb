"""Specifications for the six extract types, and parsing of their lines into typed rows.

The input is a DataFrame of delivery_no, extract_name, file_no, line_no and line_bytes. An extract
consists of all lines with the same delivery and name, and may span several files. Line 1 of each
file is its header: the target's column names in upper case, in any order, with extras allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, when

from tallyhouse import schemas
from tallyhouse.functions import fields
from tallyhouse.operators.joins import fits_broadcast, lookup_join
from tallyhouse.operators.scratch import materialize
from tallyhouse.schemas import Field, TableSpec

FILE_KEY = ("delivery_no", "extract_name", "file_no")
LINEAGE_COLUMNS = (*FILE_KEY, "line_no")
FILE_ORDER = ("delivery_no", "file_no", "line_no")


@dataclass(frozen=True)
class ExtractSpec:
    """The file format and load behavior for one detail table.

    updated: the columns that an upsert updates for an existing key. A table without a key is
        fully overwritten.
    carried: the columns present in the files, if only a subset of the table's.
    truncated: string columns that are truncated to their maximum length instead of being rejected.
    lenient: date columns whose invalid values become null instead of being rejected.
    """

    table: TableSpec
    updated: tuple[str, ...] = ()
    date_format: str = fields.ISO_DATE
    encoding: str = fields.UTF_8
    carried: tuple[str, ...] = ()
    truncated: tuple[str, ...] = ()
    lenient: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def fields(self) -> list[Field]:
        return [
            f for f in self.table.fields if not self.carried or f.name in self.carried
        ]

    def own(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.filter(f"extract_name = '{self.name}'")


_CHART_ATTRIBUTES = (
    "chapter",
    "chapter_name",
    "section_number",
    "section_name",
    "subsection_name",
    "ledger1_account",
    "ledger1_account_name",
    "ledger_account_name",
    "characteristic",
    "end_date",
)

SNAPSHOTS = ExtractSpec(
    schemas.SNAPSHOTS, updated=("balance_out",), date_format="d.M.yyyy"
)
POSTINGS = ExtractSpec(schemas.POSTINGS, date_format="d-M-yyyy")
ACCOUNTS = ExtractSpec(
    schemas.ACCOUNTS,
    updated=("account_number", "char_type", "currency_rk", "currency_code"),
)
CURRENCIES = ExtractSpec(
    schemas.CURRENCIES,
    updated=("currency_code", "code_iso_char"),
    encoding=fields.WINDOWS_1252,
    truncated=("currency_code", "code_iso_char"),
)
RATES = ExtractSpec(schemas.RATES, updated=("reduced_cource", "code_iso_num"))
CHART = ExtractSpec(
    schemas.CHART_OF_ACCOUNTS,
    updated=_CHART_ATTRIBUTES,
    carried=schemas.CHART_OF_ACCOUNTS.key + _CHART_ATTRIBUTES,
    lenient=("end_date",),
)

# Listed in load order.
ALL_EXTRACTS = (SNAPSHOTS, POSTINGS, ACCOUNTS, CURRENCIES, RATES, CHART)


def split_lines(
    lines_df: DataFrame,
    encoding: str = fields.UTF_8,
    header_exprs: tuple[str, ...] = ("header",),
) -> DataFrame:
    """Decode data lines to `text`, split them into `fields` and join their file's header metadata.

    `text` is null for undecodable bytes; `fields` is also null for malformed quoting.
    `header_exprs` are SQL expressions over `header`, the array of column names. They are evaluated
    once per file, and are null if its header is missing or unparseable.
    """
    split_df = (
        lines_df.selectExpr(
            "*", f"{fields.decode_bytes('line_bytes', encoding)} AS text"
        )
        .filter("length(line_bytes) > 0" if encoding == fields.UTF_8 else "text <> ''")
        .selectExpr("*", f"{fields.split_fields('text')} AS fields")
    )
    headers_df = (
        split_df.filter("line_no = 1")
        .selectExpr(
            *FILE_KEY,
            f"transform(fields, name -> {fields.unquote_field('name')}) AS header",
        )
        .selectExpr(*FILE_KEY, *header_exprs)
    )
    if not fits_broadcast(headers_df):
        # Spark estimates the headers at the size of the full input until they are materialized.
        headers_df = materialize(headers_df)
    return lookup_join(
        split_df.filter("line_no <> 1"), headers_df, FILE_KEY, keys_from=lines_df
    )


def parse(lines_df: DataFrame, extract: ExtractSpec) -> DataFrame:
    """Parse each data line of this extract type into lineage columns, typed columns and `reason`.

    `reason` is null for a valid line. Otherwise it is the first failed check among 'encoding',
    'layout', 'missing', 'date', 'number' and 'length', and `line_bytes` holds the raw line.
    """
    names = [field.name for field in extract.fields]
    position_exprs = [
        f"CAST(array_position(header, '{n.upper()}') AS int) AS {n}_place"
        for n in names
    ]
    has_all_columns = " AND ".join(
        f"array_contains(header, '{name.upper()}')" for name in names
    )
    width_expr = f"if({has_all_columns}, size(header), NULL) AS width"
    # `explode` blocks predicate pushdown. Without it, a filter on `reason` would
    # split the line again for every field reference.
    reason = explode(array(expr(_reject_reason_expr(extract))))
    return (
        split_lines(
            extract.own(lines_df), extract.encoding, (width_expr, *position_exprs)
        )
        .selectExpr(
            "*", *(f"get(fields, {name}_place - 1) AS {name}_field" for name in names)
        )
        .selectExpr(
            "*",
            *(
                f"{fields.unquote_field(f'{name}_field')} AS {name}_text"
                for name in names
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{_cast_field_expr(field, extract)} AS {field.name}"
                for field in extract.fields
            ),
        )
        .withColumn("reason", reason)
        .selectExpr(
            *LINEAGE_COLUMNS,
            *names,
            "reason",
            "nvl2(reason, line_bytes, NULL) AS line_bytes",
        )
    )


def sound(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL").drop("reason", "line_bytes")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL").select(*schemas.QUARANTINE.columns)


def nullify_lines(parsed_df: DataFrame, condition: Column) -> DataFrame:
    """Null all but `delivery_no` in matching valid lines, saving space while keeping row counts."""
    keep_values = ~condition | col("reason").isNotNull()
    names = (
        name for name in parsed_df.columns if name not in ("delivery_no", "reason")
    )
    return parsed_df.withColumns({name: when(keep_values, col(name)) for name in names})


def _cast_field_expr(field: Field, extract: ExtractSpec) -> str:
    if field.name in extract.truncated:
        return f"left({field.name}_text, {field.max_length})"
    return fields.cast_field(f"{field.name}_text", field.type, extract.date_format)


def _reject_reason_expr(extract: ExtractSpec) -> str:
    checks = {
        "encoding": ["text IS NULL"],
        "layout": ["fields IS NULL", "width IS NULL", "size(fields) > width"],
        "missing": [
            f"{field.name}_text IS NULL" for field in extract.fields if field.required
        ],
        "date": [],
        "number": [],
        "length": [
            f"length({f.name}) > {f.max_length}" for f in extract.fields if f.max_length
        ],
    }
    for field in extract.fields:
        if field.type != "string" and field.name not in extract.lenient:
            cast_failed = f"({field.name}_text IS NOT NULL AND {field.name} IS NULL)"
            checks["date" if field.type == "date" else "number"].append(cast_failed)
    cases = (
        f"WHEN {' OR '.join(conditions)} THEN '{reason}'"
        for reason, conditions in checks.items()
        if conditions
    )
    return f"CASE {' '.join(cases)} END"
