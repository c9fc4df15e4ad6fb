"""Lossless export and import of a table as a single `;`-delimited UTF-8 file.

Null is an empty field and an empty string is `""`. Amounts are written as plain decimals at full
scale. Scientific notation, such as `0E-8`, is accepted on read because other tools produce it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode, regexp_extract_all

from tallyhouse.functions.fields import cast_field
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.schemas import Field, TableSpec
from tallyhouse.sources.files import Location, ManagedDir

_READ_OPTIONS = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "multiLine": True,
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    # By default `""` is also read as null. A Unicode noncharacter sentinel preserves empty strings.
    "nullValue": "\uffff",
}


def write_file(
    df: DataFrame, spec: TableSpec, folder: Location, file_name: str
) -> Location:
    """Write `df` with a header to a single file, replacing any existing file only once complete.

    Records are formatted in parallel; only the formatted text goes through the one task that a
    single output file requires.
    """
    header_df = create_literal_df(
        df.sparkSession, [(0, ";".join(spec.columns))], "part int, text string"
    )
    field_exprs = ", ".join(
        f"coalesce({_format_field_expr(field)}, '')" for field in spec.fields
    )
    records_df = header_df.union(df.selectExpr("1", f"concat_ws(';', {field_exprs})"))
    staging_dir = ManagedDir(folder, "_export-")
    try:
        records_df.repartition(1).sortWithinPartitions("part", "text").select(
            "text"
        ).write.text(staging_dir.path, compression="none")
        staging_dir.hand_over("part-*", folder / file_name)
    finally:
        staging_dir.discard()
    return folder / file_name


def read_file(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a file, matching columns by header name. Actions fail on the first malformed value."""
    raw_df = spark.read.options(**_READ_OPTIONS).csv(str(path))
    if missing_columns := [name for name in spec.columns if name not in raw_df.columns]:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    return raw_df.selectExpr(
        *(f"{_strict_cast_expr(f)} AS {f.name}" for f in spec.fields)
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a file's raw records as record_text and is_header, preserving quoted line breaks."""
    record_pattern = r'((?:[^"\n]++|"[^"]*+")++)\n'
    return (
        spark.read.text(str(path), wholetext=True)
        .select(posexplode(regexp_extract_all("value", lit(record_pattern))))
        .selectExpr("col AS record_text", "pos = 0 AS is_header")
    )


def _format_field_expr(field: Field) -> str:
    name = field.name
    if field.type == "string":
        quoted_expr = f"""concat('"', replace({name}, '"', '""'), '"')"""
        return (
            rf"""if({name} = '' OR {name} RLIKE r'[;"\r\n]', {quoted_expr}, {name})"""
        )
    # Unlike CAST, try_cast never uses scientific notation, regardless of the session's ANSI mode.
    return f"try_cast({name} AS string)"


def _strict_cast_expr(field: Field) -> str:
    name = field.name
    error_expr = f"raise_error(concat('{name} is not a valid {field.type}: ', {name}))"
    cast_expr = cast_field(name, field.type, exponents=True)
    return f"if({name} IS NULL, NULL, coalesce({cast_expr}, {error_expr}))"
