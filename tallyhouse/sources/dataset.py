"""Readers for datasets: folders with one `<table>.parquet` file or directory per table.

In addition to the six detail tables, a dataset may contain extract lines pending ingestion and run
logs in the current and legacy schemas.
"""

from __future__ import annotations

import posixpath
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse import schemas
from tallyhouse.operators.frames import union_all
from tallyhouse.schemas import LINEAGE_FIELDS, TableSpec, required
from tallyhouse.sources.files import Location

TEXT_LINES = TableSpec(
    "inbox", "extract_lines", (*LINEAGE_FIELDS, required("line_text", "string"))
)
BYTE_LINES = TableSpec(
    "inbox", "refdata_lines", (*LINEAGE_FIELDS, required("line_bytes", "binary"))
)
RUN_LOG = replace(schemas.LOG, name="etl_log")
LEGACY_RUN_LOG = replace(schemas.LEGACY_LOG, name="etl_log_old")

# Large extracts arrive as text. Small ones, whose encodings vary, arrive as bytes.
_TEXT_EXTRACT_NAMES = (
    schemas.SNAPSHOTS.name,
    schemas.POSTINGS.name,
    schemas.ACCOUNTS.name,
)
_BINARY_EXTRACT_NAMES = (
    schemas.CURRENCIES.name,
    schemas.RATES.name,
    schemas.CHART_OF_ACCOUNTS.name,
)


def table_path(folder: str, spec: TableSpec) -> str:
    return posixpath.join(str(folder), f"{spec.name}.parquet")


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.ddl).parquet(table_path(folder, spec))


def stream_table(
    spark: SparkSession, folder: str, spec: TableSpec, max_batch_bytes: int = 2**36
) -> DataFrame:
    """Read a table as a file stream, with a soft limit of `max_batch_bytes` per micro-batch."""
    path = table_path(folder, spec)
    if not Location(spark, path).is_folder():
        # File streams require a directory or glob, so match a single file with a glob pattern.
        path = posixpath.join(str(folder), f"{spec.name}.{{parquet}}")
    reader = spark.readStream.schema(spec.ddl).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(path).select(spec.columns)


def as_raw_lines(text_lines: DataFrame) -> DataFrame:
    """Convert `line_text` to the binary `line_bytes` column that the loaders expect."""
    return text_lines.selectExpr(
        "* EXCEPT (line_text)", "CAST(line_text AS binary) AS line_bytes"
    )


def read_pending_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines of all pending deliveries.

    Lines in the wrong inbox table get the extract name `misplaced`. Loaders skip them, but their
    delivery is still detected.
    """
    text_lines = as_raw_lines(read_table(spark, folder, TEXT_LINES))
    byte_lines = read_table(spark, folder, BYTE_LINES)
    dfs = []
    for lines, invalid_names in (
        (text_lines, _BINARY_EXTRACT_NAMES),
        (byte_lines, _TEXT_EXTRACT_NAMES),
    ):
        is_misplaced = col("extract_name").isin(*invalid_names)
        misplaced_lines = lines.filter(is_misplaced).withColumn(
            "extract_name", lit("misplaced")
        )
        dfs += [lines.filter(~is_misplaced), misplaced_lines]
    return union_all(dfs)
