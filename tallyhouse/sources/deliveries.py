"""Read extract files from disk as numbered lines.

A delivery is a folder. Each extract in it is either a `<table>.csv` file, optionally compressed, or
a `<table>` or `extract_name=<table>` subfolder whose files are numbered in name order.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, expr

from tallyhouse.operators.frames import create_literal_df, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.scratch import ScratchDir
from tallyhouse.sources.dataset import BYTE_LINES
from tallyhouse.sources.extracts import ALL_EXTRACTS, ExtractSpec
from tallyhouse.sources.files import Location

_EXTRACT_GLOB = "{,extract_name=}%s{,.csv,.csv.gz,.csv.bz2}"
_BLOCK_KEY = ("delivery_no", "extract_name", "path", "block_start")


def read_deliveries(
    spark: SparkSession,
    folders: Sequence[str],
    scratch: ScratchDir,
    extracts: Sequence[ExtractSpec] = ALL_EXTRACTS,
    delivery_numbers: Sequence[int] | None = None,
) -> DataFrame:
    """Read the lines of each delivery folder, numbering deliveries by `delivery_numbers` or from 1.

    The lines are copied to `scratch`, so a file that changes later cannot affect a running load.
    """
    scans = [
        _read_raw_lines(source, delivery_no, extract)
        for delivery_no, folder in zip(delivery_numbers or count(1), folders)
        for extract in extracts
        for source in Location(spark, folder).glob(_EXTRACT_GLOB % extract.name)
    ]
    if not scans:
        return create_literal_df(spark, [], BYTE_LINES.ddl)
    return _add_line_numbers(scratch.store(union_all(scans)), scratch)


def _read_raw_lines(
    source: Location, delivery_no: int, extract: ExtractSpec
) -> DataFrame:
    """Read lines without decoding them. `serial` is consecutive within each block of a file."""
    return source.spark.read.text(source.path).selectExpr(
        f"{delivery_no}L AS delivery_no",
        f"'{extract.name}' AS extract_name",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block_start",
        "monotonically_increasing_id() AS serial",
        "CAST(value AS binary) AS line_bytes",
    )


def _add_line_numbers(lines_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Add file and line numbers, shuffling only per-block line counts. A large file spans many
    blocks, so a line number is its position in its block plus the line count of earlier blocks.
    """
    file_window = Window.partitionBy("delivery_no", "extract_name").orderBy("path")
    block_window = Window.partitionBy("delivery_no", "extract_name", "path").orderBy(
        "block_start"
    )
    block_offsets_df = (
        lines_df.groupBy(*_BLOCK_KEY)
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            *_BLOCK_KEY,
            dense_rank().over(file_window).cast("bigint").alias("file_no"),
            (F.sum("lines").over(block_window) - col("last_serial")).alias("shift"),
        )
    )
    joined_df = lookup_join(
        lines_df, scratch.store(block_offsets_df), _BLOCK_KEY, "inner"
    )
    return joined_df.withColumn("line_no", expr("serial + shift")).select(
        *BYTE_LINES.columns
    )
