"""Pre-load duplicate key checks and column profiling for extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tallyhouse.functions.fields import unquote_field
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.extracts import (
    ALL_EXTRACTS,
    LINEAGE_COLUMNS,
    ExtractSpec,
    parse,
    sound,
    split_lines,
)

_EXTRACT_KEY_COLUMNS = ("delivery_no", "extract_name")


def find_duplicate_keys(
    lines: DataFrame, extracts: Sequence[ExtractSpec] = ALL_EXTRACTS
) -> DataFrame:
    """Return duplicate keys among each extract's valid lines, with each key's last occurrence."""

    def select_keys(extract: ExtractSpec) -> DataFrame:
        key_exprs = (
            f"{field.name} AS {'key_date' if field.type == 'date' else 'key_id'}"
            for field in extract.fields
            if field.name in extract.table.key
        )
        return sound(parse(lines, extract)).selectExpr(*LINEAGE_COLUMNS, *key_exprs)

    return (
        union_all(select_keys(extract) for extract in extracts if extract.table.key)
        .groupBy(*_EXTRACT_KEY_COLUMNS, "key_id", "key_date")
        .agg(
            count("*").alias("line_count"),
            expr(
                "max(struct(file_no AS last_file_no, line_no AS last_line_no)) AS last"
            ),
        )
        .filter("line_count > 1")
        .selectExpr("* EXCEPT (last)", "last.*")
    )


def profile_columns(
    lines: DataFrame, extracts: Sequence[ExtractSpec] = ALL_EXTRACTS
) -> DataFrame:
    """Compute empty count, distinct count and min/max length per column in each extract's headers.

    Lines that cannot be matched to a header are excluded; other invalid lines are included.
    """

    def split_lines_for_encoding(encoding: str) -> DataFrame:
        extract_names = [
            extract.name for extract in extracts if extract.encoding == encoding
        ]
        return split_lines(
            lines.filter(col("extract_name").isin(extract_names)), encoding
        )

    usable_header = "if(array_size(fields) <= array_size(header), header, NULL)"
    cells = (
        union_all(
            map(
                split_lines_for_encoding,
                sorted({extract.encoding for extract in extracts}),
            )
        )
        .selectExpr("*", f"posexplode({usable_header}) AS (place, column_name)")
        .filter("array_position(header, column_name) = place + 1")
        .selectExpr(*_EXTRACT_KEY_COLUMNS, "column_name", "get(fields, place) AS field")
    )
    return (
        cells.groupBy(
            *_EXTRACT_KEY_COLUMNS,
            "column_name",
            expr(unquote_field("field")).alias("value"),
        )
        .count()
        .groupBy(*_EXTRACT_KEY_COLUMNS, "column_name")
        .agg(
            F.sum("count").alias("line_count"),
            expr("sum(if(value IS NULL, count, 0)) AS empty_count"),
            count("value").alias("distinct_count"),
            expr("min(length(value)) AS min_length"),
            expr("max(length(value)) AS max_length"),
        )
    )
