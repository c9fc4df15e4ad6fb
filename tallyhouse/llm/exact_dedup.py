"""Exact deduplication that avoids skew by separating heavy hitters before shuffling by digest.

A Misra-Gries summary finds candidate heavy hitters. These are counted exactly, and the row to keep
for each confirmed heavy hitter is broadcast. All remaining groups are then known to be small and go
through a regular shuffle. Everything here is DataFrame code that runs in the JVM.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    nth_value,
    sha2,
    struct,
    unhex,
)

from tallyhouse.llm.documents import (
    select_id_and_text,
    with_document_key,
    select_retained_documents,
)
from tallyhouse.operators.frames import get_shuffle_partitions
from tallyhouse.operators.scratch import ScratchDir

_FEWEST_COUNTERS, _MOST_COUNTERS = 1024, 65536
_FAN_IN = 64


def flag_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int | None = None,
) -> DataFrame:
    """Return the id, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Among identical texts, the row with the largest id is kept. Null text is treated as empty, and
    null ids sort lowest. Rows with the same id and text are all counted, and only one is kept.
    Texts may be any length, other columns are ignored, and empty input produces empty output.

    `counters` limits the size of the summary and the broadcast. The default is large enough that no
    shuffled group exceeds a quarter of an average partition.
    """
    heavy_hitters, digests = _find_heavy_hitters(
        select_id_and_text(documents, id_column, text_column), counters
    )
    resolved_df = digests.join(broadcast(heavy_hitters), "digest").unionByName(
        _resolve_infrequent_digests(digests, heavy_hitters)
    )
    return resolved_df.select(
        col("id").alias(id_column),
        col("winner.id").alias("keep_id"),
        "group_size",
        expr("serial = winner.serial AS kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int | None = None,
) -> DataFrame:
    """Return the rows `flag_exact_duplicates` keeps, with all input columns regardless of name."""
    keyed_df = with_document_key(documents, id_column, text_column)
    heavy_hitters, digests = _find_heavy_hitters(
        select_id_and_text(keyed_df, "key", "text"), counters
    )
    is_duplicate = (_digest("text") == col("digest")) & expr("key <> winner.id")
    candidates = keyed_df.join(broadcast(heavy_hitters), is_duplicate, "left_anti")
    heavy_hitter_winners = digests.join(broadcast(heavy_hitters), "digest").filter(
        "id = winner.id"
    )
    resolved_df = heavy_hitter_winners.unionByName(
        _resolve_infrequent_digests(digests, heavy_hitters)
    )
    return select_retained_documents(
        candidates, resolved_df.selectExpr("id AS key", "id = winner.id AS wins")
    )


def misra_gries(digests: DataFrame, row_count: int, counters: int) -> DataFrame:
    """Return at most `counters` digests, each with a `weight` that underestimates its count by at
    most row_count / (counters + 1). Any digest more frequent than that is always included.

    Each of the `row_count` rows, identified by `serial`, starts as its own summary. Summaries are
    merged by summing their weights and subtracting the (counters + 1)-th largest from all of them
    (Agarwal et al., "Mergeable summaries", 2012). A tree reduction bounds the size of each merge.
    """
    num_groups = max(ceil(row_count / (_FAN_IN * counters)), 1)
    summary = digests.selectExpr(
        "digest", "1L AS weight", f"pmod(xxhash64(serial), {num_groups}) AS merge"
    )
    weight_window = Window.partitionBy("merge").orderBy(desc("weight"))
    unbounded_window = weight_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = coalesce(
        nth_value("weight", counters + 1).over(unbounded_window), lit(0)
    )
    while True:
        summary = (
            summary.repartition("merge")
            .groupBy("merge", "digest")
            .agg(F.sum("weight").alias("weight"))
            .withColumn("weight", col("weight") - decrement)
            .filter("weight > 0")
        )
        if num_groups == 1:
            return summary.drop("merge")
        summary = summary.withColumn("merge", expr(f"merge div {_FAN_IN}"))
        num_groups = ceil(num_groups / _FAN_IN)


def _digest(text_column: str) -> Column:
    return unhex(sha2(text_column, 256))


def _find_heavy_hitters(
    texts: DataFrame, counters: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return the verified heavy hitters with `winner` and `group_size`, and every row's digest."""
    if counters is None:
        counters = min(
            max(4 * get_shuffle_partitions(texts), _FEWEST_COUNTERS), _MOST_COUNTERS
        )
    if not 0 < counters <= _MOST_COUNTERS:
        raise ValueError(f"counters must be between 1 and {_MOST_COUNTERS}")
    scratch = ScratchDir(texts.sparkSession)
    row_id = monotonically_increasing_id().alias("serial")
    digests, row_count = scratch.store_measured(
        texts.select("id", _digest("text").alias("digest"), row_id), count("*")
    )
    heavy_hitters = (
        digests.join(
            broadcast(misra_gries(digests, row_count, counters)), "digest", "left_semi"
        )
        .groupBy("digest")
        .agg(
            F.max(struct("id", "serial")).alias("winner"),
            count("*").alias("group_size"),
        )
        .filter(col("group_size") > max(row_count // (counters + 1), 1))
    )
    return scratch.store(heavy_hitters), digests


def _resolve_infrequent_digests(
    digests: DataFrame, heavy_hitters: DataFrame
) -> DataFrame:
    """Return the rows whose digest is not a heavy hitter, with their `winner` and `group_size`."""
    digest_window = Window.partitionBy("digest")
    return digests.join(broadcast(heavy_hitters), "digest", "left_anti").withColumns(
        {
            "winner": F.max(struct("id", "serial")).over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
