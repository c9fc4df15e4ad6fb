"""Helpers for keying, filtering and sampling document tables.

Input columns are nested in a single struct so their names cannot collide with internal columns.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    length,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    struct,
    try_element_at,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.scratch import ScratchDir, materialize

_SAMPLE_HASH_BUCKETS = 2**40


def coalesce_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select the given columns as `id` and `text`, replacing null text with an empty string."""
    return documents.select(
        col(id_column).alias("id"), coalesce_empty(text_column).alias("text")
    )


def with_document_key(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Nest each document in a `row` struct, alongside its `text` and a `key` that sorts by id.

    The key includes a hash of the text to distinguish documents with null or duplicate ids.
    """
    text = coalesce_empty(text_column)
    key = struct(col(id_column).alias("id"), xxhash64(text).alias("text_hash"))
    return documents.select(
        struct("*").alias("row"), key.alias("key"), text.alias("text")
    )


def exclude_keys(keyed_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join the output of `with_document_key` with `keys` and restore the original columns."""
    return lookup_join(
        keyed_df, materialize(keys.distinct()), ["key"], "left_anti"
    ).select("row.*")


def select_retained_documents(keyed_df: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents flagged for retention, deduplicated by key.

    `keyed_df` comes from `with_document_key`; `keep_flags` has `key` and `wins` for every row.
    """
    key_stats = keep_flags.groupBy("key").agg(
        bool_or("wins").alias("wins"), F.count("*").alias("n")
    )
    affected_keys, num_keys_to_dedup = ScratchDir(keyed_df.sparkSession).store_measured(
        key_stats.filter("n > 1 OR NOT wins"), count_if("wins")
    )
    retained_df = lookup_join(
        keyed_df, affected_keys.select("key"), ["key"], "left_anti"
    )
    if num_keys_to_dedup:
        duplicates = lookup_join(
            keyed_df, affected_keys.filter("wins").select("key"), ["key"], "left_semi"
        )
        retained_df = retained_df.unionByName(duplicates.dropDuplicates(["key"]))
    return retained_df.select("row.*")


@dataclass(frozen=True)
class SampleLimits:
    """Maximum rows and characters in a training sample, split evenly across labels.

    Texts are never truncated, so each label's last text may exceed its character budget.
    """

    rows: int
    characters: int


def collect_labelled_sample(examples: DataFrame, limits: SampleLimits) -> pa.Table:
    """Collect a stratified sample of distinct rows with a non-null `label`.

    Rows are sampled by the hash of `text`, so the result is independent of partitioning.
    """
    examples = examples.filter("label IS NOT NULL")
    counts = examples.groupBy("label").count().take(limits.rows + 1)
    if len(counts) > limits.rows:
        raise ValueError(f"a sample of {limits.rows} rows cannot hold all the labels")
    if not counts:
        return examples.limit(0).toArrow()
    rows_per_label = limits.rows // len(counts)
    chars_per_label = limits.characters // len(counts)
    # Downsample to a few times the row quota first to keep each label's sort small.
    cutoffs = map_from_arrays(
        lit([label for label, _ in counts]),
        lit(
            [
                _SAMPLE_HASH_BUCKETS * min((4 * rows_per_label + 64) / count, 1.0)
                for _, count in counts
            ]
        ),
    )
    candidates = (
        examples.withColumn("draw", pmod(xxhash64("text"), lit(_SAMPLE_HASH_BUCKETS)))
        .filter(col("draw") < try_element_at(cutoffs, "label"))
        .distinct()
    )
    label_window = Window.partitionBy("label").orderBy("draw", "text")
    preceding_chars = F.sum(length("text")).over(label_window) - length("text")
    within_limits = (row_number().over(label_window) <= rows_per_label) & (
        preceding_chars < chars_per_label
    )
    sample = candidates.withColumn("fits", within_limits).filter("fits").toArrow()
    return sample.sort_by([("draw", "ascending"), ("label", "ascending")]).select(
        examples.columns
    )
