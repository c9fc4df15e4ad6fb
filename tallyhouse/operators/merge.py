"""Upserts implemented as a single aggregation, equivalent to applying the changes in order."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import fits_broadcast, lookup_join


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    update_cols: Collection[str],
    order: Sequence[str],
) -> DataFrame:
    """Insert new keys from `changes`; for existing keys, overwrite only `update_cols`.

    `order` names the columns that sequence `changes`. Target columns missing from `changes` keep
    their values and are null for new keys. If the set of changed keys is small enough to
    broadcast, unchanged target rows pass through without being sorted or shuffled.
    """

    def apply_changes(df: DataFrame) -> DataFrame:
        history = union_all([df, changes]).select(*target.columns, *order)
        return collapse_history(history, key_cols, update_cols, order)

    changed_keys = changes.select(*key_cols).distinct()
    if not fits_broadcast(changed_keys):
        return apply_changes(target)
    unchanged = lookup_join(target, changed_keys, key_cols, "left_anti")
    return apply_changes(
        lookup_join(target, changed_keys, key_cols, "left_semi")
    ).unionByName(unchanged)


def collapse_history(
    history: DataFrame,
    key_cols: Sequence[str],
    update_cols: Collection[str],
    order: Sequence[str],
) -> DataFrame:
    """Deduplicate by key, taking `update_cols` from the last row and other columns from the first.

    Null values are preserved, and rows with null `order` columns sort first. Partial aggregation
    runs before the shuffle, so even a key with millions of duplicates does not cause skew.
    """
    output_cols = [name for name in history.columns if name not in order]
    insert_only_cols = [
        name for name in output_cols if name not in key_cols and name not in update_cols
    ]
    aggregated = history.groupBy(*key_cols).agg(
        F.min(struct(*order, *insert_only_cols)).alias("_first"),
        F.max(struct(*order, *update_cols)).alias("_last"),
    )
    field_paths = {name: f"_first.{name}" for name in insert_only_cols} | {
        name: f"_last.{name}" for name in update_cols
    }
    return aggregated.select(*(field_paths.get(name, name) for name in output_cols))
