"""Running totals and exact ranks over groups too large for one task.

A window function processes each group in a single task. These operators split the sorted rows
into evenly sized chunks instead, so they scale to groups of any size, including the whole table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import DecimalType

from tallyhouse.functions.money import SUM_TYPE, coalesce_zero
from tallyhouse.operators.frames import get_shuffle_partitions
from tallyhouse.operators.joins import HotKeys, lookup_join
from tallyhouse.operators.scratch import materialize
from tallyhouse.operators.sizing import estimate_task_count

_ROWS_PER_CHUNK = 2**17


def running(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add cumulative `sums` and `maxima` per group, sorted by `order`, including the current row.

    Sums support counts and amounts and treat null as 0; summing `lit(1)` gives row numbers. Ties
    in `order` are broken arbitrarily.
    """
    sums, maxima = dict(sums or {}), dict(maxima or {})
    # An explicit count stops Spark from coalescing partitions of highly compressible duplicates.
    num_partitions = estimate_task_count(rows) or get_shuffle_partitions(rows)
    # The input partition ID breaks ties, so even duplicate rows spread over several tasks. Range
    # boundaries are sampled, so materialize to give both consumers below the same chunks.
    chunks = materialize(
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(num_partitions, *group_cols, *order, "_origin")
        .sortWithinPartitions(*group_cols, *order)
        .select(*rows.columns, monotonically_increasing_id().alias("_position"))
    ).selectExpr("*", f"_position div {_ROWS_PER_CHUNK} AS _chunk")
    chunk_keys = ["_chunk", *group_cols]
    repartitioned = chunks.repartition(num_partitions, "_chunk")
    partials = running_in_small_groups(
        repartitioned, chunk_keys, ["_position"], sums, maxima
    )

    agg_inputs = chunks.withColumns(sums | maxima)
    offsets = materialize(
        _compute_chunk_offsets(agg_inputs, group_cols, list(sums), list(maxima))
    )
    final_exprs = {name: greatest(name, f"_carried.{name}") for name in maxima}
    for name in sums:
        type_ = partials.schema[name].dataType
        final_exprs[name] = (
            col(name) + coalesce_zero(f"_carried.{name}").cast(type_)
        ).cast(type_)
    joined = lookup_join(
        partials, offsets, chunk_keys, keys_from=chunks, nulls_match=True
    )
    return joined.withColumns(final_exprs).drop("_position", "_chunk", "_carried")


def running_in_mixed_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute `running` for many small groups and a few hot keys, chunking only the hot keys.

    Small groups are shuffled once and not materialized, at the cost of several scans of `rows`.
    """
    hot_keys = HotKeys(rows.select(*group_cols))
    small_groups = running_in_small_groups(
        rows.filter(~hot_keys.include(group_cols)), group_cols, order, sums, maxima
    )
    if not hot_keys:
        return small_groups
    return small_groups.unionByName(
        running(
            rows.filter(hot_keys.include(group_cols)), group_cols, order, sums, maxima
        )
    )


def running_in_small_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute `running` with a plain window, for groups that are known to fit in one task."""
    sums, maxima = dict(sums or {}), dict(maxima or {})
    window = Window.partitionBy(*group_cols).orderBy(*order)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    agg_inputs = rows.withColumns(sums | maxima)
    window_exprs = {name: F.max(name).over(window) for name in maxima}
    for name in sums:
        type_ = (
            SUM_TYPE
            if isinstance(agg_inputs.schema[name].dataType, DecimalType)
            else "bigint"
        )
        window_exprs[name] = coalesce_zero(F.sum(name).over(window)).cast(type_)
    return agg_inputs.withColumns(window_exprs)


def _compute_chunk_offsets(
    chunks: DataFrame, group_cols: Sequence[str], sums: list[str], maxima: list[str]
) -> DataFrame:
    """For each chunk, aggregate the preceding chunks of the group it continues (at most one)."""
    agg_exprs = {name: F.sum(name) for name in sums} | {
        name: F.max(name) for name in maxima
    }
    preceding_window = Window.partitionBy(*group_cols).orderBy("_chunk")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        chunks.groupBy("_chunk", *group_cols)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .select(
            "_chunk",
            *group_cols,
            count("*").over(preceding_window).alias("_earlier_chunks"),
            *(
                expr.over(preceding_window).alias(name)
                for name, expr in agg_exprs.items()
            ),
        )
        .filter("_earlier_chunks > 0")
        .select("_chunk", *group_cols, struct(*agg_exprs).alias("_carried"))
    )


def values_at_ranks(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, ranks: Mapping[str, str]
) -> DataFrame:
    """Return one row per group with its non-null count `n` and the values at the given ranks.

    Each rank is a 1-based ascending position, given as a SQL expression in `n` such as
    `ceil(0.9 * n)`. A histogram with bins 1% wide finds the bin of each rank, and only the values
    in those bins are sorted. The result is exact.
    """
    binned = rows.filter(f"{value_col} IS NOT NULL").selectExpr(
        *group_cols,
        value_col,
        f"floor(100 * signum({value_col}) * log1p(abs({value_col}))) AS _bin",
    )
    group_window = Window.partitionBy(*group_cols)
    rank_predicates = (
        f"({rank}) - _below BETWEEN 1 AND count" for rank in ranks.values()
    )
    target_bins = materialize(
        binned.groupBy(*group_cols, "_bin")
        .count()
        .withColumn("n", F.sum("count").over(group_window))
        .withColumn(
            "_below", F.sum("count").over(group_window.orderBy("_bin")) - col("count")
        )
        .filter(" OR ".join(rank_predicates))
        .drop("count")
    )
    candidates = (
        lookup_join(
            binned, target_bins, [*group_cols, "_bin"], "inner", nulls_match=True
        )
        .groupBy(*group_cols, "_bin", "n", "_below", value_col)
        .count()
    )
    ranked = running(
        candidates, [*group_cols, "_bin"], [value_col], {"_reached": col("count")}
    )
    return ranked.groupBy(*group_cols, "n").agg(
        *(
            F.expr(
                f"min({value_col}) FILTER (WHERE _below + _reached >= {rank})"
            ).alias(name)
            for name, rank in ranks.items()
        )
    )
