"""Fact-to-dimension joins that handle heavy skew, such as one key with a third of the rows."""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from functools import cached_property, reduce
from math import ceil, inf
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr, xxhash64

from tallyhouse.operators.frames import create_literal_df, get_shuffle_partitions
from tallyhouse.sources.files import Location

BROADCAST_LIMIT_SETTING = "spark.tallyhouse.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 10 * 1024 * 1024
_MEMORY_FACTOR, _ROW_OVERHEAD = 8, 32
_MAX_FOOTER_READS = 16
_ROW_EXPANDING_OPERATORS = re.compile("Generate|Expand|Join|Arrow|Pandas|Python")

SALT_COLUMN = "_salt"
_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 10_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` fits the broadcast limit on disk and eight times that limit in memory.

    Regularly spaced keys compress extremely well, so file size alone is not a reliable estimate.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    plan = df._jdf.queryExecution().optimizedPlan()
    if int(str(plan.stats().sizeInBytes())) > limit:
        return False
    max_rows = _MEMORY_FACTOR * limit // (_ROW_OVERHEAD + plan.schema().defaultSize())
    return _row_count_upper_bound(df, plan) <= max_rows or df.count() <= max_rows


def _row_count_upper_bound(df: DataFrame, plan) -> float:
    """Bound the row count from the plan or a few Parquet footers, without running a Spark job."""
    if plan.maxRows().isDefined():
        return plan.maxRows().get()
    files = [] if _ROW_EXPANDING_OPERATORS.search(plan.toString()) else df.inputFiles()
    if 0 < len(files) <= _MAX_FOOTER_READS and all(
        file.endswith(".parquet") for file in files
    ):
        row_count = sum(
            Location(df.sparkSession, unquote(file)).parquet_rows() for file in files
        )
        return row_count * plan.collectLeaves().size()
    return inf


class HotKeys:
    """Detects and salts keys that would each exceed a quarter of an average shuffle partition.

    `keys` holds the join key of every fact row and is sampled lazily on first use. The sample
    only affects partitioning, never the result.

    Salting splits a hot key's fact rows into buckets of that size and replicates its dimension
    rows to each bucket. Adaptive query execution alone does not handle the skew when the dimension
    is the output of a window or an aggregate on the join key, as versioned dimensions are.
    """

    def __init__(self, keys: DataFrame) -> None:
        self._keys = keys

    def __bool__(self) -> bool:
        return bool(self._pieces)

    def include(self, on: Sequence[str]) -> Column:
        """Return a predicate that is true where the `on` columns hold a hot key."""
        hashes = ", ".join(map(str, self._pieces))
        return expr(f"{self._hash(on)} IN ({hashes})" if hashes else "false")

    def split(self, facts: DataFrame, on: Sequence[str]) -> DataFrame:
        """Salt by input partition ID, which spreads duplicates and is stable across task retries."""
        salt = expr("pmod(spark_partition_id(), _pieces)")
        return self._with_pieces(facts, on).select(
            *facts.columns, salt.alias(SALT_COLUMN)
        )

    def copy(self, dimension: DataFrame, on: Sequence[str]) -> DataFrame:
        """Replicate each hot key's dimension rows once per salt value."""
        salts = expr("explode(sequence(0, _pieces - 1))")
        return self._with_pieces(dimension, on).select(
            *dimension.columns, salts.alias(SALT_COLUMN)
        )

    @cached_property
    def _pieces(self) -> dict[int, int]:
        """Mapping from each hot key's hash to its number of salt buckets."""
        total_buckets = 4 * get_shuffle_partitions(self._keys)
        sample = self._keys.sample(_SAMPLE_FRACTION, seed=0).select(
            xxhash64("*").alias("hash")
        )
        sorted_counts = sample.rollup("hash").count().orderBy(desc("count"), "hash")
        counts = dict(sorted_counts.take(1 + min(total_buckets, _MAX_HOT_KEYS)))
        bucket_size = counts.pop(None, 0) / total_buckets
        return {
            key: ceil(n / bucket_size) for key, n in counts.items() if n > bucket_size
        }

    def _hash(self, on: Sequence[str]) -> str:
        """Build SQL to hash the join key, cast so that equal keys of different types hash equally."""
        types = (type_ for _, type_ in self._keys.dtypes)
        return (
            f"xxhash64({', '.join(f'try_cast({c} AS {t})' for c, t in zip(on, types))})"
        )

    def _with_pieces(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        salt_counts = create_literal_df(
            df.sparkSession, self._pieces.items(), "_hash long, _pieces int"
        )
        joined = df.join(
            broadcast(salt_counts), expr(f"{self._hash(on)} = _hash"), "left"
        )
        return joined.fillna({"_pieces": 1})


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    keys_from: DataFrame | None = None,
    sized_like: DataFrame | None = None,
    nulls_match: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join on the `on` columns and an optional `where` condition, keeping the keys of `facts`.

    A small dimension is broadcast; otherwise both sides are shuffled with hot keys salted.
    `keys_from` is an optional DataFrame with the same keys that is cheaper to scan for hot keys.
    `sized_like` is an optional DataFrame that is cheaper to measure and bounds the dimension's
    size to within a small factor. `tasks`, if given, sets the partition count of a shuffle join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup cannot keep unmatched dimension rows, as {how!r} would"
        )
    keys = list(on)
    hot_keys = HotKeys((facts if keys_from is None else keys_from).select(keys))
    if fits_broadcast(dimension if sized_like is None else sized_like):
        dimension = broadcast(dimension)
    else:
        if hot_keys:
            facts = hot_keys.split(facts, on)
            dimension = hot_keys.copy(dimension, on)
            keys.append(SALT_COLUMN)
        if tasks:
            facts = facts.repartition(tasks, *keys)
            dimension = dimension.repartition(tasks, *keys)
    aliases = {key: f"_dimension_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    conditions = [
        expr(f"{key} {equality_op} {alias}") for key, alias in aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    joined = facts.join(
        dimension.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(SALT_COLUMN, *aliases.values())
