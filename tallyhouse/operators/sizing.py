"""Scale shuffle partition counts with input size to keep per-task memory bounded.

Spark coalesces partitions by compressed size and never exceeds the configured count. Rows of
keys and amounts take over ten times that size once they are sorted for a join or a window.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame

from tallyhouse.operators.frames import get_shuffle_partitions

TASK_BYTES_SETTING = "spark.tallyhouse.inputBytesPerTask"
DEFAULT_TASK_BYTES = 8 * 1024 * 1024
_UNKNOWN_SIZE = 2**63 - 1

# Multiples of the bytes per task. Scans get the same limit as shuffles: above 200 shuffle
# partitions a task sorts all its rows in memory, and aggregating by account and day removes few.
_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2,
}
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
# Session config is shared across threads, so overriding and restoring it requires a lock.
_RESIZE_LOCK = threading.RLock()


def estimate_task_count(rows: DataFrame, *other_dfs: DataFrame) -> int | None:
    """Estimate the task count from source table sizes, or return None if one per core suffices."""
    spark = rows.sparkSession
    num_tasks = ceil(sum(map(_stored_bytes, (rows, *other_dfs))) / _task_bytes(rows))
    shuffle_partitions = get_shuffle_partitions(rows)
    if num_tasks <= min(spark.sparkContext.defaultParallelism, shuffle_partitions):
        return None
    return max(num_tasks, shuffle_partitions)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition large inputs by `keys` ahead of windows, joins or aggregations on those keys."""
    num_tasks = estimate_task_count(rows)
    return rows.repartition(num_tasks, *keys) if num_tasks else rows


@contextmanager
def small_tasks(rows: DataFrame, *other_dfs: DataFrame) -> Iterator[None]:
    """Temporarily tune the session's scan and shuffle partition sizes for large source tables.

    This covers the stages that `spread` cannot: partial and final aggregation, and rebalanced
    writes. Settings that already produce smaller tasks are kept.
    """
    if not (num_tasks := estimate_task_count(rows, *other_dfs)):
        yield
        return
    spark = rows.sparkSession
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    with _RESIZE_LOCK:
        overrides = {
            name: min(parse_bytes(spark.conf.get(name)), factor * _task_bytes(rows))
            for name, factor in _SIZE_LIMITS.items()
        }
        overrides[_INITIAL_PARTITIONS_SETTING] = max(
            num_tasks, int(spark.conf.get(_INITIAL_PARTITIONS_SETTING, "1"))
        )
        original_conf = spark.conf.getAll
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name in overrides:
                if name in original_conf:
                    spark.conf.set(name, original_conf[name])
                else:
                    spark.conf.unset(name)


def _stored_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def _task_bytes(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
