"""Materialize intermediate results to shared storage so that they survive executor loss.

They are written as Parquet rather than with `checkpoint()`, which gives readers column pruning
and accurate size statistics for broadcast decisions.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.sources.files import Location, ManagedDir

_scope: ContextVar[ManagedDir | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch directories created within the block.

    DataFrames created in the block may read from them, so write or collect those before exiting.
    """
    scope_dir = ManagedDir(get_checkpoint_dir(spark), "scope-")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.discard()


class ScratchDir:
    """A directory for intermediate results, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = ManagedDir(_scope.get() or get_checkpoint_dir(spark), "scratch-")

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard()

    def new_folder(self) -> str:
        """Return a new, unique subdirectory path."""
        return ManagedDir(self._folder, "rows-").path

    def store(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to Parquet and read them back, truncating their lineage."""
        path = self.new_folder()
        rows.write.parquet(path)
        return self._folder.spark.read.schema(rows.schema).parquet(path)

    def store_measured(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Like `store`, but also return an aggregate metric observed during the write."""
        observation = Observation()
        stored = self.store(rows.observe(observation, metric.alias("measure")))
        return stored, observation.get["measure"]


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows that must outlive the caller. Only a `scratch_scope` cleans them up."""
    return ScratchDir(rows.sparkSession).store(rows)
