"""Distribute this package to Spark's Python workers."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tallyhouse.operators.scratch import get_checkpoint_dir
from tallyhouse.sources.files import Location, ManagedDir

_shipped_sessions: WeakSet = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to workers as a zip archive that must persist for the whole session.

    It is written to the checkpoint directory on a cluster, or the SparkFiles root in local mode.
    """
    sc = spark.sparkContext
    if sc in _shipped_sessions:
        return
    package = Path(__file__).resolve().parents[1]
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        is_local = sc.master.split("[")[0] == "local"
        base_dir = (
            Location(spark, SparkFiles.getRootDirectory())
            if is_local
            else get_checkpoint_dir(spark)
        )
        archive_dir = ManagedDir(base_dir, "code-")
        archive_file = archive_dir / f"{archive_dir.name}.zip"
        archive_file.create(buffer.getvalue())
        sc.addPyFile(archive_file.path)
    _shipped_sessions.add(sc)
