"""Parquet tables with atomic writes.

Overwriting Parquet in place loses the table if a job stops halfway, and fails outright when the
table is also the job's input. Instead, Spark writes each change to a new folder, and a small
versioned manifest then lists the folders that make up the table:

    <root>/<layer>/<table>/data/write=<id>/<partition column>=<value>/part-*.parquet
    <root>/<layer>/<table>/versions/0000000007.json

Committed files are immutable, so a DataFrame is a snapshot of the table at the time it was read.
A table supports one writer at a time, except for concurrent appends with disjoint keys.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from enum import Flag, auto

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallyhouse.operators.constraints import (
    ConstraintError,
    check_not_null,
    check_unique_key,
    enforce_constraints,
)
from tallyhouse.operators.frames import create_literal_df, union_all
from tallyhouse.schemas import TableSpec
from tallyhouse.sources.files import Location, ManagedDir

CommitMarkers = Mapping[str, str | int]

# Placeholder partition value for a table with no partition column.
_UNPARTITIONED = ""
_MAX_COMMIT_ATTEMPTS = 20
# Later versions are grouped into subfolders of this size to avoid listing all to find the latest.
_VERSIONS_PER_FOLDER = 1000


class WriteGuarantee(Flag):
    """Guarantees from a job's plan that let a write skip the uniqueness check or rebalance."""

    NOTHING = 0
    DISTINCT_KEYS = auto()
    SIZED_PARTITIONS = auto()


class SchemaMismatchError(RuntimeError):
    """The stored table's schema does not match its specification."""


@dataclass
class _TableVersion:
    """A table manifest, mapping each partition to the write folders that hold its rows."""

    ddl: str
    number: int = 0
    writes: dict[str, list[str]] = field(default_factory=dict)
    attached: str | None = None
    hidden_in_attached: list[str] = field(default_factory=list)
    marks: dict[str, str | int] = field(default_factory=dict)


class Table:
    """A warehouse table. A table that was never written reads as empty.

    A write may include `marks`: commit markers that track progress, such as the last complete day
    or micro-batch, and are committed atomically with the rows.

    Any write that would duplicate a key or leave a required column null raises `ConstraintError`
    and leaves the table unchanged.
    """

    def __init__(self, root: Location, spec: TableSpec) -> None:
        self.spec = spec
        self._spark = root.spark
        self._data = root / spec.layer / spec.name / "data"
        self._versions = root / spec.layer / spec.name / "versions"

    def exists(self) -> bool:
        return self._current().number > 0

    def marks(self) -> CommitMarkers:
        return self._current().marks

    def mark(self, marks: CommitMarkers) -> None:
        """Update the commit markers without changing any rows."""
        self._publish(lambda version: None, marks)

    def read(self, slices: Iterable[object] | None = None) -> DataFrame:
        """Read the table, or only the partitions in `slices` without listing the other folders."""
        version = self._current()
        partitions = None if slices is None else sorted(set(map(str, slices)))
        reader = self._spark.read.schema(version.ddl)
        dfs = []
        if version.attached:
            attached_df = reader.parquet(version.attached)
            if version.hidden_in_attached:
                attached_df = attached_df.filter(
                    f"NOT {self._among(version.hidden_in_attached)}"
                )
            dfs.append(
                attached_df
                if partitions is None
                else attached_df.filter(self._among(partitions))
            )
        folders = [
            self._slice_folder(write_dir, value)
            for value in (version.writes if partitions is None else partitions)
            for write_dir in version.writes.get(value, [])
        ]
        if folders:
            managed_df = reader.option("basePath", self._data.path).parquet(*folders)
            dfs.append(managed_df.selectExpr(StructType.fromDDL(version.ddl).names))
        return (
            union_all(dfs) if dfs else create_literal_df(self._spark, [], version.ddl)
        )

    def row_counts(self, slices: Iterable[object]) -> dict[object, int]:
        """Return the row count of each of the given partitions."""
        counts = dict.fromkeys(slices, 0)
        return counts | dict(
            self.read(counts).groupBy(self.spec.slice_by).count().collect()
        )

    def slices(self) -> list[str]:
        """Return the values of the partitions this table has written rows to, as strings."""
        return sorted(self._current().writes)

    def slices_of(self, rows: DataFrame) -> list:
        """Collect the distinct partition values in `rows` (days or deliveries, so always few)."""
        return [
            value for (value,) in rows.select(self.spec.slice_by).distinct().collect()
        ]

    def conformed(self, rows: DataFrame) -> DataFrame:
        """Cast `rows` to the table schema, matching columns by name. Missing columns are null."""
        input_columns = set(rows.columns)
        return rows.selectExpr(
            *(
                f"CAST({f.name if f.name in input_columns else 'NULL'} AS {f.type}) AS {f.name}"
                for f in self.spec.fields
            )
        )

    def create(self, rows: DataFrame | None = None) -> None:
        """Create the table if it does not exist, optionally populated with `rows`."""
        if self.exists():
            return
        if rows is None:
            self._publish(lambda version: None)
        else:
            self.overwrite(rows)

    def attach(self, path: str, check: bool = True) -> None:
        """Create the table over existing Parquet data, which is never copied or modified."""
        if self.exists():
            raise FileExistsError(f"{self.spec.full_name} already exists")
        if check:
            df = self._spark.read.schema(self.spec.ddl).parquet(path)
            enforce_constraints(df, self.spec, check_unique_key, check_not_null)
        self._publish(lambda version: setattr(version, "attached", path))

    def overwrite(
        self,
        rows: DataFrame,
        marks: CommitMarkers | None = None,
        promise: WriteGuarantee = WriteGuarantee.NOTHING,
    ) -> None:
        """Overwrite all rows and clear the previous commit markers."""
        new_writes = self._write(rows, promise)

        def update_version(version: _TableVersion) -> None:
            version.ddl, version.writes, version.marks = self.spec.ddl, new_writes, {}
            version.attached, version.hidden_in_attached = None, []

        self._publish(update_version, marks)

    def replace(
        self,
        rows: DataFrame,
        slices: Iterable[object],
        marks: CommitMarkers | None = None,
        promise: WriteGuarantee = WriteGuarantee.NOTHING,
    ) -> None:
        """Overwrite exactly the given partitions. Any that receive no rows become empty."""
        target_partitions = set(map(str, slices))
        self._require_current_layout()
        new_writes = self._write(rows, promise, allowed=target_partitions)

        def update_version(version: _TableVersion) -> None:
            retained_writes = {
                value: w
                for value, w in version.writes.items()
                if value not in target_partitions
            }
            version.writes = retained_writes | new_writes
            if version.attached:
                version.hidden_in_attached = sorted(
                    target_partitions.union(version.hidden_in_attached)
                )

        self._publish(update_version, marks)

    def append(
        self,
        rows: DataFrame,
        marks: CommitMarkers | None = None,
        promise: WriteGuarantee = WriteGuarantee.NOTHING,
    ) -> None:
        self._require_current_layout()
        new_writes = self._write(rows, promise, joins_stored=True)

        def update_version(version: _TableVersion) -> None:
            for value, write_dirs in new_writes.items():
                version.writes.setdefault(value, []).extend(write_dirs)

        self._publish(update_version, marks)

    def truncate(self) -> None:
        self.overwrite(
            create_literal_df(self._spark, [], self.spec.ddl),
            None,
            WriteGuarantee.DISTINCT_KEYS,
        )

    def compact(self) -> None:
        """Compact the files from many small appends by rewriting the table in a single write."""
        self._require_current_layout()
        self.overwrite(self.read(), self.marks(), WriteGuarantee.DISTINCT_KEYS)

    def evolve(self, renamed: Mapping[str, str]) -> None:
        """Migrate the table from an older schema to the specified one. New columns are null."""
        if self._current().ddl == self.spec.ddl:
            return
        df = self.read().withColumnsRenamed(dict(renamed))
        if extra_columns := [
            name for name in df.columns if name not in self.spec.columns
        ]:
            raise SchemaMismatchError(
                f"the new layout of {self.spec.full_name} has no place for {extra_columns}"
            )
        self.overwrite(df, self.marks())

    def superseded_folders(self) -> list[str]:
        """List data folders unreferenced by the current version, for a retention policy to expire.

        Expire only old ones: a running job may still be writing or reading a recent one.
        """
        referenced_dirs = {
            name
            for write_dirs in self._current().writes.values()
            for name in write_dirs
        }
        return [
            folder.path
            for folder in self._data.glob("write=*")
            if folder.name not in referenced_dirs
        ]

    def _current(self) -> _TableVersion:
        for folder in reversed([self._versions, *self._versions.glob("from-*")]):
            if latest_manifest := folder.last("*.json"):
                return _TableVersion(**json.loads(latest_manifest.read_text()))
        return _TableVersion(self.spec.ddl)

    def _require_current_layout(self) -> None:
        if self._current().ddl != self.spec.ddl:
            raise SchemaMismatchError(
                f"{self.spec.full_name} is stored in a former layout; migrate it"
            )

    def _write(
        self,
        rows: DataFrame,
        promise: WriteGuarantee,
        allowed: set[str] | None = None,
        joins_stored: bool = False,
    ) -> dict[str, list[str]]:
        """Stage rows in a new, uncommitted folder and map each written partition to that folder.

        Rebalancing produces evenly sized files, splitting any partition too large for one task.
        """
        partition_columns = [self.spec.slice_by] if self.spec.slice_by else []
        conformed_df = self.conformed(rows)
        if rows.isLocal():
            conformed_df = conformed_df.coalesce(1)
        elif WriteGuarantee.SIZED_PARTITIONS not in promise:
            conformed_df = conformed_df.hint("rebalance", *partition_columns)
        required_columns = [f.name for f in self.spec.fields if f.required]
        null_counts = Observation()
        metrics = (
            expr(f"count_if({name} IS NULL) AS {name}") for name in required_columns
        )
        observed_df = (
            conformed_df.observe(null_counts, *metrics)
            if required_columns
            else conformed_df
        )
        folder = ManagedDir(self._data, "write=")
        try:
            observed_df.write.partitionBy(partition_columns).parquet(folder.path)
            if violations := {
                f"not_null on {name}": n
                for name in required_columns
                if (n := null_counts.get[name])
            }:
                raise ConstraintError(self.spec.name, violations)
            partitions = (
                [f.name.split("=")[1] for f in folder.glob("*=*")]
                if partition_columns
                else [_UNPARTITIONED]
            )
            if allowed is not None and (
                unexpected_partitions := sorted(set(partitions) - allowed)
            ):
                raise ValueError(
                    f"rows for {self.spec.full_name} lie in other slices: {unexpected_partitions}"
                )
            if self.spec.key and WriteGuarantee.DISTINCT_KEYS not in promise:
                staged_df = self._spark.read.schema(self.spec.ddl).parquet(folder.path)
                existing_dfs = (
                    [self.read(partitions if partition_columns else None)]
                    if joins_stored
                    else []
                )
                enforce_constraints(
                    union_all([staged_df, *existing_dfs]), self.spec, check_unique_key
                )
        except Exception:
            folder.discard()
            raise
        return {value: [folder.name] for value in partitions}

    def _publish(
        self,
        update_version: Callable[[_TableVersion], None],
        marks: CommitMarkers | None = None,
    ) -> None:
        """Commit the next version, retrying if a concurrent job commits that version first."""
        for attempts_left in reversed(range(_MAX_COMMIT_ATTEMPTS)):
            version = self._current()
            update_version(version)
            version.number += 1
            version.marks.update(marks or {})
            try:
                range_start = version.number - version.number % _VERSIONS_PER_FOLDER
                folder = (
                    self._versions / f"from-{range_start:010d}"
                    if range_start
                    else self._versions
                )
                manifest_file = folder / f"{version.number:010d}.json"
                return manifest_file.create_text(json.dumps(asdict(version)))
            except FileExistsError:
                if not attempts_left:
                    raise

    def _slice_folder(self, write_dir: str, value: str) -> str:
        folder = self._data / write_dir
        return (
            folder
            if value == _UNPARTITIONED
            else folder / f"{self.spec.slice_by}={value}"
        ).path

    def _among(self, partitions: list[str]) -> str:
        return (
            f"{self.spec.slice_by} IN ({', '.join(map(repr, partitions))})"
            if partitions
            else "false"
        )
