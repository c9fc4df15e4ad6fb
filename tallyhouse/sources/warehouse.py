"""A warehouse: the layers `ds` (detail), `dm` (marts) and `logs` under one root folder."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.operators.frames import run_concurrently, union_all
from tallyhouse.operators.scratch import get_checkpoint_dir
from tallyhouse.schemas import TableSpec
from tallyhouse.sources.dataset import table_path
from tallyhouse.sources.files import Location, ManagedDir
from tallyhouse.sources.ledger import Ledger
from tallyhouse.sources.run_log import RunLog
from tallyhouse.sources.tables import Table


class Warehouse:
    """The tables under `root`, which may be on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: object) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self.log = RunLog(spark, self.table(schemas.LOG))

    @classmethod
    def over_dataset(
        cls,
        spark: SparkSession,
        folder: str,
        specs: Iterable[TableSpec] = schemas.DETAIL_TABLES,
    ) -> Warehouse:
        """Create a temporary warehouse with the tables in `specs` attached from a dataset folder.

        Intended for a single job on tables known to be valid, so constraint checks are skipped.
        """
        warehouse = cls.temporary(spark)
        for spec in specs:
            warehouse.table(spec).attach(table_path(folder, spec), check=False)
        return warehouse

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint directory."""
        return cls(spark, ManagedDir(get_checkpoint_dir(spark), "warehouse-"))

    def table(self, spec: TableSpec) -> Table:
        return Table(self.root, spec)

    def read(
        self, spec: TableSpec, slices: Iterable[object] | None = None
    ) -> DataFrame:
        return self.table(spec).read(slices)

    def read_named(
        self, table_name: str, slices: Iterable[object] | None = None
    ) -> DataFrame:
        return self.read(schemas.TABLES_BY_NAME[table_name], slices)

    def ledger(self) -> Ledger:
        """Return the detail layer as a `Ledger` for marts and reports to read."""
        return Ledger(self.read)

    def create(self, initial_data: Mapping[TableSpec, DataFrame] | None = None) -> None:
        """Create any of the eleven tables that do not exist, seeded with `initial_data` if given."""
        seed_dfs = initial_data or {}
        tables = map(self.table, schemas.WAREHOUSE_TABLES)
        run_concurrently(
            self.spark,
            [partial(table.create, seed_dfs.get(table.spec)) for table in tables],
        )

    def create_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for spec in schemas.WAREHOUSE_TABLES:
            self.read(spec).createOrReplaceTempView(spec.name)

    def inventory(self) -> DataFrame:
        """Return the column and row counts of each existing table."""
        existing_tables = {
            s: self.read(s) for s in schemas.WAREHOUSE_TABLES if self.table(s).exists()
        }
        if not existing_tables:
            raise FileNotFoundError(f"there is no warehouse at {self.root}")
        return union_all(
            df.selectExpr(
                f"'{spec.layer}' AS layer",
                f"'{spec.name}' AS table_name",
                f"{len(df.columns)} AS column_count",
                "count(*) AS row_count",
            )
            for spec, df in existing_tables.items()
        )
