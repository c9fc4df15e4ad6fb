"""Storage-independent access to the six detail tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.versions import VersionedTable
from tallyhouse.schemas import TableSpec
from tallyhouse.sources.dataset import read_table


class Ledger:
    """The input to every mart, report and check. Tables are loaded lazily.

    `read` returns the DataFrame for a table specification, so any data source can be used:

        Ledger(lambda spec: spark.read.jdbc(url, spec.full_name))
    """

    def __init__(self, read: Callable[[TableSpec], DataFrame]) -> None:
        self.read = read

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Ledger:
        """Create a ledger from tables stored as `<folder>/<table>.parquet`."""
        return cls(lambda spec: read_table(spark, folder, spec))

    def for_accounts(self, account_keys_df: DataFrame) -> Ledger:
        """Filter snapshots and account versions to the given distinct `account_rk` keys.

        A small key set is broadcast, so the other accounts' rows are never shuffled or sorted.
        """

        def read_filtered(spec: TableSpec) -> DataFrame:
            df = self.read(spec)
            has_account_key = "account_rk" in spec.key
            return (
                lookup_join(df, account_keys_df, ["account_rk"], "left_semi")
                if has_account_key
                else df
            )

        return Ledger(read_filtered)

    @cached_property
    def postings(self) -> DataFrame:
        return self.read(schemas.POSTINGS)

    @cached_property
    def snapshots(self) -> VersionedTable:
        return VersionedTable(
            self.read(schemas.SNAPSHOTS), "account_rk", start="on_date", end=None
        )

    @cached_property
    def accounts(self) -> VersionedTable:
        return VersionedTable(self.read(schemas.ACCOUNTS), "account_rk")

    @cached_property
    def currencies(self) -> VersionedTable:
        return VersionedTable(self.read(schemas.CURRENCIES), "currency_rk")

    @cached_property
    def rates(self) -> VersionedTable:
        return VersionedTable(self.read(schemas.RATES), "currency_rk")

    @cached_property
    def chart(self) -> VersionedTable:
        return VersionedTable(
            self.read(schemas.CHART_OF_ACCOUNTS),
            "ledger_account",
            "start_date",
            "end_date",
        )
