"""Entry points for running the warehouse jobs on a dataset folder.

Each creates a new warehouse in the shared folder, backed by the dataset's detail tables, runs its
jobs there and returns their stored output. The source dataset is never modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.days import DayRange
from tallyhouse.defaults import (
    FIRST_BUSINESS_DAY,
    JANUARY,
    MONTHLY_REPORT_DATES,
    OPENING_DAY,
    QUARTER,
    QUARTER_REPORT_DATES,
    REPORT_DATE,
)
from tallyhouse.jobs import exchange, inserts, loads, marts, restatement
from tallyhouse.jobs.close import close_books, close_month
from tallyhouse.operators.frames import union_all
from tallyhouse.sources import extracts
from tallyhouse.sources.dataset import (
    LEGACY_RUN_LOG,
    RUN_LOG,
    read_table,
    read_pending_lines,
)
from tallyhouse.sources.report_file import read_records
from tallyhouse.sources.run_log import ERROR
from tallyhouse.sources.warehouse import Warehouse


def create_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Create the eleven tables, seeded with the dataset's rows. Table creation is idempotent."""
    read = partial(read_table, spark, folder)
    seed_data = {spec: read(spec) for spec in schemas.DETAIL_TABLES}
    warehouse = Warehouse.temporary(spark)
    warehouse.create(seed_data | {schemas.LOG: read(RUN_LOG)})
    warehouse.create()
    return warehouse.inventory()


def load_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert snapshots and return the table; matched keys update only the balance."""
    return _load_and_read_table(spark, folder, extracts.SNAPSHOTS)


def load_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Load postings and return the table; each valid extract fully overwrites it."""
    return _load_and_read_table(spark, folder, extracts.POSTINGS)


def load_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert accounts and return the table; matched versions update all but the end date."""
    return _load_and_read_table(spark, folder, extracts.ACCOUNTS)


def load_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """Load Windows-1252 currency extracts, truncating codes to fit, and return the table."""
    return _load_and_read_table(spark, folder, extracts.CURRENCIES)


def load_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert exchange rates and return the table; matched keys update the rate and code."""
    return _load_and_read_table(spark, folder, extracts.RATES)


def load_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the chart of accounts, preserving manually maintained columns."""
    return _load_and_read_table(spark, folder, extracts.CHART)


def load_all(spark: SparkSession, folder: str) -> DataFrame:
    """Load each delivery up to its first failure and return one row per delivery and table."""
    warehouse = Warehouse.over_dataset(spark, folder)
    steps = loads.load_deliveries(
        warehouse, read_pending_lines(spark, folder), count_rows=True
    )
    return loads.load_steps_to_df(spark, steps)


def extract_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarantined lines from all pending extracts, each with its first validation error."""
    quarantined_df = loads.validate_extracts(
        Warehouse.temporary(spark), read_pending_lines(spark, folder)
    )
    return quarantined_df.drop("line_bytes")


def constrained_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Load pending extracts in insert-only mode and return the outcome of each."""
    warehouse = Warehouse.over_dataset(spark, folder)
    return inserts.insert_extracts(warehouse, read_pending_lines(spark, folder))


def turnover_day(spark: SparkSession, folder: str) -> DataFrame:
    """Build the turnover mart for the first business day of the year."""
    return _build_warehouse_with_turnover(
        spark, folder, DayRange.single(FIRST_BUSINESS_DAY)
    ).read(schemas.TURNOVER)


def turnover_range(spark: SparkSession, folder: str) -> DataFrame:
    """Build the turnover mart for January."""
    return _build_warehouse_with_turnover(spark, folder, JANUARY).read(schemas.TURNOVER)


def opening_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the balance mart from the snapshots and return it."""
    warehouse = Warehouse.over_dataset(
        spark, folder, [schemas.SNAPSHOTS, schemas.RATES]
    )
    marts.seed_balances(warehouse, OPENING_DAY)
    return warehouse.read(schemas.BALANCES)


def balance_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the balances for 1 January, rolled forward from the stored opening balances."""
    day = DayRange.single(JANUARY.first)
    return build_warehouse_with_marts(spark, folder, day).read(schemas.BALANCES, day)


def balance_range(spark: SparkSession, folder: str) -> DataFrame:
    """Build the balance mart for January, including the opening balances."""
    return build_warehouse_with_marts(spark, folder, JANUARY).read(schemas.BALANCES)


def form101(spark: SparkSession, folder: str) -> DataFrame:
    """Build January's trial balance from the stored marts."""
    return build_warehouse_with_marts(spark, folder, JANUARY, [REPORT_DATE]).read(
        schemas.REPORT
    )


def form101_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the report table for four periods in the quarter, including overlapping ones."""
    return build_warehouse_with_marts(
        spark, folder, QUARTER, QUARTER_REPORT_DATES
    ).read(schemas.REPORT)


def form101_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the quarter's reports to a file and return its records."""
    warehouse = build_warehouse_with_marts(spark, folder, QUARTER, QUARTER_REPORT_DATES)
    return read_records(spark, exchange.export_report(warehouse))


def month_end_close(spark: SparkSession, folder: str) -> DataFrame:
    """Run January's full close from raw extracts and return the imported copy of the report."""
    warehouse = Warehouse.over_dataset(spark, folder)
    close_month(warehouse, read_pending_lines(spark, folder), REPORT_DATE)
    return warehouse.read(schemas.REPORT_COPY)


def closed_month_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reports for three closed months after January's postings are redelivered."""
    warehouse = Warehouse.over_dataset(spark, folder)
    for report_date in MONTHLY_REPORT_DATES:
        close_books(warehouse, report_date)
    return restatement.correct_month(
        warehouse, load_postings(spark, folder), REPORT_DATE
    )


def mart_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the marts after each stage: quarter build, truncation and January-only rebuild."""
    warehouse = build_warehouse_with_marts(spark, folder, QUARTER, QUARTER_REPORT_DATES)
    summaries = {"filled": marts.summarize_marts(warehouse)}
    for spec in (schemas.REPORT, schemas.BALANCES, schemas.TURNOVER):
        marts.reset_mart(warehouse, spec.name)
    summaries["emptied"] = marts.summarize_marts(warehouse)
    close_books(warehouse, REPORT_DATE)
    summaries["rebuilt"] = marts.summarize_marts(warehouse)
    return union_all(
        df.selectExpr(f"'{stage}' AS stage", "*") for stage, df in summaries.items()
    )


def turnover_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the January turnover rows that change when postings are redelivered."""
    warehouse = _build_warehouse_with_turnover(spark, folder, JANUARY)
    return restatement.restate_turnover(
        warehouse, read_pending_lines(spark, folder), JANUARY
    )


def balance_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize January's balance changes per account after postings are redelivered."""
    warehouse = build_warehouse_with_marts(spark, folder, JANUARY)
    return restatement.restate_balances(
        warehouse, read_pending_lines(spark, folder), JANUARY
    )


def form101_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the January report measures that change when pending deliveries are loaded."""
    warehouse = Warehouse.over_dataset(spark, folder)
    return restatement.restate_form101(
        warehouse, read_pending_lines(spark, folder), REPORT_DATE
    )


def account_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return every value inserted or updated by loading the account extracts."""
    warehouse = Warehouse.over_dataset(spark, folder, [schemas.ACCOUNTS])
    return restatement.load_accounts_with_change_feed(
        warehouse, read_pending_lines(spark, folder)
    )


def posting_redelivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the January postings whose stored and redelivered occurrence counts differ."""
    warehouse = Warehouse.over_dataset(spark, folder, [schemas.POSTINGS])
    return restatement.load_postings_with_diff(
        warehouse, read_pending_lines(spark, folder), JANUARY
    )


def audit_mart_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the run log from building January's marts and report, one row per day or period."""
    log_df = build_warehouse_with_marts(spark, folder, JANUARY, [REPORT_DATE]).read(
        schemas.LOG
    )
    date_expr = (
        "date(regexp_substr(message, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS argument_date"
    )
    return log_df.selectExpr(
        "table_name", date_expr, "records_count", "status", "method", "message"
    )


def audit_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the errors logged while loading pending deliveries."""
    warehouse = Warehouse.over_dataset(spark, folder)
    loads.load_deliveries(warehouse, read_pending_lines(spark, folder))
    errors_df = warehouse.read(schemas.LOG).filter(f"status = '{ERROR}'")
    return errors_df.select(
        "table_name", "records_count", "status", "method", "message"
    )


def log_migrate(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the legacy run log to the current schema and append the newer runs."""
    warehouse = Warehouse.temporary(spark)
    warehouse.table(schemas.LEGACY_LOG).create(
        read_table(spark, folder, LEGACY_RUN_LOG)
    )
    warehouse.log.migrate()
    warehouse.table(schemas.LOG).append(read_table(spark, folder, RUN_LOG))
    return warehouse.read(schemas.LOG)


def _load_and_read_table(
    spark: SparkSession, folder: str, extract: extracts.ExtractSpec
) -> DataFrame:
    warehouse = Warehouse.over_dataset(spark, folder, [extract.table])
    loads.load_table(warehouse, read_pending_lines(spark, folder), extract)
    return warehouse.read(extract.table)


def _build_warehouse_with_turnover(
    spark: SparkSession, folder: str, days: DayRange
) -> Warehouse:
    warehouse = Warehouse.over_dataset(spark, folder)
    marts.fill_turnover(warehouse, days)
    return warehouse


def build_warehouse_with_marts(
    spark: SparkSession, folder: str, days: DayRange, report_dates: Sequence[date] = ()
) -> Warehouse:
    """Create a warehouse backed by the dataset and build both marts and the given reports."""
    warehouse = Warehouse.over_dataset(spark, folder)
    marts.rebuild_marts(warehouse, days)
    marts.fill_form101(warehouse, report_dates)
    return warehouse
