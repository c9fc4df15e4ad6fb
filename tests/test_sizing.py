"""Task count must scale with table size, keeping task size bounded and results unchanged."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse import DayRange, Warehouse
from tallyhouse.audit import queries as audit
from tallyhouse.audit import sql as audit_sql
from tallyhouse.jobs import loads, marts
from tallyhouse.jobs import queries as jobs
from tallyhouse.jobs import sql as jobs_sql
from tallyhouse.operators.sizing import (
    TASK_BYTES_SETTING,
    small_tasks,
    estimate_task_count,
)
from tallyhouse.plans import balances
from tallyhouse.reports import queries as reports
from tallyhouse.reports import sql as reports_sql
from tallyhouse.schemas import BALANCES, REPORT, SNAPSHOTS, TURNOVER
from tallyhouse.sources import extracts
from tallyhouse.sources.dataset import TEXT_LINES, as_raw_lines
from tallyhouse.sources.tables import WriteGuarantee
from tests.support import (
    assert_matches_sql,
    make_df,
    jan,
    get_physical_plan,
    rows_of,
    settings,
)


@pytest.fixture
def writes(spark, monkeypatch):
    """Lower the target task size to simulate large tables and capture each write's plan."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    with settings(
        spark, {TASK_BYTES_SETTING: "4096", "spark.sql.shuffle.partitions": "1"}
    ):
        yield plans


@pytest.fixture
def largest_scan(spark, writes, monkeypatch):
    """Map each table name to the maximum bytes scanned by one task during its latest write."""
    max_scan_bytes = {}
    original_write = DataFrameWriter.parquet

    def record_scan_size(writer, path):
        leaves = writer._df._jdf.queryExecution().sparkPlan().collectLeaves()
        scans = (
            s
            for s in map(leaves.apply, range(leaves.size()))
            if "parquet" in s.nodeName()
        )
        partitions = (
            partition for scan in scans for partition in scan.inputRDD().partitions()
        )
        sizes = (
            sum(split.length() for split in partition.files())
            for partition in partitions
        )
        max_scan_bytes[path.split("/")[-3]] = max(sizes, default=0)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_scan_size)
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield max_scan_bytes


def get_max_shuffle_partitions(key: str, *plans: str) -> int:
    """Return the maximum partition count among shuffles on `key` that AQE cannot coalesce."""
    counts = re.findall(
        rf"partitioning\({key}#.*, (\d+)\), REPARTITION_BY_NUM", "\n".join(plans)
    )
    return max(map(int, counts), default=0)


@pytest.mark.usefixtures("writes")
def test_task_count_scales_with_input_size(spark):
    assert [estimate_task_count(spark.range(n)) for n in (512, 5120, 51200)] == [
        None,
        10,
        100,
    ]


@pytest.mark.usefixtures("nothing_is_small")
def test_amount_percentiles_joins_posting_legs_once(spark, odd_dataset, writes):
    df = audit.amount_percentiles(spark, odd_dataset)
    (join_plan,) = (
        plan for plan in [*writes, get_physical_plan(df)] if "debet_account_rk" in plan
    )
    assert get_max_shuffle_partitions("account_rk", join_plan) > 1
    assert_matches_sql(df, odd_dataset, audit_sql.AMOUNT_PERCENTILES)


@pytest.mark.usefixtures("writes")
def test_rolling_windows_use_multiple_partitions(spark, odd_dataset):
    df = reports.rolling_turnover(spark, odd_dataset)
    assert get_max_shuffle_partitions("account_rk", get_physical_plan(df)) > 1
    assert_matches_sql(df, odd_dataset, reports_sql.ROLLING_TURNOVER)


def test_all_turnover_shuffles_scale_with_posting_volume(spark, odd_dataset, writes):
    df = jobs.turnover_range(spark, odd_dataset)
    (agg_plan,) = (plan for plan in writes if "debet_account_rk" in plan)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", agg_plan
    )
    assert min(map(int, partition_counts)) > 1
    assert_matches_sql(df, odd_dataset, jobs_sql.TURNOVER_RANGE)


@pytest.mark.usefixtures("writes")
def test_small_tasks_keeps_stricter_limits_and_restores_conf_on_failure(spark):
    split_size_key = "spark.sql.files.maxPartitionBytes"
    with settings(spark, {split_size_key: "1k"}):
        original_conf = spark.conf.getAll
        with pytest.raises(OSError), small_tasks(spark.range(5120)):
            assert spark.conf.get(split_size_key) == "1024"
            assert (
                spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
                == "8192"
            )
            raise OSError("stopped")
        assert spark.conf.getAll == original_conf


def test_week_of_balances_is_split_across_tasks(
    spark, odd_dataset, writes, monkeypatch
):
    monkeypatch.setattr(balances, "_ACCOUNTS_PER_TASK", 16)
    df = jobs.balance_range(spark, odd_dataset)
    assert sum("on_date=2018-01-01" in path for path in df.inputFiles()) > 1
    assert get_max_shuffle_partitions("account_rk", *writes) > 1
    assert_matches_sql(df, odd_dataset, jobs_sql.BALANCE_RANGE)


@pytest.mark.usefixtures("writes")
def test_aging_windows_use_multiple_partitions(spark, odd_dataset):
    df = reports.open_debit_aging(spark, odd_dataset)
    assert get_max_shuffle_partitions("account_rk", get_physical_plan(df)) > 1
    assert_matches_sql(df, odd_dataset, reports_sql.OPEN_DEBIT_AGING)


def test_report_measures_use_multiple_partitions(spark, odd_dataset, writes):
    df = jobs.form101(spark, odd_dataset)
    assert (
        get_max_shuffle_partitions(
            "account_rk", *(plan for plan in writes if "turn_deb_rub" in plan)
        )
        > 1
    )
    assert_matches_sql(df, odd_dataset, jobs_sql.FORM101)


@pytest.mark.usefixtures("nothing_is_small")
def test_netting_uses_multiple_partitions(spark, odd_dataset, writes):
    with settings(spark, {TASK_BYTES_SETTING: str(2**40)}):
        expected = rows_of(reports.multilateral_netting(spark, odd_dataset))
    assert (
        expected
        and rows_of(reports.multilateral_netting(spark, odd_dataset)) == expected
    )
    assert get_max_shuffle_partitions("debet_account_rk", *writes) > 1
    assert get_max_shuffle_partitions("on_date", *writes) > 1


@pytest.mark.usefixtures("writes")
def test_balance_restatement_comparison_uses_multiple_partitions(spark, odd_dataset):
    with settings(spark, {TASK_BYTES_SETTING: "32768"}):
        df = jobs.balance_restatement(spark, odd_dataset)
    assert get_max_shuffle_partitions("on_date", get_physical_plan(df)) > 1
    assert_matches_sql(df, odd_dataset, jobs_sql.BALANCE_RESTATEMENT)


@pytest.mark.usefixtures("writes")
@pytest.mark.parametrize("open_balances", [marts.seed_balances, marts.reopen_balances])
def test_opening_balances_are_split_across_tasks(spark, odd_dataset, open_balances):
    warehouse = Warehouse.over_dataset(spark, odd_dataset)
    with settings(spark, {TASK_BYTES_SETTING: "512"}):
        open_balances(warehouse, jan(0))
    df = warehouse.read(BALANCES)
    assert len(df.inputFiles()) > 1
    assert_matches_sql(df, odd_dataset, jobs_sql.OPENING_BALANCE)


def test_seed_balances_without_snapshots(warehouse):
    marts.seed_balances(warehouse, jan(0))
    assert warehouse.read(BALANCES).isEmpty()
    assert marts.get_balance_watermark(warehouse) == jan(0)


def test_report_account_versions_use_multiple_partitions(spark, odd_dataset, writes):
    warehouse = Warehouse.over_dataset(spark, odd_dataset)
    with settings(spark, {TASK_BYTES_SETTING: str(2**40)}):
        marts.rebuild_marts(warehouse, DayRange(jan(1), jan(31)))
    with settings(spark, {TASK_BYTES_SETTING: "2048"}):
        marts.fill_form101(warehouse, [jan(32)])
    (report_plan,) = (plan for plan in writes if "turn_deb_rub" in plan)
    _, window_subplan = report_plan.split("Window [lag(data_actual_date")
    shuffle = next(line for line in window_subplan.splitlines() if "Exchange" in line)
    assert get_max_shuffle_partitions("account_rk", shuffle) > 1
    assert_matches_sql(warehouse.read(REPORT), odd_dataset, jobs_sql.FORM101)


@pytest.mark.parametrize("load", ["load_postings", "load_balances"])
def test_load_write_partitions_scale_with_input_size(spark, odd_dataset, writes, load):
    df = getattr(jobs, load)(spark, odd_dataset)
    (num_tasks,) = re.findall(
        r"partitioning\(\w+_date#\d+, (\d+)\), REBALANCE", "\n".join(writes)
    )
    assert int(num_tasks) > 1
    assert_matches_sql(df, odd_dataset, getattr(jobs_sql, load.upper()))


@pytest.mark.usefixtures("writes")
def test_small_upsert_into_large_partition_uses_multiple_tasks(spark, warehouse):
    existing_df = spark.range(20_000, numPartitions=4).selectExpr(
        "DATE '2017-12-31' AS on_date", "id AS account_rk", "0 AS balance_out"
    )
    warehouse.table(SNAPSHOTS).overwrite(
        existing_df, promise=WriteGuarantee.SIZED_PARTITIONS
    )
    csv_lines = ["ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT", "31.12.2017;7;1;5"]
    metadata = {"delivery_no": 1, "extract_name": SNAPSHOTS.name, "file_no": 1}
    rows = [
        metadata | {"line_no": n, "line_text": text}
        for n, text in enumerate(csv_lines, 1)
    ]
    loads.load_table(
        warehouse, as_raw_lines(make_df(spark, TEXT_LINES, rows)), extracts.SNAPSHOTS
    )
    df = warehouse.read(SNAPSHOTS)
    assert len(df.inputFiles()) > 1
    assert df.selectExpr("count(*)", "sum(balance_out * account_rk)").first() == (
        20_000,
        35,
    )


def test_turnover_scans_postings_in_small_splits(spark, odd_dataset, largest_scan):
    df = jobs.turnover_range(spark, odd_dataset)
    assert 0 < largest_scan[TURNOVER.name] <= 8192
    assert_matches_sql(df, odd_dataset, jobs_sql.TURNOVER_RANGE)


def test_report_scans_marts_in_small_splits(spark, odd_dataset, largest_scan):
    df = jobs.form101_export(spark, odd_dataset)
    assert 0 < largest_scan[REPORT.name] <= 8192
    assert_matches_sql(df, odd_dataset, jobs_sql.FORM101_EXPORT)


def test_balance_range_scans_turnover_in_small_splits(spark, odd_dataset, largest_scan):
    df = jobs.balance_range(spark, odd_dataset)
    assert 0 < largest_scan[BALANCES.name] <= 8192
    assert_matches_sql(df, odd_dataset, jobs_sql.BALANCE_RANGE)


def test_truncated_marts_are_rebuilt_with_small_splits(
    spark, odd_dataset, largest_scan
):
    original_conf = spark.conf.getAll
    df = jobs.mart_reset(spark, odd_dataset)
    assert all(
        0 < largest_scan[spec.name] <= 8192 for spec in (TURNOVER, BALANCES, REPORT)
    )
    assert spark.conf.getAll == original_conf
    assert_matches_sql(df, odd_dataset, jobs_sql.MART_RESET)
