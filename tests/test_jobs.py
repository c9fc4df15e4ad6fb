"""Integration tests for warehouse jobs: reruns, failure handling, recovery, file I/O and the CLI."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse import DayRange, cli
from tallyhouse.jobs import exchange, inserts, loads, marts
from tallyhouse.jobs.close import close_month
from tallyhouse.operators.constraints import ConstraintError
from tallyhouse.schemas import (
    ACCOUNTS,
    BALANCES,
    DETAIL_TABLES,
    LOG,
    POSTINGS,
    QUARANTINE,
    REPORT,
    REPORT_COPY,
    SNAPSHOTS,
    TURNOVER,
)
from tallyhouse.sources import extracts
from tallyhouse.sources.tables import Table
from tests import small_bank
from tests.support import make_df, jan, rows_of, write_dataset

JANUARY = DayRange(jan(1), jan(31))


def write_delivery(folder: Path) -> str:
    """Write the six `small_bank` tables as extract files and return the folder path."""
    folder.mkdir()
    for extract in extracts.ALL_EXTRACTS:
        date_format = (
            extract.date_format.replace("d", "%d")
            .replace("M", "%m")
            .replace("yyyy", "%Y")
        )
        names = [field.name for field in extract.fields]
        lines = [";".join(names).upper()]
        for row in small_bank.TABLES[extract.table]:
            values = [row.get(name) for name in names] if isinstance(row, dict) else row
            cells = (
                v.strftime(date_format) if isinstance(v, date) else str(v or "")
                for v in values
            )
            lines.append(";".join(cells))
        (folder / f"{extract.name}.csv").write_bytes(
            "\r\n".join(lines).encode(extract.encoding)
        )
    return str(folder)


def read_log_entries(warehouse) -> list:
    return warehouse.read(LOG).orderBy("log_id").collect()


def test_cli_runs_end_to_end_from_extracts_to_imported_report(
    spark, warehouse, tmp_path, capsys
):
    export_path = tmp_path / "out" / "f101_data.csv"
    for command in (
        "init",
        f"load {write_delivery(tmp_path / 'in')}",
        "turnover 2018-01-01 2018-01-31",
        "seed 2017-12-31",
        "balances 2018-01-01",
        "balances 2018-01-01 2018-01-31 --resume",
        "report 2018-02-01",
        f"export {export_path.parent}",
        f"import {export_path}",
        "tables",
        "compact-log",
        "log --entries 1",
    ):
        assert (
            cli.main(["--warehouse", warehouse.root.path, *command.split()], spark) == 0
        )
    warehouse.create_views()
    assert (
        small_bank.collect_report_amounts(spark.sql("SELECT * FROM dm_f101_round_f_v2"))
        == small_bank.EXPECTED_REPORT
    )
    assert "imported 2 rows" in capsys.readouterr().out
    entries = read_log_entries(warehouse)
    assert len({entry.log_id for entry in entries}) == 6 + 31 + 31 + 3
    assert all(entry.start_time <= entry.end_time for entry in entries)
    assert entries[-1].table_name == "dm.dm_f101_round_f_v2"


def test_cli_load_fails_on_missing_delivery_folder(spark, warehouse, tmp_path):
    command = ["--warehouse", warehouse.root.path, "load", str(tmp_path / "nowhere")]
    assert cli.main(command, spark) == 1
    (entry,) = read_log_entries(warehouse)
    assert entry.message == "delivery 1: the extract is absent"


def test_unreadable_file_logs_error_and_aborts_load(warehouse, tmp_path):
    folder = Path(write_delivery(tmp_path / "in"))
    # Simulate a corrupt gzip archive.
    (folder / "ft_posting_f.csv.gz").write_text("not an archive")
    with pytest.raises(Exception, match="ft_posting_f.csv.gz"):
        loads.load_folders(warehouse, [str(folder)])
    assert [entry.status for entry in read_log_entries(warehouse)] == ["error"]
    assert not warehouse.table(SNAPSHOTS).exists()


def test_invalid_extract_stops_delivery_and_preserves_existing_rows(
    warehouse, tmp_path
):
    small_bank.store(warehouse)
    folder = Path(write_delivery(tmp_path / "in"))
    with open(folder / "ft_balance_f.csv", "a") as file:
        file.write("\n31.12.2017;1;35;1\n31.12.2017;1;36;2")
    # Inject a synthetic row with an invalid date.
    with open(folder / "ft_posting_f.csv", "a") as file:
        file.write("\n31-02-2018;1;2;3;3")

    steps = loads.load_folders(warehouse, [str(folder)])

    assert [step.status for step in steps] == ["success", "error", *["skipped"] * 4]
    assert (jan(0), 1, 34, 2) in rows_of(warehouse.read(SNAPSHOTS))
    assert set(rows_of(warehouse.read(POSTINGS))) == set(small_bank.TABLES[POSTINGS])
    assert warehouse.read(QUARANTINE).collect() == [
        (1, "ft_posting_f", 1, 6, b"31-02-2018;1;2;3;3", "date")
    ]
    assert [
        (e.table_name, e.status, e.records_count) for e in read_log_entries(warehouse)
    ] == [
        ("ds.ft_balance_f", "success", 5),
        ("ds.ft_posting_f", "error", None),
    ]


def test_snapshot_load_with_extreme_dates_rewrites_only_affected_partitions(
    warehouse, tmp_path
):
    small_bank.store(warehouse)
    original_files = set(warehouse.read(SNAPSHOTS).inputFiles())
    lines = [
        "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT",
        "1.1.0001;1;34;1",
        "31.12.9999;1;34;2",
    ]
    (tmp_path / "ft_balance_f.csv").write_text("\n".join(lines))
    for _ in range(2):
        loads.load_folders(warehouse, [str(tmp_path)], [extracts.SNAPSHOTS])
    expected = [
        (date.min, 1, 34, 1),
        *small_bank.TABLES[SNAPSHOTS],
        (date.max, 1, 34, 2),
    ]
    assert sorted(warehouse.read(SNAPSHOTS).collect()) == expected
    assert original_files < set(warehouse.read(SNAPSHOTS).inputFiles())


def test_interrupted_month_close_completes_on_rerun(
    spark, warehouse, tmp_path, monkeypatch
):
    folders = [write_delivery(tmp_path / "in")]
    original_overwrite = Table.overwrite

    def fail_on_postings(table, *args, **kwargs):
        if table.spec is POSTINGS:
            raise OSError("disk lost")
        original_overwrite(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "overwrite", fail_on_postings)
        close_month(warehouse, folders, jan(32))
    close_month(warehouse, folders, jan(32))

    for spec in DETAIL_TABLES:
        assert rows_of(warehouse.read(spec)) == rows_of(
            make_df(spark, spec, small_bank.TABLES[spec])
        )
    assert (
        small_bank.collect_report_amounts(warehouse.read(REPORT_COPY))
        == small_bank.EXPECTED_REPORT
    )
    errors = [
        (e.table_name, e.message)
        for e in read_log_entries(warehouse)
        if e.status == "error"
    ]
    assert errors == [("ds.ft_posting_f", "OSError: disk lost")]


def test_next_month_close_continues_from_stored_balances(spark, warehouse):
    small_bank.store(warehouse)
    open_accounts = [
        (start, jan(99), *rest) for start, _, *rest in small_bank.TABLES[ACCOUNTS]
    ]
    warehouse.table(ACCOUNTS).overwrite(make_df(spark, ACCOUNTS, open_accounts))
    marts.extend_marts(warehouse, JANUARY)
    warehouse.table(POSTINGS).overwrite(
        make_df(spark, POSTINGS, [(jan(40), 2, 1, 8, 8)])
    )

    with pytest.raises(ValueError, match="2018-02-28 are not complete"):
        marts.extend_marts(warehouse, DayRange.month_before(date(2018, 4, 1)))
    close_month(warehouse, [], date(2018, 3, 1))

    liabilities = small_bank.collect_report_amounts(warehouse.read(REPORT_COPY))[
        "30111", "П"
    ]
    assert liabilities[2::3] == [542, None, 8, 550]


def test_turnover_rerun_clears_days_whose_postings_were_deleted(spark, warehouse):
    small_bank.store(warehouse)
    marts.fill_turnover(warehouse, JANUARY)
    warehouse.table(POSTINGS).truncate()
    marts.fill_turnover(warehouse, DayRange(jan(10), jan(11)))
    assert {row.on_date for row in warehouse.read(TURNOVER).collect()} == {jan(9)}
    assert [entry.records_count for entry in read_log_entries(warehouse)[-2:]] == [0, 0]


def test_failed_mart_job_logs_error_and_leaves_mart_unchanged(spark, warehouse):
    small_bank.store(warehouse)
    marts.fill_turnover(warehouse, JANUARY)
    original_rows = rows_of(warehouse.read(TURNOVER))
    warehouse.table(POSTINGS).append(
        make_df(spark, POSTINGS, [(jan(10), 3, 1, 10**14, 1)])
    )
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        marts.fill_turnover(warehouse, JANUARY)
    assert rows_of(warehouse.read(TURNOVER)) == original_rows
    last_entry = read_log_entries(warehouse)[-1]
    assert (last_entry.table_name, last_entry.status, last_entry.records_count) == (
        TURNOVER.full_name,
        "error",
        None,
    )
    assert "NUMERIC_VALUE_OUT_OF_RANGE" in last_entry.message


def test_backfill_recomputes_only_days_after_watermark(spark, warehouse):
    small_bank.store(warehouse)
    with pytest.raises(ValueError, match="not complete"):
        marts.backfill_balances(warehouse, JANUARY)
    marts.rebuild_marts(warehouse, JANUARY)
    mart = warehouse.table(BALANCES)
    expected = rows_of(mart.read())

    marts.fill_balances(warehouse, DayRange.single(jan(9)))
    mart.replace(make_df(spark, BALANCES, [(jan(10), 1, 0, 0)]), [jan(10)])
    assert marts.get_balance_watermark(warehouse) == jan(9)
    complete_files = set(mart.read(DayRange(jan(0), jan(9))).inputFiles())

    marts.backfill_balances(warehouse, JANUARY, step_days=15)
    assert rows_of(mart.read()) == expected
    assert complete_files < set(mart.read().inputFiles())


def test_export_import_round_trip_is_lossless(spark, warehouse, tmp_path):
    rows = [
        {
            "to_date": jan(31),
            "ledger_account": "00123",
            "characteristic": text,
            "balance_in_rub": n,
        }
        for n, text in enumerate(["П", None, "", " ", ";", '"', "\n", "\r", "\\", "#"])
    ] + [
        {
            "to_date": jan(59),
            "ledger_account": "a\r\nb",
            "balance_in_rub": "-0.00000001",
        }
    ]
    report_df = make_df(spark, REPORT, rows)
    warehouse.table(REPORT).create(report_df)
    (tmp_path / "f101_data.csv").write_text("an older export")

    path = Path(exchange.export_report(warehouse, tmp_path))

    text = path.read_text()
    assert text.startswith(";".join(REPORT.columns) + "\n")
    assert "\n;2018-01-31;;00123;П;0.00000000;" in text and ";-0.00000001;" in text
    assert exchange.import_report(warehouse, str(path)) == len(rows)
    assert rows_of(warehouse.read(REPORT_COPY)) == rows_of(report_df)


def test_import_accepts_edited_export_and_rejects_malformed_files(
    spark, warehouse, tmp_path
):
    report_row = {"to_date": jan(31), "ledger_account": "30102", "balance_in_rub": 1}
    warehouse.table(REPORT).create(make_df(spark, REPORT, [report_row]))
    path = Path(exchange.export_report(warehouse, tmp_path))
    edited_csv = path.read_text().replace("1.00000000", "2.5")
    path.write_text(edited_csv)
    exchange.import_report(warehouse, str(path))

    # Deliberately corrupted variants of the export.
    malformed_csvs = [
        edited_csv.replace("2.5", "2,5"),
        edited_csv.replace("2.5", "2.5;"),
        edited_csv.replace("2.5", "2.5E"),
        edited_csv.replace("2.5", "1E+15"),
        edited_csv.replace("2018-01-31", "2018-02-31"),
        edited_csv.replace("30102", "301020"),
        edited_csv.replace("chapter", "volume"),
        edited_csv + edited_csv.splitlines()[1],
        edited_csv[:-6],
        "",
    ]
    for content in malformed_csvs:
        path.write_text(content)
        with pytest.raises(Exception):
            exchange.import_report(warehouse, str(path))
    assert [row.balance_in_rub for row in warehouse.read(REPORT_COPY).collect()] == [
        2.5
    ]
    statuses = [entry.status for entry in read_log_entries(warehouse)]
    assert statuses == ["success"] * 2 + ["error"] * len(malformed_csvs)


def test_scientific_notation_amounts_are_imported_and_compared_exactly(
    spark, warehouse, tmp_path
):
    amounts = {
        "balance_in_rub": 0,
        "balance_in_val": "-12.5",
        "turn_deb_rub": "0.00000004",
    }
    warehouse.table(REPORT).create(
        make_df(spark, REPORT, [{"to_date": jan(31), **amounts}])
    )
    path = Path(exchange.export_report(warehouse, tmp_path))
    text = path.read_text().replace("-12.50000000", "-1.25E+1")
    path.write_text(text.replace("0.00000000", "0E-8").replace("0.00000004", "3e-8"))
    exchange.import_report(warehouse, str(path))
    comparison_rows = exchange.compare_report_with_copy(warehouse).collect()
    assert len(comparison_rows) == 12
    mismatches = [
        (row.measure, row.copy_value) for row in comparison_rows if row.differs
    ]
    assert mismatches == [("turn_deb_rub", Decimal("0.00000003"))]


def test_delivery_numbers_and_quarantined_lines_persist_across_loads(
    warehouse, tmp_path
):
    def write_snapshot_delivery(day: str, line: str) -> str:
        (tmp_path / day).mkdir()
        header = "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT"
        (tmp_path / day / "ft_balance_f.csv").write_text(f"{header}\n{line}")
        return str(tmp_path / day)

    def load(*folders: str) -> list[int]:
        steps = loads.load_folders(warehouse, folders, [extracts.SNAPSHOTS])
        return [step.delivery_no for step in steps]

    # The malformed lines are synthetic test data.
    monday = write_snapshot_delivery("monday", "bad;1;34;1")
    tuesday = write_snapshot_delivery("tuesday", "1.1.2018;1;34;2")
    assert load(monday) + load(tuesday) + load(f"{monday}/") == [1, 2, 1]
    later_folders = write_snapshot_delivery(
        "wednesday", "worse;1;34;1"
    ), write_snapshot_delivery("thursday", "1.1.2018;1;34;4")
    assert load(*later_folders, tuesday) == [3, 4, 2]
    quarantined_df = warehouse.read(QUARANTINE).select("delivery_no", "line_bytes")
    assert sorted(quarantined_df.collect()) == [
        (1, b"bad;1;34;1"),
        (3, b"worse;1;34;1"),
    ]
    assert warehouse.read(SNAPSHOTS).collect() == [(jan(1), 1, 34, 2)]


def test_cli_insert_show_and_reset_commands(spark, warehouse, tmp_path, capsys):
    def run_cli(command: str) -> str:
        assert (
            cli.main(["--warehouse", warehouse.root.path, *command.split()], spark) == 0
        )
        return capsys.readouterr().out

    small_bank.store(warehouse)
    write_dataset(tmp_path, {POSTINGS: [(jan(20), 2, 1, 777, 777)]})
    assert (
        run_cli(f"insert ft_posting_f {tmp_path}/ft_posting_f.parquet")
        == "inserted 1 rows\n"
    )
    marts.fill_turnover(warehouse, JANUARY)
    output = run_cli("show dm_account_turnover_f --slice 2018-01-20")
    assert "777" in output and "2018-01-09" not in output and not run_cli("superseded")

    log_count = len(read_log_entries(warehouse))
    run_cli("reset dm_account_turnover_f")
    turnover_df = warehouse.read(TURNOVER)
    assert turnover_df.isEmpty() and turnover_df.columns == TURNOVER.columns
    assert (warehouse.read(POSTINGS).count(), len(read_log_entries(warehouse))) == (
        5,
        log_count + 1,
    )
    assert {TURNOVER.name in folder for folder in run_cli("superseded").split()} == {
        True
    }
    with pytest.raises(ValueError, match="not a mart"):
        marts.reset_mart(warehouse, POSTINGS.name)


def test_rejected_insert_leaves_table_unchanged_and_quarantines_violations(
    spark, warehouse
):
    small_bank.store(warehouse)
    valid_row = (jan(5), 1, 34, 0)
    batches = [
        [valid_row, (jan(0), 1, 34, 0), (None, 7, 34, 0)],
        [valid_row, *[(jan(6), 1, 34, 0)] * 2],
    ]
    for rows in batches:
        with pytest.raises(ConstraintError):
            inserts.insert(warehouse, SNAPSHOTS.name, make_df(spark, SNAPSHOTS, rows))
    assert sorted(warehouse.read(SNAPSHOTS).collect()) == small_bank.TABLES[SNAPSHOTS]
    violated_rules = sorted(
        row.rule for row in warehouse.read_named("refused_rows").collect()
    )
    assert violated_rules == ["not_null", "repeated_key", "repeated_key", "stored_key"]
    assert [entry.status for entry in read_log_entries(warehouse)] == ["error", "error"]
