"""Run the warehouse jobs. The exit status is 1 if a job or the load of any extract failed."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from tallyhouse.days import DayRange
from tallyhouse.jobs import exchange, inserts, loads, marts
from tallyhouse.jobs.close import close_month
from tallyhouse.operators.scratch import scratch_scope
from tallyhouse.plans.rates import RateRule
from tallyhouse.schemas import DETAIL_TABLES, LOG, MARTS, TABLES_BY_NAME
from tallyhouse.session import build_session
from tallyhouse.sources.extracts import ALL_EXTRACTS
from tallyhouse.sources.run_log import ERROR
from tallyhouse.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    spark = spark or build_session()
    with scratch_scope(spark):
        steps = _run(Warehouse(spark, args.warehouse), args)
    for step in steps:
        print(
            f"delivery {step.delivery_no} {step.table_name}: {step.status}, {step.message}"
        )
    return int(any(step.status == ERROR for step in steps))


def _run(warehouse: Warehouse, args: Namespace) -> list[loads.LoadStep]:
    match args.command:
        case "init":
            warehouse.create()
            warehouse.log.migrate()
        case "load":
            extracts = [
                e for e in ALL_EXTRACTS if not args.table or e.name in args.table
            ]
            return loads.load_folders(warehouse, args.folders, extracts)
        case "insert":
            df = warehouse.spark.read.parquet(args.path)
            print(f"inserted {inserts.insert(warehouse, args.table, df)} rows")
        case "turnover":
            marts.fill_turnover(warehouse, _get_day_range(args), args.rate_rule)
        case "seed":
            marts.seed_balances(warehouse, args.opening_day, args.rate_rule)
        case "balances":
            fill_fn = marts.backfill_balances if args.resume else marts.fill_balances
            fill_fn(warehouse, _get_day_range(args))
        case "report":
            marts.fill_form101(warehouse, args.report_dates)
        case "export":
            print(exchange.export_report(warehouse, args.folder))
        case "import":
            print(f"imported {exchange.import_report(warehouse, args.file)} rows")
        case "close":
            return close_month(
                warehouse,
                args.folders,
                args.report_date,
                args.opening_day,
                args.export_folder,
            )
        case "tables":
            warehouse.inventory().show(truncate=False)
        case "show":
            warehouse.read_named(args.table, args.slice).show(args.rows, truncate=False)
        case "reset":
            for name in args.marts:
                marts.reset_mart(warehouse, name)
        case "superseded":
            for spec in TABLES_BY_NAME.values():
                for folder in warehouse.table(spec).superseded_folders():
                    print(folder)
        case "compact-log":
            warehouse.table(LOG).compact()
        case "log":
            warehouse.read(LOG).orderBy("log_id", ascending=False).show(
                args.entries, 80
            )
    return []


def _get_day_range(args: Namespace) -> DayRange:
    return DayRange(args.first, args.last or args.first)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    iso_date = date.fromisoformat

    def add_command(
        name: str, summary: str, takes_day_range: bool = False
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        if takes_day_range:
            command.add_argument(
                "first", type=iso_date, help="the first day, like 2018-01-01"
            )
            command.add_argument(
                "last", type=iso_date, nargs="?", help="the last day, if another"
            )
        return command

    add_command("init", "create missing tables and bring the log's layout up to date")

    load = add_command(
        "load", "load delivery folders of extract files, in the order given"
    )
    load.add_argument("folders", nargs="+")
    extract_names = [extract.name for extract in ALL_EXTRACTS]
    load.add_argument(
        "--table", action="append", choices=extract_names, help="load only this table"
    )

    insert = add_command(
        "insert",
        "add the rows of a Parquet file, unless any breaks a rule of the table",
    )
    insert.add_argument("table", choices=[spec.name for spec in DETAIL_TABLES])
    insert.add_argument("path")

    turnover = add_command("turnover", "fill the turnover mart", takes_day_range=True)
    seed = add_command("seed", "empty the balance mart and start it from the snapshots")
    seed.add_argument("opening_day", type=iso_date)
    for command in (turnover, seed):
        command.add_argument(
            "--rate-rule", type=RateRule, choices=RateRule, default=RateRule.START
        )

    balances = add_command("balances", "fill the balance mart", takes_day_range=True)
    balances.add_argument(
        "--resume", action="store_true", help="skip days that are complete"
    )

    report = add_command("report", "fill Form 101 for the month before each date")
    report.add_argument("report_dates", type=iso_date, nargs="+")

    add_command("export", "write the report table to one file").add_argument(
        "folder", nargs="?"
    )
    add_command(
        "import", "replace the report's copy with an exported file"
    ).add_argument("file")

    close = add_command("close", "do all of the above for the month before a date")
    close.add_argument("report_date", type=iso_date)
    close.add_argument("folders", nargs="*")
    close.add_argument(
        "--opening-day",
        type=iso_date,
        help="rebuild balances from this day's snapshots",
    )
    close.add_argument("--export-folder")

    add_command("tables", "count the rows of each table")
    show = add_command("show", "print rows of a table")
    show.add_argument("table", choices=TABLES_BY_NAME)
    show.add_argument(
        "--slice", action="append", help="only this day, period end or delivery"
    )
    show.add_argument("--rows", type=int, default=20)
    reset = add_command(
        "reset", "empty marts and forget which of their days were filled"
    )
    reset.add_argument("marts", nargs="+", choices=[spec.name for spec in MARTS])
    add_command("superseded", "list the data folders that no table uses any more")
    add_command(
        "compact-log", "merge the log's many small files; run it while no job does"
    )
    add_command("log", "show the newest log entries").add_argument(
        "--entries", type=int, default=20
    )
    return parser
