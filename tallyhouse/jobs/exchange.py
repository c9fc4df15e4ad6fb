"""Export the report table to a file, and import an exported file into the copy table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import check_domain, enforce_constraints
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.scratch import ScratchDir
from tallyhouse.schemas import REPORT, REPORT_AMOUNTS, REPORT_COPY
from tallyhouse.sources.files import Location
from tallyhouse.sources.report_file import read_file, write_file
from tallyhouse.sources.run_log import FILE_JOB
from tallyhouse.sources.warehouse import Warehouse

EXPORT_FILE = "f101_data.csv"


def export_report(warehouse: Warehouse, folder: object | None = None) -> str:
    """Write all report periods to a single file in `folder` and return its path.

    The folder defaults to `export` under the warehouse root.
    """
    out_dir = (
        warehouse.root / "export"
        if folder is None
        else Location(warehouse.spark, folder)
    )
    with warehouse.log.run(REPORT, FILE_JOB) as run:
        report_df = warehouse.read(REPORT)
        out_file = write_file(report_df, REPORT, out_dir, EXPORT_FILE)
        run.succeeded(report_df.count(), f"exported to {out_file}")
    return out_file.path


def import_report(warehouse: Warehouse, path: str) -> int:
    """Overwrite the copy table from the file at `path` and return the row count.

    The table is unchanged if the file has a malformed value, a length violation or a duplicate key.
    """
    copy_table = warehouse.table(REPORT_COPY)
    with warehouse.log.run(REPORT_COPY, FILE_JOB) as run, ScratchDir(
        warehouse.spark
    ) as scratch:
        staged_df = scratch.store(read_file(warehouse.spark, path, REPORT_COPY))
        enforce_constraints(staged_df, REPORT_COPY, check_domain)
        copy_table.overwrite(staged_df)
        row_count = copy_table.read().count()
        run.succeeded(row_count, f"imported from {path}")
    return row_count


def compare_report_with_copy(warehouse: Warehouse) -> DataFrame:
    """Reconcile the report with its copy, returning both values and a mismatch flag per measure.

    A value is null if its row is missing from that table. The comparison is null-safe.
    """
    specs = {"report_value": REPORT, "copy_value": REPORT_COPY}
    measures_df = union_all(
        warehouse.read(spec).unpivot(REPORT.key, REPORT_AMOUNTS, "measure", value_col)
        for value_col, spec in specs.items()
    )
    paired_df = measures_df.groupBy(*REPORT.key, "measure").agg(
        *(F.max(c).alias(c) for c in specs)
    )
    return paired_df.selectExpr(
        "*", "report_value IS DISTINCT FROM copy_value AS differs"
    )
