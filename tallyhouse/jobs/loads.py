"""Load extract deliveries into the detail layer.

The result is equivalent to loading deliveries sequentially, table by table, and stopping each
delivery at the first extract that is missing or has an invalid line. In practice, all lines are
validated first to determine which extracts to apply, and then each table is written once.
Loads are idempotent, so an interrupted run can be restarted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from tallyhouse.operators.frames import create_literal_df, run_concurrently, union_all
from tallyhouse.operators.merge import upsert
from tallyhouse.operators.scratch import ScratchDir
from tallyhouse.operators.sizing import small_tasks
from tallyhouse.schemas import QUARANTINE
from tallyhouse.sources.dataset import TEXT_LINES
from tallyhouse.sources.deliveries import read_deliveries
from tallyhouse.sources.extracts import (
    ALL_EXTRACTS,
    FILE_ORDER,
    ExtractSpec,
    nullify_lines,
    parse,
    get_rejected_lines,
    sound,
)
from tallyhouse.sources.files import Location
from tallyhouse.sources.run_log import ERROR, FILE_JOB, SUCCESS, JobRun
from tallyhouse.sources.tables import WriteGuarantee
from tallyhouse.sources.warehouse import Warehouse

SKIPPED = "skipped"


@dataclass
class LoadStep:
    """The result of loading one delivery's extract into one table.

    `records_count` is the number of data lines loaded, not the number of rows changed.
    `table_rows`, if requested, is the table's row count after the step.
    """

    delivery_no: int
    table_name: str
    status: str
    message: str
    records_count: int | None = None
    table_rows: int | None = None


def load_folders(
    warehouse: Warehouse,
    folders: Sequence[str],
    extracts: Sequence[ExtractSpec] = ALL_EXTRACTS,
    count_rows: bool = False,
) -> list[LoadStep]:
    """Load delivery folders of extract files, in the order given.

    A folder's delivery number is permanent, so reloading it replaces only its own quarantined
    lines. If a file is unreadable, the error is logged and raised.
    """
    delivery_nos = assign_delivery_numbers(warehouse, folders)
    steps = []
    # A batch is applied in delivery number order, so start a new one if the number doesn't increase.
    boundaries = [
        i for i in range(1, len(delivery_nos)) if delivery_nos[i] <= delivery_nos[i - 1]
    ]
    for batch in map(slice, [0, *boundaries], [*boundaries, None]):
        with ScratchDir(warehouse.spark) as scratch:
            with warehouse.log.run(TEXT_LINES, FILE_JOB):
                read_batch = partial(
                    read_deliveries, warehouse.spark, folders[batch], scratch
                )
                lines = read_batch(extracts, delivery_nos[batch])
            steps += load_deliveries(
                warehouse, lines, extracts, delivery_nos[batch], count_rows
            )
    return steps


def assign_delivery_numbers(warehouse: Warehouse, folders: Sequence[str]) -> list[int]:
    """Return the delivery number of each folder.

    A new folder gets the next available number, which is saved in the quarantine table's metadata.
    """
    quarantine = warehouse.table(QUARANTINE)
    known_nos = quarantine.marks()
    paths = [Location(warehouse.spark, folder).absolute() for folder in folders]
    next_no = 1 + max(map(int, [*known_nos.values(), *quarantine.slices()]), default=0)
    new_nos = dict(
        zip(
            dict.fromkeys(path for path in paths if path not in known_nos),
            count(next_no),
        )
    )
    if new_nos:
        quarantine.mark(new_nos)
    return [{**known_nos, **new_nos}[path] for path in paths]


def load_table(
    warehouse: Warehouse, lines: DataFrame, extract: ExtractSpec
) -> list[LoadStep]:
    """Load one extract type from the deliveries that contain it, ignoring other extracts."""
    return load_deliveries(warehouse, extract.own(lines), [extract])


def load_deliveries(
    warehouse: Warehouse,
    lines: DataFrame,
    extracts: Sequence[ExtractSpec] = ALL_EXTRACTS,
    expected_nos: Sequence[int] = (),
    count_rows: bool = False,
) -> list[LoadStep]:
    """Load all deliveries in `lines`, quarantine invalid lines and log every attempted load.

    Failed extracts are reported in the returned steps rather than raised. A delivery listed in
    `expected_nos` that has no lines is marked as failed instead of being silently ignored.
    """
    spark = warehouse.spark
    loaders = [_TableLoader(warehouse, lines, extract) for extract in extracts]
    try:
        with ScratchDir(spark) as scratch:
            check_tasks = [partial(loader.check, scratch) for loader in loaders]
            delivered_extracts, *_ = run_concurrently(
                spark, [partial(_get_delivered_extracts, lines), *check_tasks]
            )
            delivery_nos = sorted(
                {number for number, _ in delivered_extracts}.union(expected_nos)
            )
            steps = [
                step
                for number in delivery_nos
                for step in _plan_delivery_steps(number, loaders, delivered_extracts)
            ]
            bad_lines = union_all(
                get_rejected_lines(loader.parsed) for loader in loaders
            )
            quarantine_task = partial(
                _write_quarantine, warehouse, bad_lines, extracts, delivery_nos
            )
            write_tasks = [
                quarantine_task,
                *(partial(loader.apply, count_rows) for loader in loaders),
            ]
            with small_tasks(
                lines, *(loader.stored() for loader in loaders if loader.merges())
            ):
                run_concurrently(spark, write_tasks)
    finally:
        warehouse.log.append(
            [entry for loader in loaders for entry in loader.run.entries]
        )
    return steps


def validate_extracts(
    warehouse: Warehouse,
    lines: DataFrame,
    extracts: Sequence[ExtractSpec] = ALL_EXTRACTS,
) -> DataFrame:
    """Validate all lines without loading them, then quarantine and return the invalid ones."""
    quarantine = warehouse.table(QUARANTINE)
    delivery_nos = quarantine.slices_of(lines)
    bad_lines = union_all(
        get_rejected_lines(parse(lines, extract)) for extract in extracts
    )
    _write_quarantine(warehouse, bad_lines, extracts, delivery_nos)
    return quarantine.read(delivery_nos)


def load_steps_to_df(spark: SparkSession, steps: Sequence[LoadStep]) -> DataFrame:
    ddl = "delivery_no long, table_name string, status string, records_count long, table_rows long"
    rows = [
        (s.delivery_no, s.table_name, s.status, s.records_count, s.table_rows)
        for s in steps
    ]
    return create_literal_df(spark, rows, ddl)


class _TableLoader:
    """Loads one detail table in a run. Call `check`, then `add_step` per delivery, then `apply`."""

    parsed: DataFrame

    def __init__(
        self, warehouse: Warehouse, lines: DataFrame, extract: ExtractSpec
    ) -> None:
        self.extract = extract
        self.run = JobRun(extract.table, FILE_JOB)
        self._table = warehouse.table(extract.table)
        self._lines = extract.own(lines)
        self._latest: list[int] = []
        self._verdicts: dict[int, Row] = {}
        self._steps: list[LoadStep] = []

    def check(self, scratch: ScratchDir) -> None:
        """Parse all lines, staging the invalid ones and those that are likely to be written.

        A table without a key is overwritten by a single delivery, so it only needs the latest
        delivery and the previous one as a fallback.
        """
        with self.run:
            parsed_df = parse(self._lines, self.extract)
            if not self.extract.table.key:
                self._latest = sorted(
                    self._lines.agg(collect_set("delivery_no")).first()[0]
                )[-2:]
                parsed_df = nullify_lines(
                    parsed_df, ~col("delivery_no").isin(self._latest)
                )
            self.parsed = scratch.store(parsed_df)
            counts_df = self.parsed.groupBy("delivery_no").agg(
                F.count("*").alias("lines"), F.count("reason").alias("bad_lines")
            )
            self._verdicts = {row.delivery_no: row for row in counts_df.collect()}

    def add_step(
        self, delivery_no: int, is_delivered: bool, upstream_succeeded: bool
    ) -> LoadStep:
        counts = self._verdicts.get(delivery_no, Row(lines=0, bad_lines=0))
        make_step = partial(LoadStep, delivery_no, self.extract.name)
        if not upstream_succeeded:
            step = make_step(SKIPPED, "an earlier extract failed")
        elif not is_delivered:
            step = make_step(ERROR, "the extract is absent")
        elif counts.bad_lines:
            message = f"{counts.bad_lines} of {counts.lines} lines are bad"
            step = make_step(ERROR, f"{message}; see {QUARANTINE.full_name}")
        else:
            step = make_step(SUCCESS, f"loaded {counts.lines} lines", counts.lines)
        self._steps.append(step)
        return step

    def merges(self) -> bool:
        """Return whether `apply` will upsert, possibly rewriting far more rows than delivered."""
        return bool(self.extract.table.key) and any(
            step.status == SUCCESS for step in self._steps
        )

    def stored(self) -> DataFrame:
        with self.run:
            return self._table.read()

    def apply(self, count_rows: bool) -> None:
        """Commit the successful extracts in a single write and record a log entry per attempt."""
        with self.run:
            accepted_nos = [
                step.delivery_no for step in self._steps if step.status == SUCCESS
            ]
            if count_rows:
                self._count_rows(self._rows_of(accepted_nos))
            if accepted_nos and self.extract.table.key:
                self._upsert(self._rows_of(accepted_nos))
            elif accepted_nos:
                self._table.overwrite(self._replacement(accepted_nos[-1]))
        for step in self._steps:
            message = f"delivery {step.delivery_no}: {step.message}"
            if step.status == SUCCESS:
                self.run.succeeded(step.records_count, message)
            elif step.status == ERROR:
                self.run.failed(message)

    def _rows_of(self, delivery_nos: list[int]) -> DataFrame:
        return sound(self.parsed).filter(col("delivery_no").isin(delivery_nos))

    def _replacement(self, delivery_no: int) -> DataFrame:
        """Return one delivery's rows. Only the latest two are staged; older ones are reparsed."""
        if delivery_no in self._latest:
            return self._rows_of([delivery_no])
        return sound(
            parse(self._lines.filter(col("delivery_no") == delivery_no), self.extract)
        )

    def _upsert(self, updates_df: DataFrame) -> None:
        """Upsert `updates_df`, rewriting only the affected partitions of a partitioned table."""
        table, spec = self._table, self.extract.table
        partitions = table.slices_of(updates_df) if spec.slice_by else None
        merged_df = upsert(
            table.read(partitions),
            updates_df,
            spec.key,
            self.extract.updated,
            FILE_ORDER,
        )
        if partitions is None:
            table.overwrite(merged_df, promise=WriteGuarantee.DISTINCT_KEYS)
        else:
            table.replace(merged_df, partitions, promise=WriteGuarantee.DISTINCT_KEYS)

    def _count_rows(self, updates_df: DataFrame) -> None:
        """Set each step's `table_rows`, counting a new key in the first delivery containing it."""
        existing_df = self._table.read()
        key_cols = list(self.extract.table.key)
        if key_cols:
            keys_df = union_all(
                [
                    existing_df.select(*key_cols),
                    updates_df.select(*key_cols, "delivery_no"),
                ]
            )
            first_delivery_sql = "if(count(delivery_no) = count(*), min(delivery_no), NULL) AS delivery_no"
            counts_df = (
                keys_df.groupBy(*key_cols)
                .agg(expr(first_delivery_sql))
                .groupBy("delivery_no")
                .count()
            )
            insert_counts = dict(counts_df.collect())
        else:
            insert_counts = {None: existing_df.count()}
        row_count = insert_counts.get(None, 0)
        for step in self._steps:
            if step.status == SUCCESS:
                row_count = (
                    row_count + insert_counts.get(step.delivery_no, 0)
                    if key_cols
                    else step.records_count
                )
            step.table_rows = row_count


def _get_delivered_extracts(lines: DataFrame) -> set[tuple[int, str]]:
    return set(
        map(tuple, lines.select("delivery_no", "extract_name").distinct().collect())
    )


def _plan_delivery_steps(
    delivery_no: int,
    loaders: Sequence[_TableLoader],
    delivered_extracts: set[tuple[int, str]],
) -> list[LoadStep]:
    steps: list[LoadStep] = []
    for loader in loaders:
        upstream_succeeded = all(step.status == SUCCESS for step in steps)
        is_delivered = (delivery_no, loader.extract.name) in delivered_extracts
        steps.append(loader.add_step(delivery_no, is_delivered, upstream_succeeded))
    return steps


def _write_quarantine(
    warehouse: Warehouse,
    bad_lines: DataFrame,
    extracts: Sequence[ExtractSpec],
    delivery_nos: list[int],
) -> None:
    """Overwrite the quarantined lines for the given extracts and deliveries."""
    table = warehouse.table(QUARANTINE)
    is_revalidated = col("extract_name").isin([extract.name for extract in extracts])
    table.replace(
        table.read(delivery_nos).filter(~is_revalidated).unionByName(bad_lines),
        delivery_nos,
    )
