"""Insert-only writes. Unlike loads, inserts never upsert, so an existing key is a violation."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, expr, lit, struct, to_json

from tallyhouse.jobs.progress import invalidate_balances
from tallyhouse.operators.constraints import ConstraintError
from tallyhouse.operators.frames import create_literal_df, run_concurrently, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.scratch import ScratchDir
from tallyhouse.schemas import REFUSED_ROWS, TABLES_BY_NAME, TURNOVER
from tallyhouse.sources.extracts import ALL_EXTRACTS, ExtractSpec, parse
from tallyhouse.sources.run_log import FILE_JOB, now
from tallyhouse.sources.tables import WriteGuarantee, Table
from tallyhouse.sources.warehouse import Warehouse

_CONSTRAINT_RULES = ("not_null", "stored_key", "repeated_key", "length")
_INSERT_RESULT_SCHEMA = (
    "delivery_no long, table_name string, offered_rows long, null_rows long, stored_key_rows long,"
    " repeated_key_rows long, status string, rows_after_offer long, table_rows long"
)


@dataclass(frozen=True)
class InsertResult:
    """Batch insert result, with violation counts per rule (`faults`) and valid rows (`sound`)."""

    offered_rows: int
    faults: dict[str, int]
    sound: DataFrame
    refusal: ConstraintError | None


def insert(warehouse: Warehouse, table_name: str, df: DataFrame) -> int:
    """Insert `df` atomically and return its row count, or raise if rejected. See `insert_batch`."""
    with ScratchDir(warehouse.spark) as scratch:
        result = insert_batch(warehouse, table_name, df, scratch)
    if result.refusal:
        raise result.refusal
    return result.offered_rows


def insert_batch(
    warehouse: Warehouse, table_name: str, df: DataFrame, scratch: ScratchDir
) -> InsertResult:
    """Append `df` to the named table if every row is valid, and log the result.

    Otherwise the table is unchanged, and each invalid row is appended to `quarantine.refused_rows`
    with its first violation: a null in a required column, a key already in the table, a duplicate
    key within the batch, or a string over its maximum length.
    """
    table = warehouse.table(TABLES_BY_NAME[table_name])
    with warehouse.log.run(table.spec, FILE_JOB) as run:
        counts_sql = ", ".join(
            f"count_if(rule = '{rule}')" for rule in _CONSTRAINT_RULES
        )
        flagged_df, (row_count, *rule_counts) = scratch.store_measured(
            _flag_violations(scratch.store(table.conformed(df)), table),
            expr(f"array(count(*), {counts_sql})"),
        )
        violation_counts = dict(zip(_CONSTRAINT_RULES, rule_counts))
        valid_df = flagged_df.filter("rule IS NULL").drop("rule")
        if violations := {rule: n for rule, n in violation_counts.items() if n}:
            rejected_df = flagged_df.filter("rule IS NOT NULL").select(
                lit(table_name).alias("table_name"),
                lit(str(now())).alias("refused_at"),
                "rule",
                to_json(struct(*table.spec.columns)).alias("row_json"),
            )
            warehouse.table(REFUSED_ROWS).append(rejected_df)
            error = ConstraintError(table_name, violations)
            run.failed(f"{error}; see {REFUSED_ROWS.full_name}")
            return InsertResult(row_count, violation_counts, valid_df, error)
        if table.spec is TURNOVER:
            invalidate_balances(warehouse, table.slices_of(valid_df))
        table.append(valid_df, promise=WriteGuarantee.DISTINCT_KEYS)
        run.succeeded(row_count, f"inserted {row_count} rows")
    return InsertResult(row_count, violation_counts, valid_df, None)


def insert_extracts(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Insert each extract for a keyed table as a batch, retrying with its valid rows if rejected.

    Unparseable lines are skipped. Returns one row per batch, with the table's row count after the
    first attempt and after any retry.
    """
    keyed_extracts = (extract for extract in ALL_EXTRACTS if extract.table.key)
    tasks = [
        partial(list, _insert_deliveries(warehouse, lines, extract))
        for extract in keyed_extracts
    ]
    results = run_concurrently(warehouse.spark, tasks)
    return create_literal_df(
        warehouse.spark,
        [row for rows in results for row in rows],
        _INSERT_RESULT_SCHEMA,
    )


def _insert_deliveries(
    warehouse: Warehouse, lines: DataFrame, extract: ExtractSpec
) -> Iterator[tuple]:
    with ScratchDir(warehouse.spark) as scratch:
        parsed_df = parse(lines, extract).filter("nvl(reason, 'missing') = 'missing'")
        staged_df, delivery_nos = scratch.store_measured(
            parsed_df, collect_set("delivery_no")
        )
        for delivery_no in sorted(delivery_nos):
            result = insert_batch(
                warehouse,
                extract.name,
                staged_df.filter(f"delivery_no = {delivery_no}"),
                scratch,
            )
            count_before_retry = final_count = warehouse.read(extract.table).count()
            if result.refusal:
                insert_batch(warehouse, extract.name, result.sound, scratch)
                final_count = warehouse.read(extract.table).count()
            rule_counts = (
                result.faults[rule]
                for rule in ("not_null", "stored_key", "repeated_key")
            )
            status = "refused" if result.refusal else "accepted"
            yield delivery_no, extract.name, result.offered_rows, *rule_counts, status, count_before_retry, final_count


def _flag_violations(df: DataFrame, table: Table) -> DataFrame:
    """Add a `rule` column with the first constraint each row violates, or null if it is valid."""
    spec, key_cols = table.spec, list(table.spec.key)
    null_check = (
        " OR ".join(f"{f.name} IS NULL" for f in spec.fields if f.required) or "false"
    )
    length_checks = (
        f"length({f.name}) > {f.max_length}" for f in spec.fields if f.max_length
    )
    conditions = {"not_null": null_check}
    if key_cols:
        existing_df = table.read(
            filter(None, table.slices_of(df)) if spec.slice_by else None
        )
        keys_df = union_all(
            [
                df.filter(f"NOT ({null_check})").selectExpr(*key_cols, "1 AS new"),
                existing_df[key_cols],
            ]
        )
        key_counts_df = keys_df.groupBy(key_cols).agg(
            count("new").alias("offered"), count("*").alias("held")
        )
        df = lookup_join(
            df,
            key_counts_df.filter("offered > 0 AND held > 1"),
            key_cols,
            nulls_match=True,
        )
        conditions |= {"stored_key": "held > offered", "repeated_key": "offered > 1"}
    conditions["length"] = " OR ".join(length_checks) or "false"
    when_clauses = " ".join(
        f"WHEN {cond} THEN '{rule}'" for rule, cond in conditions.items()
    )
    return df.selectExpr(*spec.columns, f"CASE {when_clauses} END AS rule")
