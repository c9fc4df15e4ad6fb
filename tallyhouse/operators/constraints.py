"""Unique key, NOT NULL, length and range constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from tallyhouse.operators.frames import create_literal_df, union_all
from tallyhouse.schemas import TableSpec

Check = Callable[[DataFrame, TableSpec], DataFrame]

_CHECK_RESULT_SCHEMA = "table_name string, rule string, columns string, rows_checked bigint, violations bigint"


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of the target table."""

    def __init__(self, table_name: str, violations: Mapping[str, int]) -> None:
        details = (f"{rule}: {count} rows" for rule, count in violations.items())
        super().__init__(f"rows for {table_name} break its rules: {'; '.join(details)}")


def check_unique_key(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Count rows with a duplicate key, excluding one occurrence of each key."""
    if not spec.key:
        return _count_violations(rows, spec, "unique_key", {})
    count_exprs = {", ".join(spec.key): "coalesce(sum(count - 1), 0)"}
    key_counts = rows.groupBy(*spec.key).count()
    return _count_violations(
        key_counts, spec, "unique_key", count_exprs, checked="coalesce(sum(count), 0)"
    )


def check_not_null(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the nulls in each required column."""
    count_exprs = {
        f.name: f"count_if({f.name} IS NULL)" for f in spec.fields if f.required
    }
    return _count_violations(rows, spec, "not_null", count_exprs)


def check_domain(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the values in each column that exceed its max length or fail to cast to its type."""
    count_exprs = {}
    for field in spec.fields:
        name = field.name
        if field.max_length:
            count_exprs[name] = f"count_if(char_length({name}) > {field.max_length})"
        elif field.type != "string":
            count_exprs[name] = (
                f"count({name}) - count(try_cast({name} AS {field.type}))"
            )
    return _count_violations(rows, spec, "domain", count_exprs)


def enforce_constraints(rows: DataFrame, spec: TableSpec, *checks: Check) -> None:
    """Run `checks` (all by default) and raise `ConstraintError` listing any violated rules."""
    checks = checks or (check_unique_key, check_not_null, check_domain)
    failed = (
        union_all(check(rows, spec) for check in checks)
        .filter("violations > 0")
        .collect()
    )
    if failed:
        raise ConstraintError(
            spec.name, {f"{r.rule} on {r.columns}": r.violations for r in failed}
        )


def _count_violations(
    rows: DataFrame,
    spec: TableSpec,
    rule: str,
    count_exprs: dict[str, str],
    checked: str = "count(*)",
) -> DataFrame:
    """Evaluate all `count_exprs` in a single pass and return one result row for each."""
    if not count_exprs:
        return create_literal_df(rows.sparkSession, [], _CHECK_RESULT_SCHEMA)
    entries = ", ".join(f"'{columns}', {expr}" for columns, expr in count_exprs.items())
    return (
        rows.selectExpr(f"{checked} AS rows_checked", f"map({entries}) AS counts")
        .select("rows_checked", explode("counts").alias("columns", "violations"))
        .select(
            lit(spec.name).alias("table_name"),
            lit(rule).alias("rule"),
            "columns",
            "rows_checked",
            "violations",
        )
    )
