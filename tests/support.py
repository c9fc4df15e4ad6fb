"""Helpers for building test tables and comparing Spark results against DuckDB."""

import inspect
from collections import Counter
from contextlib import contextmanager
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import Ledger


def jan(day: int) -> date:
    """Return a date relative to January 2018, where 0 is 31 December and 32 is 1 February."""
    return date(2017, 12, 31) + timedelta(days=day)


def make_arrow_table(ddl: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts.

    Missing dict keys become nulls. Decimal values may be given as integers or strings.
    """
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        dict(row if isinstance(row, dict) else zip(schema.names, row)) for row in rows
    ]
    for name in (field.name for field in schema if pa.types.is_decimal(field.type)):
        for record in records:
            if record.get(name) is not None:
                record[name] = Decimal(record[name])
    return pa.Table.from_pylist(records, schema)


def make_df(spark, schema, rows):
    """Create a DataFrame using a table spec or a DDL string as the schema."""
    ddl = getattr(schema, "ddl", schema)
    return spark.createDataFrame(make_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def make_ledger(spark, tables) -> Ledger:
    return Ledger(lambda spec: make_df(spark, spec, tables.get(spec, [])))


def write_dataset(folder: Path, tables) -> str:
    for spec, rows in tables.items():
        pq.write_table(
            make_arrow_table(spec.ddl, rows), folder / f"{spec.name}.parquet"
        )
    return str(folder)


def rows_of(df) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(tuple(row) for row in df.collect())


def connect_duckdb(folder) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(df, folder, sql: str) -> None:
    def normalize_row(row):
        return tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )

    expected = connect_duckdb(folder).sql(sql)
    assert df.columns == list(expected.columns)
    actual_rows = Counter(map(normalize_row, df.collect()))
    expected_rows = Counter(map(normalize_row, expected.fetchall()))
    assert expected_rows, "the comparison would prove nothing"
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == (
        Counter(),
        Counter(),
    )


def pair_queries_with_sql(queries_module, sql_module) -> dict:
    """Map query names to (function, SQL) pairs, skipping queries with no same-named statement."""
    return {
        name: (query, getattr(sql_module, name.upper()))
        for name, query in inspect.getmembers(queries_module, inspect.isfunction)
        if query.__module__ == queries_module.__name__
        and hasattr(sql_module, name.upper())
    }


@contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df) -> str:
    """Return the physical plan as text. After an action, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_write_plans(monkeypatch, spec) -> list[str]:
    """Return a list that collects the physical plan of each subsequent write to the table."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path):
        if f"/{spec.name}/" in path:
            plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans
