"""Warehouse table commits are atomic, and committed data is immutable."""

from datetime import datetime
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit

from tallyhouse import schemas
from tallyhouse.operators.constraints import ConstraintError
from tallyhouse.operators.frames import run_concurrently
from tallyhouse.operators.scratch import (
    ScratchDir,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from tallyhouse.schemas import SNAPSHOTS
from tallyhouse.sources.dataset import table_path
from tallyhouse.sources.files import Location
from tallyhouse.sources.tables import SchemaMismatchError
from tests.support import make_df, jan, rows_of, write_dataset

ROWS = [(jan(day), 1, 34, day) for day in (1, 2, 3)]


@pytest.fixture(params=["written", "attached"])
def table(request, spark, warehouse, tmp_path):
    table = warehouse.table(SNAPSHOTS)
    if request.param == "written":
        table.create(make_df(spark, SNAPSHOTS, ROWS))
    else:
        table.attach(table_path(write_dataset(tmp_path, {SNAPSHOTS: ROWS}), SNAPSHOTS))
    return table


def stored(table, slices=None):
    return sorted(rows_of(table.read(slices)).elements())


def test_replace_clears_empty_partitions_and_preserves_unlisted_ones(spark, table):
    table.replace(make_df(spark, SNAPSHOTS, [(jan(2), 7, 34, 0)]), [jan(2), jan(3)])
    assert stored(table) == [ROWS[0], (jan(2), 7, 34, 0)]
    assert stored(table, [jan(1), jan(3)]) == ROWS[:1]
    assert stored(table, []) == []


def test_self_overwrite_preserves_snapshot_isolation(table):
    original_df = table.read()
    table.overwrite(original_df.withColumn("account_rk", lit(2)))
    assert {row[1] for row in stored(table)} == {2}
    assert sorted(rows_of(original_df)) == ROWS


def test_failed_writes_leave_no_rows_or_orphan_files(spark, table):
    df = make_df(spark, SNAPSHOTS, ROWS)
    with pytest.raises(ValueError, match="other slices"):
        table.replace(df, [jan(1)])
    with pytest.raises(ConstraintError, match="unique_key"):
        table.overwrite(df.union(df))
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        table.append(table.read().withColumn("balance_out", expr("balance_out * 1e15")))
    assert stored(table) == ROWS
    assert table.superseded_folders() == []


@pytest.mark.parametrize(
    "rule, rows",
    [
        ("unique_key", [(jan(4), 1, 34, 0), (jan(4), 1, 35, 1)]),
        ("not_null on account_rk", [(jan(4), None, 34, 0)]),
    ],
)
def test_all_write_modes_enforce_constraints(spark, warehouse, tmp_path, rule, rows):
    table = warehouse.table(SNAPSHOTS)
    invalid_df = make_df(spark, SNAPSHOTS, rows)
    writes = (
        table.create,
        table.overwrite,
        table.append,
        partial(table.replace, slices=[jan(4)]),
    )
    for write in writes:
        with pytest.raises(ConstraintError, match=rule):
            write(invalid_df)
    with pytest.raises(ConstraintError, match=rule):
        table.attach(table_path(write_dataset(tmp_path, {SNAPSHOTS: rows}), SNAPSHOTS))
    assert not table.exists()


def test_append_rejects_existing_key(spark, table):
    with pytest.raises(ConstraintError, match="unique_key"):
        table.append(
            make_df(spark, SNAPSHOTS, [(jan(9), 1, 34, 0), (jan(2), 1, 35, 0)])
        )
    assert stored(table) == ROWS


def test_marks_persist_across_versions_and_compaction_until_truncate(
    table, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.tables._VERSIONS_PER_FOLDER", 3)
    for i in range(10):
        table.mark({"done": i})
    table.compact()
    assert (stored(table), table.marks()) == (ROWS, {"done": 9})
    table.truncate()
    assert table.marks() == {}


def test_interrupt_before_commit_leaves_table_unchanged(table, monkeypatch):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(Location, "create_text", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        table.overwrite(table.read().limit(1), marks={"done": 1})
    assert (stored(table), table.marks()) == (ROWS, {})
    assert len(table.superseded_folders()) == 1


def test_append_resolves_columns_by_name_and_fills_missing_with_null(spark, table):
    table.append(make_df(spark, "account_rk int, on_date date", [(9, jan(1))]))
    table.compact()
    assert stored(table, [jan(1)]) == [ROWS[0], (jan(1), 9, None, None)]
    table.truncate()
    assert stored(table) == []


def test_concurrent_appends_are_all_committed(spark, warehouse):
    table = warehouse.table(SNAPSHOTS)
    run_concurrently(
        spark, [partial(table.append, make_df(spark, SNAPSHOTS, [row])) for row in ROWS]
    )
    assert stored(table) == ROWS


def test_legacy_schema_blocks_appends_and_migration_is_idempotent(spark, warehouse):
    log = warehouse.table(schemas.LOG)
    entry = {
        "log_id": 1,
        "start_time": datetime(2017, 12, 1),
        "error_message": " why\n",
    }
    warehouse.table(schemas.LEGACY_LOG).create(
        make_df(spark, schemas.LEGACY_LOG, [entry])
    )
    with pytest.raises(SchemaMismatchError):
        log.append(make_df(spark, schemas.LOG, []))
    with pytest.raises(SchemaMismatchError, match="error_message"):
        log.evolve(renamed={})
    warehouse.log.migrate()
    files = log.read().inputFiles()
    warehouse.log.migrate()
    assert log.read().inputFiles() == files
    assert log.read().select("message", "method").collect() == [(" why\n", None)]


def test_scratch_dir_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "neighbour").touch()
    fake_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)},
        **{
            name: getattr(spark, name)
            for name in ("sparkContext", "read", "_jvm", "_jsc")
        },
    )
    with ScratchDir(fake_session) as scratch:
        assert str(tmp_path) in scratch.store(spark.range(3)).inputFiles()[0]
    assert list(tmp_path.iterdir()) == [tmp_path / "neighbour"]


def test_scratch_scope_deletes_only_data_materialized_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = run_concurrently(spark, [partial(materialize, spark.range(3))] * 2)
        files = [Location(spark, df.inputFiles()[0]) for df in scoped_dfs]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == materialize(spark.range(3)).count() == 3


def test_cluster_requires_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=fake_context))
