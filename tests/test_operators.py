"""Test the core operators against brute-force implementations in plain Python."""

from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import accumulate
from math import ceil
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyhouse import schemas
from tallyhouse.functions.money import scale_total
from tallyhouse.operators import constraints, ordered
from tallyhouse.operators.joins import SALT_COLUMN, HotKeys, fits_broadcast, lookup_join
from tallyhouse.operators.matching import match_fifo
from tallyhouse.operators.merge import upsert
from tallyhouse.operators.versions import VersionedTable
from tests import support
from tests.support import make_df, jan, get_physical_plan, rows_of

nullable_ints = st.none() | st.integers(0, 9)
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


@pytest.fixture
def many_chunks(spark, monkeypatch):
    """Force even small inputs to span multiple tasks and chunks."""
    monkeypatch.setattr(ordered, "_ROWS_PER_CHUNK", 16)
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_periods_resolve_overlapping_versions_by_latest_start_date(spark):
    rng = Random(1)
    versions = [
        (entity, start, rng.choice([None, *range(start - 2, 40)]))
        for entity in range(400)
        for start in rng.sample(range(30), entity % 9)
    ]
    expected = {}
    for entity, start, end in sorted(versions):
        expected |= {
            (entity, day): start for day in range(start, -1 if end is None else end + 1)
        }

    rows = [
        (entity, jan(s), None if e is None else jan(e), s) for entity, s, e in versions
    ]
    schema = "id long, since date, until date, tag int"
    table = VersionedTable(make_df(spark, schema, rows), "id", "since", "until")
    actual = [
        ((entity, day), tag)
        for entity, valid_from, valid_to, tag in table.periods("tag").collect()
        for day in range((valid_from - jan(0)).days, (valid_to - jan(0)).days + 1)
    ]
    assert sorted(actual) == sorted(expected.items())


def test_periods_handle_thousands_of_nested_versions(spark):
    depth = 3000
    rows = [(1, jan(-n), jan(n), n) for n in range(depth)]
    schema = "id long, since date, until date, tag int"
    periods = VersionedTable(
        make_df(spark, schema, rows), "id", "since", "until"
    ).periods("tag")
    expected = [(1, jan(n), jan(n), abs(n)) for n in range(1 - depth, depth)]
    assert sorted(rows_of(periods)) == expected


def test_nearest_returns_as_of_version_or_falls_back_to_earliest(spark):
    df = make_df(
        spark, "id long, since date", [(1, jan(5)), (1, jan(10)), (1, jan(20))]
    )
    table = VersionedTable(df, "id", "since", None)
    expected = {jan(1): jan(5), jan(10): jan(10), jan(19): jan(10), jan(25): jan(20)}
    assert {day: table.nearest(day).first().since for day in expected} == expected
    batch_result = table.nearest_each(list(expected), "day").select("day", "since")
    assert rows_of(batch_result) == Counter(expected.items())


@pytest.mark.usefixtures("many_chunks")
@pytest.mark.parametrize(
    "scan",
    [ordered.running, ordered.running_in_mixed_groups, ordered.running_in_small_groups],
)
def test_running_totals_carry_across_chunks(spark, scan):
    rng = Random(2)
    values = [None, *(Decimal(n).scaleb(-8) for n in range(-50, 50))]
    rows = [
        (rng.choice(["hot", None, str(n % 300)]), n, rng.choice(values))
        for n in range(3000)
    ]
    rows += [("hot", 3000, Decimal(1))] * 1500
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    expected = Counter(
        (*row, row_number, running_total, running_max)
        for group_rows in groups.values()
        for (row_number, row), running_total, running_max in zip(
            enumerate(group_rows, 1),
            accumulate(value or 0 for *_, value in group_rows),
            accumulate((position % 977 for _, position, _ in group_rows), max),
        )
    )
    shuffled_df = make_df(
        spark, "name string, place int, value decimal(23,8)", rows
    ).repartition(5)
    sums = {"number": lit(1), "total": col("value")}
    maxima = {"peak": expr("place % 977")}
    assert rows_of(scan(shuffled_df, ["name"], ["place"], sums, maxima)) == expected


@pytest.mark.usefixtures("many_chunks")
def test_values_at_ranks_are_exact(spark):
    rng = Random(3)
    groups = {
        "wide": [rng.randint(-(10**9), 10**12) for _ in range(1000)],
        "one bin": [10**15 + rng.randrange(300) for _ in range(1000)],
        None: [0, 0, -1],
        "single": [5],
    }
    rows = [(name, v) for name, values in groups.items() for v in [*values, None]]
    rows.append(("void", None))
    ranks = {"least": "1", "p90": "ceil(0.9 * n)", "most": "n"}
    actual = ordered.values_at_ranks(
        make_df(spark, "name string, v long", rows), ["name"], "v", ranks
    )
    assert rows_of(actual) == Counter(
        (name, len(v), min(v), sorted(v)[ceil(9 * len(v) / 10) - 1], max(v))
        for name, v in groups.items()
    )


@pytest.mark.usefixtures("many_chunks")
@pytest.mark.parametrize("scan", [ordered.running, ordered.running_in_small_groups])
def test_fifo_matching_equals_unit_by_unit_pairing(spark, scan):
    rng = Random(4)
    entries = [
        (n % 7 // 4, rng.random() < 0.5, n, rng.randint(1, 4)) for n in range(300)
    ]
    entries.append((9, True, 0, 5))

    def expand_units(group, side):
        return [
            item
            for g, s, item, n in entries
            if (g, s) == (group, side)
            for _ in range(n)
        ]

    expected = Counter(
        (g, *pair)
        for g in (0, 1)
        for pair in zip(expand_units(g, True), expand_units(g, False))
    )
    df = make_df(spark, "g int, is_left boolean, item int, quantity long", entries)
    actual = match_fifo(df, ["g"], scan).collect()
    assert sorted((row[:3], row.quantity) for row in actual) == sorted(expected.items())


@few_examples
@given(
    stored=st.dictionaries(
        st.integers(0, 5), st.tuples(nullable_ints, nullable_ints, nullable_ints)
    ),
    changes=st.lists(
        st.tuples(st.integers(0, 8), nullable_ints, nullable_ints), min_size=5
    ),
)
def test_upsert_matches_sequential_changes_and_is_idempotent(spark, stored, changes):
    expected = dict(stored)
    for key, preserved, updated in changes:
        preserved, _, target_only = expected.get(key, (preserved, None, None))
        expected[key] = (preserved, updated, target_only)
    schema = "k int, kept int, updated int"
    target_df = make_df(
        spark, f"{schema}, absent int", [(k, *v) for k, v in stored.items()]
    )
    source_df = make_df(
        spark, f"n int, {schema}", [(n, *change) for n, change in enumerate(changes)]
    )
    first_run = upsert(target_df, source_df, ["k"], ["updated"], ["n"])
    second_run = upsert(first_run, source_df, ["k"], ["updated"], ["n"])
    assert (
        rows_of(first_run)
        == rows_of(second_run)
        == Counter((k, *v) for k, v in expected.items())
    )


def make_skewed_facts(spark):
    return spark.range(90_000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, -1, id) AS k"
    )


def test_only_hot_key_is_salted_into_small_buckets(spark):
    facts = make_skewed_facts(spark)
    bucket_counts = HotKeys(facts).split(facts, ["k"]).groupBy("k", SALT_COLUMN).count()
    assert bucket_counts.agg(F.max("count")).first()[0] < 90_000 / 16
    assert bucket_counts.filter(f"k >= 0 AND {SALT_COLUMN} > 0").isEmpty()


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    facts = make_skewed_facts(spark)
    dimension = spark.range(-1, 500).selectExpr("int(id) AS k", "-id AS v")
    salted = lookup_join(facts, dimension, ["k"], how)
    assert SALT_COLUMN in get_physical_plan(salted)
    assert rows_of(salted) == rows_of(facts.join(dimension, "k", how))


def test_lookup_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_scale_total_is_exact_for_large_totals(spark):
    rng = Random(5)
    with localcontext(prec=60):
        pairs = [
            tuple(Decimal(rng.randint(-(10**n), 10**n)).scaleb(-8) for n in (28, 13))
            for _ in range(300)
        ] + [(Decimal("-3.00000001"), Decimal("0.5"))]
        expected = [(a * b).quantize(Decimal("1e-8"), ROUND_HALF_UP) for a, b in pairs]
    df = make_df(spark, "a decimal(38,8), b decimal(15,8)", pairs)
    products = df.select(scale_total(col("a"), col("b")))
    assert [row[0] for row in products.collect()] == expected


def test_constraints_count_every_violation_type(spark):
    df = make_df(
        spark,
        schemas.RATES.ddl.replace(schemas.RATE, "double"),
        [
            (jan(1), None, 1, 1e6, "АБВ"),
            (jan(1), None, 1, 1.0, "АБВГ"),
            {"currency_rk": 2},
        ],
    )
    with pytest.raises(constraints.ConstraintError) as exc_info:
        constraints.enforce_constraints(df, schemas.RATES)
    assert set(str(exc_info.value).split("rules: ")[1].split("; ")) == {
        "unique_key on currency_rk, data_actual_date: 1 rows",
        "not_null on data_actual_date: 1 rows",
        "domain on reduced_cource: 1 rows",
        "domain on code_iso_num: 1 rows",
    }


def test_large_but_highly_compressed_table_is_not_broadcast(spark, tmp_path):
    keys_df = spark.range(8_000_000).selectExpr(
        "int(id div 1000) AS day", "id % 1000 AS account_rk"
    )
    keys_df.write.parquet(str(tmp_path / "many keys"))
    parquet_df = spark.read.parquet(str(tmp_path / "many keys"))
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 3_000_000
    assert not fits_broadcast(parquet_df)
    assert fits_broadcast(parquet_df.filter("day = 0"))
    assert not fits_broadcast(
        spark.range(2000).selectExpr("explode(sequence(1, 2000))")
    )
