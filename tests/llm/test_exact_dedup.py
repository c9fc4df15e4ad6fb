from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tallyhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    flag_exact_duplicates,
    misra_gries,
)
from tests.llm.support import documents, nulls_first, make_edge_case_rows
from tests.support import get_physical_plan, rows_of

ROWS = [
    *make_edge_case_rows(),
    *((n, "copied", "aa") for n in range(100, 130)),
    (129, "copied", "aa"),
]


def groups() -> dict:
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in ROWS:
        ids_by_text[text or ""].append(doc_id)
    return {
        text: sorted(ids, key=nulls_first, reverse=True)
        for text, ids in ids_by_text.items()
    }


@pytest.mark.parametrize("counters", [3, None])
def test_assigns_canonical_id_to_every_row_on_all_code_paths(spark, counters):
    expected = Counter(
        (doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest())
        for text, ids in groups().items()
        for rank, doc_id in enumerate(ids)
    )
    assert (
        rows_of(flag_exact_duplicates(documents(spark, ROWS), counters=counters))
        == expected
    )


def test_keeps_one_complete_row_per_text_without_python_udfs(spark):
    df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(df, counters=3)
    actual = deduplicated_df.collect()
    assert deduplicated_df.dtypes == df.dtypes
    assert Counter((row.doc_id, row.text or "") for row in actual) == Counter(
        (ids[0], text) for text, ids in groups().items()
    )
    assert {value for row in actual for value in row[3:]} == {"mine"}
    assert not any(
        keyword in get_physical_plan(deduplicated_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_misra_gries_error_bound_holds_across_multiple_merge_levels(spark):
    total, counters = 60_000, 9
    digest_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 6 = 1 THEN -2 ELSE id % 5000 END AS digest"
    df = spark.range(total).selectExpr(digest_expr, "id AS serial")
    summary = dict(misra_gries(df, total, counters).collect())
    assert len(summary) <= counters
    for heavy_hitter, count in {-1: 20_000, -2: 10_000}.items():
        assert count - total / (counters + 1) <= summary[heavy_hitter] < count


def test_empty_input_returns_no_rows(spark):
    assert flag_exact_duplicates(documents(spark, [])).isEmpty()
