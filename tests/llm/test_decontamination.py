from collections import Counter
from math import log

import numpy as np
import pytest

from tallyhouse.llm.bm25 import BM25Index
from tallyhouse.llm.decontamination import (
    LeakSearchConfig,
    flag_contamination,
    drop_contaminated,
    find_leaks,
    split_questions_and_answers,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

BENCHMARK_ITEMS = [
    (1, generate_text("first", 25, "cc"), generate_text("answer", 6, "cc")),
    (2, "Which moon of Zorblat is largest?", "Quennix"),
    (3, generate_text("long", 300, "cc"), None),
    (4, None, ""),
    (None, generate_text("nameless", 20, "cc"), None),
    *(
        (10 + n, generate_text(f"item {n}", 30), generate_text(f"reply {n}", 15))
        for n in range(20)
    ),
]


def items(spark, rows=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        make_df(spark, "item_id long, question string, answer string", rows)
    )


def make_contaminated_row(doc_id: int | None, passage: str, before: int = 70) -> tuple:
    return (
        doc_id,
        f"{generate_text(doc_id, before)} {passage}\n{generate_text('after', 50)}",
        "aa",
    )


@pytest.mark.parametrize(
    "threshold, block_entries", [(0.05, 4), (0.4, 1), (0.4, 64), (1, 7)]
)
def test_bm25_index_matches_brute_force_scoring(threshold, block_entries):
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.4, rng.integers(1, 12)) % 90 for _ in range(150)]
    queries = [rng.zipf(1.3, rng.integers(0, 60)) % 100 - 1 for _ in range(120)]
    doc_freq = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean(list(map(len, entries)))

    def bm25(query, entry) -> float:
        return sum(
            log(1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * (
                2.2
                * term_freq
                / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / avg_length))
            )
            for term, term_freq in Counter(entry).items()
            if term in query
        )

    self_scores = [bm25(entry, entry) for entry in entries]
    expected = {
        (q, e): score
        for q, query in enumerate(map(set, queries))
        for e, entry in enumerate(entries)
        if (score := bm25(query, entry) / self_scores[e]) >= threshold - 1e-9
    }
    lengths = np.array(list(map(len, entries)))
    index = BM25Index(np.concatenate(entries), lengths, threshold, block_entries)
    hits = index.search(np.concatenate(queries), np.array(list(map(len, queries))))
    actual = [((q, e), score) for batch in hits for q, e, score in zip(*batch)]
    assert len(actual) == len(expected) > 0
    assert dict(actual) == pytest.approx(expected)


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(shard_bytes=5000)]
)
def test_finds_leaks_at_any_offset_and_ignores_incidental_word_overlap(spark, search):
    (_, question, answer), long_item_words = (
        BENCHMARK_ITEMS[0],
        BENCHMARK_ITEMS[2][1].split(),
    )
    reworded = question.split()
    reworded[12] = "other"
    rows = [
        *(
            make_contaminated_row(100 + n, f"{question}? {answer}", before=n)
            for n in range(100)
        ),
        make_contaminated_row(1, "!! ".join(question.upper().split()), before=80_000),
        make_contaminated_row(2, " ".join(reworded)),
        make_contaminated_row(3, "which moon of zorblat is largest - quennix"),
        make_contaminated_row(4, " ".join(long_item_words[100:150])),
        make_contaminated_row(5, " ".join(long_item_words[203:216])),
        make_contaminated_row(None, BENCHMARK_ITEMS[4][1]),
        make_contaminated_row(53, " ".join(long_item_words[203:215])),
        make_contaminated_row(50, " ".join(sorted(question.split()))),
        make_contaminated_row(51, "Which moon of Zorblat is largest? Nobody knows."),
        make_contaminated_row(52, answer),
    ]
    leaks = find_leaks(documents(spark, rows), items(spark), search=search).collect()
    actual = {
        row.doc_id: (row.item_id, row.question_overlap, row.answer_overlap)
        for row in leaks
    }
    assert len(leaks) == len(actual)
    assert actual == {100 + n: (1, 1, 1) for n in range(100)} | {
        1: (1, 1, 0),
        2: (1, 24 / 25, 0),
        3: (2, 1, 1),
        4: (3, 50 / 300, None),
        5: (3, 13 / 300, None),
        None: (None, 1, None),
    }


def test_checks_rows_with_same_id_independently_and_counts_items_with_same_text(spark):
    leak = BENCHMARK_ITEMS[0][1]
    df = documents(
        spark,
        make_edge_case_rows()
        + [make_contaminated_row(27, leak)] * 2
        + [make_contaminated_row(None, leak)],
    )
    items_with_duplicates = items(
        spark, [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0], (99, *BENCHMARK_ITEMS[0][1:])]
    )
    report = flag_contamination(df, items_with_duplicates).collect()
    flagged = Counter(
        (row.doc_id, row.n_items, row.item_id) for row in report if row.contaminated
    )
    assert flagged == {(27, 2, 99): 2, (None, 2, 99): 1}
    assert len(report) == len(make_edge_case_rows()) + 3
    clean_df = drop_contaminated(df, items_with_duplicates)
    assert Counter(row[:3] for row in clean_df.collect()) == Counter(
        make_edge_case_rows()
    )
    assert clean_df.dtypes == df.dtypes


def test_ignores_items_below_minimum_word_count(spark):
    df = documents(spark, [make_contaminated_row(1, "none of the above")])
    short_items = items(spark, [(1, "The", None), (2, "None of", "the above")])
    assert find_leaks(df, short_items).isEmpty()
    assert (
        find_leaks(df, short_items, search=LeakSearchConfig(fewest_words=4))
        .first()
        .item_id
        == 2
    )


def test_empty_inputs_return_no_leaks(spark):
    assert flag_contamination(documents(spark, []), items(spark)).isEmpty()
    for empty_items in ([], [BENCHMARK_ITEMS[3]]):
        assert find_leaks(
            documents(spark, make_edge_case_rows()[:3]), items(spark, empty_items)
        ).isEmpty()


def test_splits_question_and_answer_at_highest_priority_delimiter(spark):
    qa_pairs = [
        ("Why? Say.", " Answer: So."),
        ("A. B?", " C. D."),
        ("A. B.", "\nC."),
        ("A.", ""),
    ]
    rows = [*enumerate(map("".join, qa_pairs)), (9, None)]
    split_df = split_questions_and_answers(
        make_df(spark, "item_id long, text string", rows)
    )
    assert [row[1:] for row in sorted(split_df.collect())] == [*qa_pairs, ("", "")]
