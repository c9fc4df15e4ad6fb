from collections import Counter, defaultdict
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from tallyhouse.llm import varints
from tallyhouse.llm.lm_scoring import fit_mixture_em, score_documents
from tests.llm.support import documents, nulls_first, make_edge_case_rows


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


def ngrams(text: str | None, order: int):
    """Yield the n-grams of orders 1 to `order` ending at each token."""
    padded = ["start"] * order + tokens(text)
    for end in range(order + 1, len(padded) + 1):
        yield [tuple(padded[end - n : end]) for n in range(1, order + 1)]


class ReferenceNgramModel:
    def __init__(self, texts: list, order: int) -> None:
        self.order = order
        self.counts = Counter(
            ngram
            for text in texts
            for token_ngrams in ngrams(text, order)
            for ngram in token_ngrams
        )
        self.contexts = Counter()
        for ngram, count in self.counts.items():
            self.contexts[ngram[:-1]] += count
        self.distinct = sum(len(ngram) == 1 for ngram in self.counts)

    def events(self, text: str | None):
        for token_ngrams in ngrams(text, self.order):
            with_known_context = [
                ngram for ngram in token_ngrams if self.contexts[ngram[:-1]]
            ]
            estimates = [
                self.counts[ngram] / self.contexts[ngram[:-1]]
                for ngram in with_known_context
            ]
            bucket = (
                len(with_known_context),
                self.contexts[with_known_context[-1][:-1]].bit_length(),
            )
            yield bucket, [1 / (self.distinct + 1), *estimates]


def generate_markov_text(seed: int) -> str:
    """Generate text in which most words are determined by the previous two."""
    rng, words = Random(seed), [seed % 7, seed % 5]
    for _ in range(80):
        words.append(
            (words[-1] + 3 * words[-2]) % 13 if rng.random() < 0.8 else seed % 13
        )
    return " ".join(f"w{word}" for word in words)


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_model(spark, order):
    rows = make_edge_case_rows() + [
        (100 + n, generate_markov_text(n), "aa") for n in range(60)
    ]
    docs_df = documents(spark, rows)
    split_df = docs_df.selectExpr(
        "doc_id", "text", "pmod(xxhash64(doc_id), 8) = 0 AS is_deleted"
    )
    training_rows = [
        row for row in split_df.collect() if row.doc_id is not None and row.doc_id % 4
    ]
    retained_model = ReferenceNgramModel(
        [row.text for row in training_rows if not row.is_deleted], order
    )
    held_out_estimates = defaultdict(list)
    for row in (row for row in training_rows if row.is_deleted):
        for bucket, estimates in retained_model.events(row.text):
            held_out_estimates[bucket].append(estimates)
    weights = {
        b: fit_mixture_em(np.array(e), np.ones(len(e)))
        for b, e in held_out_estimates.items()
    }
    assert weights

    model = ReferenceNgramModel([row.text for row in training_rows], order)
    total_tokens = model.contexts[()]
    actual = score_documents(docs_df, expr("doc_id % 4 <> 0"), order).collect()
    actual.sort(key=lambda row: (nulls_first(row.doc_id), row.base_score))
    expected = []
    for doc_id, text, _ in rows:
        counts = [model.counts[token,] for token in tokens(text)]
        base_score = sum(
            log10((count + 1) / (total_tokens + model.distinct + 1)) for count in counts
        )
        score = sum(
            log10(np.average(e, weights=weights.get(b))) for b, e in model.events(text)
        )
        expected.append(
            (
                doc_id,
                len(counts),
                sum(map(bool, counts)),
                total_tokens,
                base_score,
                score,
            )
        )
    expected.sort(key=lambda row: (nulls_first(row[0]), row[4]))

    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-10
    )
    # Use a looser tolerance because the weights are fitted on estimates rounded to half a bit.
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=0.01
    )


def test_scores_depend_on_word_order_but_not_partitioning(spark):
    rows = [(n, generate_markov_text(n), "aa") for n in range(80)]
    unseen_text = generate_markov_text(999)
    rows += [
        (-1, unseen_text, "aa"),
        (-2, " ".join(reversed(unseen_text.split())), "aa"),
    ]
    scores, repartitioned_scores = (
        {
            row.doc_id: row
            for row in score_documents(docs_df, expr("doc_id >= 0")).collect()
        }
        for docs_df in (documents(spark, rows), documents(spark, rows).repartition(5))
    )
    assert scores[-1].score > scores[-1].base_score / 2 > scores[-2].score
    assert scores == repartitioned_scores


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1)), min_size=2))
def test_varints_round_trip_from_sliced_array(sequences):
    values = np.array(
        [value for sequence in sequences for value in sequence], np.uint64
    )
    encoded = varints.encode_varints(values, np.array(list(map(len, sequences))))
    decoded, lengths = varints.decode_varints(pa.chunked_array([encoded[1:]]))
    assert [
        part.tolist() for part in np.split(decoded, np.cumsum(lengths)[:-1])
    ] == sequences[1:]


def test_em_recovers_known_mixture_weights():
    components = np.array([[0.7, 0.1], [0.2, 0.3], [0.1, 0.6]])
    weights = fit_mixture_em(components, 10**6 * components @ [0.25, 0.75])
    assert weights == pytest.approx([0.25, 0.75], abs=1e-4)


def test_untrained_model_scores_zero_and_empty_input_returns_no_rows(spark):
    untrained_scores_df = score_documents(
        documents(spark, [(1, "a b", None)]), lit(False), order=2
    )
    assert untrained_scores_df.collect() == [(1, 3, 0, 0, 0, 0)]
    assert score_documents(documents(spark, []), lit(True), order=1).isEmpty()
