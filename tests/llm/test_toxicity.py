from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import gru
from tallyhouse.llm.toxicity import (
    WINDOW_WORDS,
    sample_labelled_texts,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, rows_of

# Synthetic insults used as toxic words in these tests.
INSULTS = ("grobnik", "grobnak", "grobnuks", "skelvish")


def generate_toxic_text(seed: int, insults=INSULTS) -> str:
    rng = Random(seed)
    words = generate_text(f"rude {seed}", 90).split()
    for _ in range(2):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def labels(spark, rows):
    return with_conflicting_columns(make_df(spark, "doc_id long, toxic int", rows))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 92), "aa")
        for n in range(100, 400)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n, _, _ in rows] + [
        (20, 1),
        (21, 0),
        (26, 0),
        (None, 1),
    ]
    examples_df = sample_labelled_texts(
        documents(spark, rows + make_edge_case_rows()), labels(spark, label_rows)
    )
    return train_toxicity_model(examples_df)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = gru.init_weights(3, 4, rng)
    weights = {
        name: rng.normal(0, 0.7, array.shape) for name, array in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 3, 3))
    targets = np.array([1, 0, 1])
    mask = np.arange(5)[:, None] < np.array([5, 1, 3])

    def compute_loss() -> float:
        logits = gru.logits(weights, inputs, mask)
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    weight_grads, input_grads = gru.compute_gradients(weights, inputs, mask, targets)
    for array, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for idx in np.ndindex(array.shape):
            base_loss = compute_loss()
            array[idx] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[idx], abs=1e-5
            )
            array[idx] -= 1e-7
    assert not input_grads[~mask].any()


def test_generalises_to_unseen_texts_and_spellings(model):
    clean_scores = model.predict(
        pa.array([generate_text(f"new {n}", 92) for n in range(100)])
    )["score"]
    toxic_scores = model.predict(
        pa.array([generate_toxic_text(n) for n in range(100)])
    )["score"]
    respelled_scores = model.predict(
        pa.array([generate_toxic_text(n, ["GROBNEZ!"]) for n in range(100)])
    )["score"]
    assert (clean_scores < 0.5).mean() >= 0.97
    assert (toxic_scores >= 0.5).mean() >= 0.97
    assert np.median(respelled_scores) > np.quantile(clean_scores, 0.9)


def test_detects_single_insult_at_any_position_in_long_text(model):
    words = generate_text("calm", 3000).split()
    positions = [*range(60), 1500, *range(2960, 3001)]
    texts = [
        " ".join([*words[:position], "grobnik", *words[position:]])
        for position in positions
    ]
    predictions = model.predict(pa.array(texts))
    assert predictions["score"].min() >= 0.5
    for position, window_start in zip(
        positions, predictions["worst_window_word"].to_pylist()
    ):
        assert window_start <= position < window_start + WINDOW_WORDS


def test_all_edge_case_rows_are_scored_and_blank_texts_score_zero(spark, model):
    actual = score_toxicity(documents(spark, make_edge_case_rows()), model).collect()
    assert len(actual) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in actual
    )
    blank_rows = sorted(row for row in actual if row.worst_window_word is None)
    assert blank_rows == [(doc_id, 0, None) for doc_id in (20, 21, 22)]
    assert model.predict(pa.array([""]))["score"] == [0]
    assert model.predict(pa.array(["ta " * 500]))["worst_window_word"].to_pylist() == [
        0
    ]
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_handles_conflicting_or_invalid_labels_and_predicts_constant_when_untrained(
    spark,
):
    docs_df = documents(
        spark, [(1, "a", None), (2, "b", None), (3, "c", None), (None, "d", None)]
    )
    examples_df = sample_labelled_texts(
        docs_df, labels(spark, [(1, 0), (1, 1), (2, None), (3, 7), (None, 0)])
    )
    assert rows_of(examples_df) == {("a", 1): 1}
    untrained_model = train_toxicity_model(
        sample_labelled_texts(docs_df, labels(spark, []))
    )
    assert untrained_model.predict(pa.array(["a b"]))["score"] == pytest.approx([1 / 3])
