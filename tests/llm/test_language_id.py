import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.documents import SampleLimits, collect_labelled_sample
from tallyhouse.llm.language_id import (
    drop_unidentified,
    identify_languages,
    build_output_code,
    train_language_model,
)
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import make_df

LANGUAGES = ("aa", "bb", "cc")


@pytest.fixture(scope="module")
def model(spark):
    rare_language_rows = [(100 + n, generate_text(n, 80, "cc"), "cc") for n in range(2)]
    return train_language_model(
        documents(spark, make_edge_case_rows() + rare_language_rows)
    )


def test_identifies_short_unseen_texts_including_rare_language(model):
    languages = LANGUAGES * 50
    texts = [
        generate_text(f"unseen {n}", 3, language).upper()
        for n, language in enumerate(languages)
    ]
    predictions = model.predict(pa.array(texts))
    assert tuple(predictions["language"]) == languages
    assert not predictions["ambiguous"].any()


def test_prediction_is_not_biased_towards_start_of_long_text(model):
    text = f"{generate_text(0, 20_000, 'aa')} {generate_text(0, 60_000, 'bb')}"
    assert model.predict(pa.array([text]))["language"] == ["bb"]


def test_preserves_edge_case_ids_and_drops_only_rows_without_letters(spark, model):
    docs_df = documents(spark, make_edge_case_rows())
    actual = identify_languages(docs_df, model).collect()
    assert len(actual) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in actual
    )
    expected_ambiguous = [(doc_id, "und", 0, True) for doc_id in (20, 21, 22, 23)]
    assert sorted(row for row in actual if row.ambiguous) == expected_ambiguous
    identified_df = drop_unidentified(docs_df, model)
    assert (identified_df.count(), identified_df.dtypes) == (
        len(actual) - 4,
        docs_df.dtypes,
    )


def test_tie_resolves_to_first_language_with_zero_margin(model):
    uniform_model = type(model)(
        model.languages, model.code, np.ones(model.code.shape), model.weights, 0.1
    )
    languages, scores, margins = uniform_model.decode(np.zeros((1, 3)))
    assert (languages[0], scores[0], margins[0]) == ("aa", pytest.approx(1 / 3), 0)


@pytest.mark.parametrize("count", [4, 6, 40])
def test_decoding_corrects_bit_errors_at_quarter_of_min_hamming_distance(model, count):
    rng = np.random.default_rng(0)
    code = build_output_code(count, rng)
    languages = tuple(map(str, range(count)))
    min_distance = (code[:, None] != code).sum(axis=2)[np.triu_indices(count, 1)].min()
    assert min_distance >= 4 and (np.abs(code.sum(axis=0)) < count).all()
    bit_flips = np.where(rng.permutation(code.shape[1]) < min_distance // 4, -1, 1)
    decoder = type(model)(languages, code, np.ones(code.shape), model.weights, 0.1)
    assert tuple(decoder.decode(3.0 * code * bit_flips)[0]) == languages


def test_handles_empty_and_single_language_training_sets(spark):
    untrained_model = train_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), untrained_model).isEmpty()
    docs_df = documents(spark, [(1, "word", None)])
    assert identify_languages(docs_df, untrained_model).collect() == [
        (1, "und", 0, False)
    ]
    single_language_model = train_language_model(documents(spark, [(1, "word", "aa")]))
    assert identify_languages(docs_df, single_language_model).collect() == [
        (1, "aa", 1, False)
    ]


def test_sample_is_bounded_stratified_and_independent_of_partitioning(spark):
    rows = [(f"text {n:05d}", "rare" if n < 3 else "common") for n in range(3000)]
    examples_df = make_df(spark, "text string, label string", rows)
    row_limited_sample = collect_labelled_sample(
        examples_df, SampleLimits(rows=40, characters=10**6)
    )
    assert (
        sorted(row_limited_sample["label"].to_pylist())
        == ["common"] * 20 + ["rare"] * 3
    )
    assert (
        collect_labelled_sample(examples_df.repartition(5), SampleLimits(40, 10**6))
        == row_limited_sample
    )
    assert (
        len(collect_labelled_sample(examples_df, SampleLimits(rows=40, characters=100)))
        == 5 + 3
    )
