"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit of the code has a logistic classifier over character
n-grams. Loss-weighted decoding (Escalera, Pujol and Radeva, 2008) selects the nearest codeword,
weighting each classifier by its accuracy on that language.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.arrays import concat_ranges, sigmoid, start_offsets, segment_sums
from tallyhouse.llm.documents import (
    SampleLimits,
    collect_labelled_sample,
    coalesce_empty,
)
from tallyhouse.llm.words import CharacterNgrams, hash_buckets, split_terms
from tallyhouse.llm.workers import Columns, make_text_udf

UNDETERMINED = "und"

_LETTERS_AND_MARKS = "LM"
_NGRAM_ORDERS = (1, 2, 3, 4)
_NUM_HASH_BUCKETS = 2**16
_MAX_EXHAUSTIVE_LANGUAGES = 6
_NUM_RANDOM_CODES = 200
_SNIPPET_WORDS = (1, 2, 4, 8, 16, 32)
_SNIPPETS_PER_STEP = 256
_STEPS_PER_LANGUAGE = 40
_TRIALS_PER_LANGUAGE = 500
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with a +1/-1 `code` row per language and per-bit weights in `trust`."""

    languages: tuple[str, ...]
    code: np.ndarray
    trust: np.ndarray
    weights: np.ndarray
    min_lead: float

    def predict(self, texts: pa.Array) -> Columns:
        words = split_terms(texts, _LETTERS_AND_MARKS)
        ngrams = CharacterNgrams.of(words.vocabulary, _NGRAM_ORDERS)
        totals = segment_sums(
            ngrams.totals(self.weights).take(words.ids, axis=0), words.lengths
        )
        margins = totals * _scale(
            segment_sums(ngrams.lengths[words.ids], words.lengths)
        )
        languages, scores, leads = self.decode(margins)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return {
            "language": np.where(has_letter, languages, UNDETERMINED),
            "score": np.where(has_letter, scores, 0.0),
            "ambiguous": ~has_letter | (leads < self.min_lead),
        }

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's nearest language, its probability, and its lead over the runner-up."""
        if not self.languages:
            return tuple(
                np.full(len(margins), value) for value in (UNDETERMINED, 0.0, 1.0)
            )
        distances = sum(
            np.logaddexp(0, -bit * margins.astype(float))
            @ (self.trust * (self.code == bit)).T
            for bit in (1, -1)
        )
        odds = np.exp(distances.min(axis=1, keepdims=True) - distances)
        sorted_probs = np.sort(
            np.pad(odds / odds.sum(axis=1, keepdims=True), ((0, 0), (1, 0)))
        )
        nearest_languages = np.array(self.languages)[distances.argmin(axis=1)]
        return (
            nearest_languages,
            sorted_probs[:, -1],
            sorted_probs[:, -1] - sorted_probs[:, -2],
        )


def train_language_model(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    sample_limits: SampleLimits = SampleLimits(rows=4000, characters=8_000_000),
    min_lead: float = 0.1,
) -> LanguageModel:
    """Train on a sample within `sample_limits`, skipping rows with a null language or no letters.

    A text is ambiguous if its top two language probabilities differ by less than `min_lead`.
    """
    labelled_df = documents.select(
        coalesce_empty(text_column).alias("text"),
        col(language_column).cast("string").alias("label"),
    )
    sample = collect_labelled_sample(labelled_df, sample_limits)
    sample = sample.filter(pc.match_substring_regex(sample["text"], r"\pL"))
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), str), return_inverse=True
    )
    rng = np.random.default_rng(0)
    code = build_output_code(len(languages), rng)
    weights = np.zeros((_NUM_HASH_BUCKETS, code.shape[1]), np.float32)
    decoding_weights = np.ones(code.shape)
    if len(languages) > 1:
        sampler = _SnippetSampler(sample["text"].combine_chunks(), labels, rng)
        _fit(weights, code, sampler, rng)
        for language_id, codeword in enumerate(code):
            margins = _compute_margins(
                weights, *sampler.draw(np.full(_TRIALS_PER_LANGUAGE, language_id))
            )
            correct_counts = 1 + (margins * codeword > 0).sum(axis=0)
            decoding_weights[language_id] = correct_counts / correct_counts.mean()
    return LanguageModel(
        tuple(languages.tolist()), code, decoding_weights, weights, min_lead
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `language`, `score` (0 to 1) and `ambiguous` flag for each input row.

    Texts are never truncated. Null text, or text without letters, is labelled `und`, scores 0 and
    is ambiguous. Ties resolve to the first language by name and are ambiguous. A model trained on
    no languages predicts `und` and never flags text containing letters as ambiguous. Null and
    duplicate ids pass through, other columns are dropped, and empty input yields empty output.
    """
    prediction = _predict_language(documents, model, text_column).alias("verdict")
    predictions_df = documents.select(col(id_column).alias("id"), prediction)
    return predictions_df.select(col("id").alias(id_column), "verdict.*")


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Filter out rows that `identify_languages` flags as ambiguous, keeping all columns."""
    return documents.filter(
        ~_predict_language(documents, model, text_column)["ambiguous"]
    )


def build_output_code(num_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Build an exhaustive code for a few languages, or the best-separated random code for many."""
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(2**num_languages // 2, 2))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    balanced_code = np.tile(
        np.resize([1, -1], (num_languages, 1)), ceil(10 * log2(num_languages))
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(_NUM_RANDOM_CODES))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _predict_language(
    documents: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    schema = "language string, score double, ambiguous boolean"
    return make_text_udf(documents.sparkSession, model.predict, schema)(text_column)


class _SnippetSampler:
    """Samples short word spans, which are harder and more informative examples than full texts."""

    def __init__(
        self, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        self._words = split_terms(texts, _LETTERS_AND_MARKS)
        self._grams = CharacterNgrams.of(self._words.vocabulary, _NGRAM_ORDERS)
        self._by_language = np.argsort(labels)
        self._per_language = np.bincount(labels)
        self._random = rng

    def draw(self, language_ids: np.ndarray) -> tuple[CharacterNgrams, np.ndarray]:
        """Sample a snippet per language id. Return per-word n-grams and per-snippet word counts."""
        text_offsets = self._random.integers(self._per_language[language_ids])
        text_indices = self._by_language[
            start_offsets(self._per_language)[language_ids] + text_offsets
        ]
        text_lengths = self._words.lengths[text_indices]
        word_counts = np.minimum(
            self._random.choice(_SNIPPET_WORDS, len(text_indices)), text_lengths
        )
        word_offsets = self._random.integers(text_lengths - word_counts + 1)
        starts = start_offsets(self._words.lengths)[text_indices] + word_offsets
        return (
            self._grams.take(self._words.ids[concat_ranges(starts, word_counts)]),
            word_counts,
        )


def _scale(position_counts: np.ndarray) -> np.ndarray:
    """Return 1/sqrt(length), so margins grow with sqrt(length) like the signal-to-noise ratio."""
    return (np.maximum(position_counts, 1) ** -0.5).astype(np.float32)[:, None]


def _compute_margins(
    weights: np.ndarray, ngrams: CharacterNgrams, word_counts: np.ndarray
) -> np.ndarray:
    return segment_sums(ngrams.totals(weights), word_counts) * _scale(
        segment_sums(ngrams.lengths, word_counts)
    )


def _fit(
    weights: np.ndarray,
    code: np.ndarray,
    sampler: _SnippetSampler,
    rng: np.random.Generator,
) -> None:
    """Train all per-bit classifiers together with AdaGrad, updating `weights` in place."""
    squared_gradient_sums = np.full_like(weights, 1e-3)
    for _ in range(_STEPS_PER_LANGUAGE * len(code)):
        language_ids = rng.integers(len(code), size=_SNIPPETS_PER_STEP)
        ngrams, word_counts = sampler.draw(language_ids)
        position_counts = segment_sums(ngrams.lengths, word_counts)
        errors = sigmoid(_compute_margins(weights, ngrams, word_counts)) - (
            code[language_ids] > 0
        )
        position_errors = np.repeat(
            errors * _scale(position_counts), position_counts, axis=0
        )
        buckets, inverse_indices = np.unique(
            hash_buckets(ngrams.hashes, len(weights)).ravel(), return_inverse=True
        )
        bit_gradients = [
            np.bincount(inverse_indices, np.tile(bit_errors, len(_NGRAM_ORDERS)))
            for bit_errors in position_errors.T
        ]
        gradient = np.stack(bit_gradients, axis=1)
        squared_gradient_sums[buckets] += gradient**2
        weights[buckets] -= (
            _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sums[buckets])
        )
        weights[0] = 0
