"""Toxicity scoring using a bidirectional GRU with attention pooling.

The network scores sliding windows of words. Each word has two feature views: the whole word and
its character n-grams. Each view provides a learned embedding and a log-count ratio for the toxic
class (Wang and Manning, 2012), so a few hundred labels are enough for training. A document's score
is the maximum over its windows, and training backpropagates only through that top-scoring window.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tallyhouse.llm import gru
from tallyhouse.llm.adam import Adam
from tallyhouse.llm.arrays import (
    concat_ranges,
    run_lengths,
    start_offsets,
    sliding_windows,
)
from tallyhouse.llm.documents import (
    SampleLimits,
    select_id_and_text,
    collect_labelled_sample,
)
from tallyhouse.llm.words import (
    CharacterNgrams,
    TokenizedTexts,
    as_list,
    hash_buckets,
    split_terms,
)
from tallyhouse.llm.workers import Columns, make_text_udf

WINDOW_WORDS, STRIDE_WORDS = 32, 24

_NGRAM_ORDERS = (4, 5, 6)
_EMBEDDING_ROWS = 2**15
_EMBEDDING_WIDTH = 4
_HIDDEN = 12
_NUM_HASH_BUCKETS = 2**21
_REHASH_MULTIPLIER = np.uint32(0x85EBCA6B)
_PRIOR_DOCUMENTS = 1.0
_NUM_FOLDS = 8
_STEPS = 160
_DOCUMENTS_PER_STEP = 24
_TOXIC_PER_STEP = 8
_LEARNING_RATE, _EMBEDDING_FLOOR = 0.02, 0.1
_WINDOWS_AT_ONCE, _FEATURES_AT_ONCE = 512, 2**15


@dataclass(frozen=True)
class _WordFeatures:
    """Hashed word features in two views: whole words and character n-grams."""

    views: tuple[CharacterNgrams, CharacterNgrams]

    @classmethod
    def of(cls, vocabulary: pa.Array) -> _WordFeatures:
        word_bytes = as_list(vocabulary.cast(pa.binary()))
        hashes = np.fromiter(map(zlib.crc32, word_bytes), np.uint32, len(word_bytes))
        word_view = CharacterNgrams(hashes[None], np.ones(len(hashes), np.int64))
        return cls((word_view, CharacterNgrams.of(vocabulary, _NGRAM_ORDERS)))

    def take(self, word_ids: np.ndarray) -> _WordFeatures:
        return _WordFeatures(tuple(view.take(word_ids) for view in self.views))

    def features(self) -> np.ndarray:
        return np.concatenate([view.hashes.ravel() for view in self.views])

    def evidence(self, log_ratios: np.ndarray) -> np.ndarray:
        """Return the maximum feature log-count ratio for each word and view."""
        max_ratios = []
        for view in self.views:
            chunks = np.array_split(
                view.hashes, view.hashes.size // _FEATURES_AT_ONCE + 1, axis=1
            )
            feature_ratios = (
                log_ratios.take(_hash_to_bucket_pair(chunk, len(log_ratios))).min(
                    axis=0
                )
                for chunk in chunks
            )
            position_ratios = np.concatenate(
                [chunk.max(axis=0) for chunk in feature_ratios]
            )
            max_ratios.append(np.maximum.reduceat(position_ratios, view.starts))
        return np.stack(max_ratios, axis=1)

    def embedded(self, embeddings: np.ndarray) -> np.ndarray:
        return np.hstack(
            [view.totals(embeddings) * self._scale(view) for view in self.views]
        )

    def embedding_gradient(self, word_grads: np.ndarray) -> np.ndarray:
        """Backpropagate gradients from the output of `embedded` to the embedding table."""
        feature_grads = []
        for view, view_grads in zip(self.views, np.split(word_grads, 2, axis=1)):
            position_grads = np.repeat(
                view_grads * self._scale(view), view.lengths, axis=0
            )
            feature_grads += [position_grads] * len(view.hashes)
        buckets = hash_buckets(self.features(), _EMBEDDING_ROWS)
        columns = [
            np.bincount(buckets, grads, _EMBEDDING_ROWS)
            for grads in np.vstack(feature_grads).T
        ]
        gradient = np.stack(columns, axis=1, dtype=np.float32)
        gradient[0] = 0
        return gradient

    @staticmethod
    def _scale(view: CharacterNgrams) -> np.ndarray:
        return (view.lengths**-0.5).astype(np.float32)[:, None]


@dataclass(frozen=True)
class ToxicityModel:
    network: gru.Weights
    embeddings: np.ndarray
    evidence: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        words = split_terms(texts)
        word_features = _WordFeatures.of(words.vocabulary)
        vectors = np.hstack(
            [
                word_features.embedded(self.embeddings),
                word_features.evidence(self.evidence),
            ]
        )
        has_words = words.lengths > 0
        starts, _, logits = _find_top_scoring_windows(
            self.network, vectors, words.ids, words.lengths
        )
        scores = np.zeros(len(texts))
        window_offsets = np.zeros(len(texts), np.int64)
        scores[has_words] = np.exp(-np.logaddexp(0, -logits.astype(float)))
        window_offsets[has_words] = starts - start_offsets(words.lengths)[has_words]
        return {
            "score": scores,
            "worst_window_word": pa.array(window_offsets, mask=~has_words),
        }


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 4000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> DataFrame:
    """Return `text` and `label` for a hash-based sample of up to `rows_per_label` ids per label.

    Ids are sampled first and broadcast to avoid shuffling text. Null ids and labels other than 0
    and 1 are ignored, and an id with both labels is treated as toxic.
    """
    valid_labels_df = labels.select(id_column, col(label_column).cast("int")).toDF(
        "id", "label"
    )
    valid_labels_df = valid_labels_df.filter("id IS NOT NULL AND label IN (0, 1)")
    valid_labels_df = valid_labels_df.groupBy("id").agg(F.max("label").alias("label"))
    clean_df, toxic_df = (
        valid_labels_df.filter(col("label") == label)
        .orderBy(xxhash64("id"))
        .limit(rows_per_label)
        for label in (0, 1)
    )
    texts_df = select_id_and_text(documents, id_column, text_column)
    return texts_df.join(broadcast(clean_df.union(toxic_df)), "id").select(
        "text", "label"
    )


def train_toxicity_model(
    examples: DataFrame,
    sample: SampleLimits = SampleLimits(rows=6000, characters=12_000_000),
) -> ToxicityModel:
    """Train on rows of `text` and `label` (1 is toxic, 0 is clean), up to the `sample` limits.

    Texts with no words are ignored. If either class is missing, the model predicts a constant
    score: the fraction of toxic examples, smoothed with pseudocounts of one toxic and two clean.
    """
    training_data = collect_labelled_sample(examples, sample)
    words = split_terms(training_data["text"].combine_chunks())
    labels = training_data["label"].to_numpy()
    labels = labels[words.lengths > 0]
    words = TokenizedTexts(
        words.ids, words.lengths[words.lengths > 0], words.vocabulary
    )

    rng = np.random.default_rng(0)
    network = gru.init_weights(2 * _EMBEDDING_WIDTH + 2, _HIDDEN, rng)
    embeddings = np.zeros((_EMBEDDING_ROWS, _EMBEDDING_WIDTH), np.float32)
    if len(set(labels)) < 2:
        network["output"][:] = 0
        network["offset"][:] = np.log(
            (labels.sum() + 1) / (len(labels) - labels.sum() + 2)
        )
        return ToxicityModel(network, embeddings, np.zeros(2, np.float32))

    # Use out-of-fold log-count ratios to prevent target leakage: an example's features must not
    # be derived from its own label.
    word_features = _WordFeatures.of(words.vocabulary)
    folds = np.arange(len(labels)) % _NUM_FOLDS
    doc_freqs = _count_document_frequencies(words, word_features, labels, folds >= 0)
    fold_ratios = []
    for fold in range(_NUM_FOLDS):
        out_of_fold_freqs = doc_freqs - _count_document_frequencies(
            words, word_features, labels, folds == fold
        )
        fold_ratios.append(
            word_features.evidence(_compute_log_count_ratios(out_of_fold_freqs, labels))
        )
    log_ratios = np.stack(fold_ratios)[np.repeat(folds, words.lengths), words.ids]
    _fit(network, embeddings, words, word_features, log_ratios, labels, rng)
    return ToxicityModel(
        network, embeddings, _compute_log_count_ratios(doc_freqs, labels)
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `score` from 0 to 1, and the word offset of its most toxic window.

    Every window is scored regardless of text length, and ties go to the first window. A text that
    is null or has no words gets score 0 and a null offset. Null and duplicate ids are passed
    through, other columns are ignored, and empty input returns an empty result.
    """
    schema = "score double, worst_window_word long"
    prediction_col = make_text_udf(documents.sparkSession, model.predict, schema)(
        "text"
    ).alias("verdict")
    scored_df = select_id_and_text(documents, id_column, text_column).select(
        "id", prediction_col
    )
    return scored_df.select(col("id").alias(id_column), "verdict.*")


def _hash_to_bucket_pair(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map each feature hash to two buckets.

    Lookups take the minimum of the two, so a single collision cannot make a feature look toxic.
    """
    return hash_buckets(
        np.stack([hashes, (hashes ^ (hashes >> 16)) * _REHASH_MULTIPLIER]), size
    )


def _count_document_frequencies(
    words: TokenizedTexts,
    word_features: _WordFeatures,
    labels: np.ndarray,
    doc_mask: np.ndarray,
) -> np.ndarray:
    """Count document frequencies per label and feature over the texts selected by `doc_mask`."""
    doc_freqs = np.zeros((2, _NUM_HASH_BUCKETS), np.float32)
    starts = start_offsets(words.lengths)
    for doc_index in np.flatnonzero(doc_mask):
        word_ids = np.unique(
            words.ids[starts[doc_index] : starts[doc_index] + words.lengths[doc_index]]
        )
        doc_freqs[
            labels[doc_index],
            _hash_to_bucket_pair(
                word_features.take(word_ids).features(), _NUM_HASH_BUCKETS
            ),
        ] += 1
    doc_freqs[:, 0] = 0
    return doc_freqs


def _compute_log_count_ratios(doc_freqs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each feature's smoothed log ratio of observed to expected toxic counts, floored at 0.

    The expected count is the clean document frequency scaled by the class ratio.
    """
    clean_counts, toxic_counts = doc_freqs
    expected_counts = (clean_counts + _PRIOR_DOCUMENTS) * float(
        labels.mean() / (1 - labels.mean())
    )
    return np.maximum(
        np.log(
            (toxic_counts + _PRIOR_DOCUMENTS) / (expected_counts + _PRIOR_DOCUMENTS)
        ),
        0,
    )


def _pad_windows(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return token indices per timestep and window, and a mask that is False for padding."""
    timesteps = np.arange(sizes.max())[:, None]
    return starts + np.minimum(timesteps, sizes - 1), timesteps < sizes


def _find_top_scoring_windows(
    network: gru.Weights, vectors: np.ndarray, ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start offset, size and logit of the top-scoring window of each non-empty text."""
    doc_indices, starts, sizes = sliding_windows(lengths, WINDOW_WORDS, STRIDE_WORDS)
    logits = np.empty(len(starts), np.float32)
    for batch_start in range(0, len(starts), _WINDOWS_AT_ONCE):
        batch = slice(batch_start, batch_start + _WINDOWS_AT_ONCE)
        token_indices, mask = _pad_windows(starts[batch], sizes[batch])
        logits[batch] = gru.logits(
            network, vectors.take(ids[token_indices], axis=0), mask
        )
    top_windows = np.lexsort((-logits, doc_indices))[
        start_offsets(run_lengths(doc_indices))
    ]
    return starts[top_windows], sizes[top_windows], logits[top_windows]


def _fit(
    network: gru.Weights,
    embeddings: np.ndarray,
    words: TokenizedTexts,
    word_features: _WordFeatures,
    log_ratios: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    network_optimizer = Adam(network)
    embedding_optimizer = Adam({"table": embeddings}, _EMBEDDING_FLOOR)
    doc_starts = start_offsets(words.lengths)
    samples_per_label = (_DOCUMENTS_PER_STEP - _TOXIC_PER_STEP, _TOXIC_PER_STEP)
    indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    for step in range(_STEPS):
        doc_indices = np.concatenate(
            list(map(rng.choice, indices_by_label, samples_per_label))
        )
        lengths = words.lengths[doc_indices]
        token_indices = concat_ranges(doc_starts[doc_indices], lengths)
        unique_ids, inverse_indices = np.unique(
            words.ids[token_indices], return_inverse=True
        )
        word_embeddings = word_features.take(unique_ids).embedded(embeddings)
        vectors = np.hstack(
            [word_embeddings[inverse_indices], log_ratios[token_indices]]
        )

        starts, sizes, _ = _find_top_scoring_windows(
            network, vectors, np.arange(len(token_indices)), lengths
        )
        positions, mask = _pad_windows(starts, sizes)
        weight_grads, input_grads = gru.compute_gradients(
            network, vectors[positions], mask, labels[doc_indices]
        )
        word_grads = input_grads[mask][:, : word_embeddings.shape[1]]
        embedding_grads = word_features.take(
            words.ids[token_indices[positions[mask]]]
        ).embedding_gradient(word_grads)
        learning_rate = _LEARNING_RATE * min(1, 2 - 2 * step / _STEPS)
        network_optimizer.step(weight_grads, learning_rate)
        embedding_optimizer.step({"table": embedding_grads}, learning_rate)
