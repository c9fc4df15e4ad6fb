"""N-gram document scoring with deleted interpolation (Jelinek and Mercer, 1980).

A token's probability mixes a uniform estimate with the maximum-likelihood estimate of each order.
Mixture weights are bucketed by the length and frequency of the longest context seen in training.
They are fitted by expectation-maximisation (EM) on a held-out ("deleted") split of the training
text, which is excluded from the counts during fitting. Scoring then uses the full training counts.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tallyhouse.llm.arrays import start_offsets, segment_sums
from tallyhouse.llm.documents import coalesce_empty
from tallyhouse.llm.ngram_counts import (
    CountedBlock,
    CountedCorpus,
    DocumentRole,
    CorpusSize,
)
from tallyhouse.llm.workers import Columns
from tallyhouse.operators.scratch import ScratchDir, materialize

_MAX_ORDER = 5
_HOLDOUT_MODULUS = 8
_FREQUENCY_BUCKETS = 64
# Held-out tokens are binned by each estimate's log ratio to the best, quantized to half a bit.
# This bounds the histogram cells per bucket for any corpus size. The last step represents zero.
_STEPS, _STEPS_PER_BIT = 64, 2
_EM_TOLERANCE, _EM_MOST_STEPS = 1e-6, 1000


def score_documents(
    documents: DataFrame,
    is_training: Column,
    order: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train an n-gram model on the rows where `is_training` is true, and score every row.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Returns
    the id, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and two log10
    probabilities: `score` and the add-one unigram baseline `base_score`. All out-of-vocabulary
    words share one extra vocabulary entry.

    Null or blank text yields only the end token, and long text is never truncated. Duplicate rows
    are each counted and scored, and null ids are passed through. With no training rows, both
    scores are 0. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 1 and {_MAX_ORDER}")
    is_held_out = pmod(xxhash64(id_column), lit(_HOLDOUT_MODULUS)) == 0
    training_role = when(is_held_out, DocumentRole.DELETED.value).otherwise(
        DocumentRole.RETAINED.value
    )
    texts = documents.select(
        col(id_column).alias("id"),
        coalesce_empty(text_column).alias("text"),
        when(is_training, training_role)
        .otherwise(DocumentRole.UNSEEN.value)
        .alias("role"),
    )
    schema_prefix = (
        f"id {texts.dtypes[0][1]}, n_tokens long, n_known long, train_tokens long, "
    )
    with ScratchDir(documents.sparkSession) as scratch:
        corpus = CountedCorpus(texts, order, scratch)
        score_fn = partial(
            _score_block,
            size=corpus.trained,
            weights=fit_mixture_weights(corpus, order),
        )
        scores = materialize(
            corpus.map_all(score_fn, schema_prefix + "base_score double, score double")
        )
    return scores.withColumnRenamed("id", id_column)


def fit_mixture_weights(corpus: CountedCorpus, order: int) -> np.ndarray:
    """Fit one row of weights per bucket: the uniform estimate first, then each n-gram order.

    Buckets with no held-out tokens get equal weights.
    """
    count_cells = partial(_count_held_out_cells, size=corpus.retained)
    fitted_weights = (
        corpus.map_deleted(count_cells, "bucket long, cell long, tokens long")
        .groupBy("bucket", "cell")
        .agg(F.sum("tokens").alias("tokens"))
        .groupBy("bucket")
        .applyInArrow(_fit_bucket, "bucket long, weights array<double>")
    )
    equal_weights = np.tri(order + 1) / np.arange(1, order + 2)[:, None]
    weights = np.repeat(equal_weights, _FREQUENCY_BUCKETS, axis=0)
    for bucket, bucket_weights in fitted_weights.collect():
        weights[bucket, : len(bucket_weights)] = bucket_weights
    return weights


def fit_mixture_em(likelihoods: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights by EM, weighting the rows of `likelihoods` by `token_counts`.

    Each component gets a pseudocount of one, so its weight never reaches zero.
    """
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(_EM_MOST_STEPS):
        expected_counts = 1 + weights * (
            (token_counts / (likelihoods @ weights)) @ likelihoods
        )
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _estimate_probabilities(
    block: CountedBlock, size: CorpusSize
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and its uniform and per-order probability estimates."""
    # A context's count is the count of the (n-1)-gram ending at the previous token.
    context_counts = np.empty_like(block.counts)
    context_counts[0] = size.tokens
    context_counts[1:, 1:] = block.counts[:-1, :-1]
    context_counts[1:, start_offsets(block.lengths)] = size.documents

    estimates = np.zeros((len(context_counts) + 1, context_counts.shape[1]))
    estimates[0] = 1 / (size.distinct_tokens + 1)
    np.divide(block.counts, context_counts, out=estimates[1:], where=context_counts > 0)
    highest_order = (context_counts > 0).sum(axis=0)
    _, bit_lengths = np.frexp(
        context_counts[highest_order - 1, np.arange(len(highest_order))]
    )
    return highest_order * _FREQUENCY_BUCKETS + bit_lengths, estimates


def _count_held_out_cells(block: CountedBlock, size: CorpusSize) -> Columns:
    codes, estimates = _estimate_probabilities(block, size)
    max_estimate = estimates.max(axis=0)
    min_ratio = 2 ** (-(_STEPS - 1) / _STEPS_PER_BIT)
    for estimate in estimates[::-1]:
        steps = -_STEPS_PER_BIT * np.log2(
            np.maximum(estimate / max_estimate, min_ratio)
        )
        codes = codes * _STEPS + np.rint(steps).astype(np.int64)
    codes, token_counts = np.unique(codes, return_counts=True)
    buckets, cells = np.divmod(codes, _STEPS ** len(estimates))
    return {"bucket": buckets, "cell": cells, "tokens": token_counts}


def _fit_bucket(cells: pa.Table) -> pa.Table:
    cells, bucket = cells.sort_by("cell"), cells["bucket"][0].as_py()
    usable_orders = np.arange(bucket // _FREQUENCY_BUCKETS + 1)
    steps = cells["cell"].to_numpy()[:, None] // _STEPS**usable_orders % _STEPS
    weights = fit_mixture_em(2 ** (-steps / _STEPS_PER_BIT), cells["tokens"].to_numpy())
    return pa.table({"bucket": [bucket], "weights": [weights]})


def _score_block(block: CountedBlock, size: CorpusSize, weights: np.ndarray) -> Columns:
    buckets, estimates = _estimate_probabilities(block, size)
    interpolated_probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    add_one_probs = (block.counts[0] + 1) / (size.tokens + size.distinct_tokens + 1)
    return {
        "id": block.ids,
        "n_tokens": block.lengths,
        "n_known": segment_sums(block.counts[0] > 0, block.lengths),
        "train_tokens": np.full(len(block.ids), size.tokens),
        "base_score": segment_sums(np.log10(add_one_probs), block.lengths),
        "score": segment_sums(np.log10(interpolated_probs), block.lengths),
    }
