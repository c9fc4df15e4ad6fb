"""Corpus-wide n-gram counts for every token, without joining or broadcasting an n-gram table.

Documents are tokenized into blocks. Each block sends its distinct n-grams, as sorted 64-bit hashes
with local counts, to shards partitioned by hash range. Each shard sums the counts and returns the
totals in request order. Pre-aggregation means even a frequent n-gram is sent only once per block.
Requests are batched into one row per (block, shard), so there is at most one row per n-gram.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from enum import IntEnum
from functools import partial
from itertools import islice
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from tallyhouse.llm.arrays import run_lengths, mix64, start_offsets
from tallyhouse.llm.varints import encode_varints, decode_varints
from tallyhouse.llm.words import as_list, split_words
from tallyhouse.llm.workers import Columns, map_batches, slice_texts, get_column_type
from tallyhouse.operators.frames import get_shuffle_partitions, union_all
from tallyhouse.operators.scratch import ScratchDir

_BLOCK_BYTES = 4 * 1024 * 1024
_TOKENS_PER_SHARD = 2**20
_MAX_ADDED_TASKS = 2**15
# Words never contain spaces, so none can be mistaken for these sentinel tokens.
_START, _END = (
    np.uint64(xxh64_intdigest(sentinel)) for sentinel in (b" start", b" end")
)
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class DocumentRole(IntEnum):
    """A document's data split. RETAINED and DELETED (held out) together form the training set."""

    UNSEEN = 0
    RETAINED = 1
    DELETED = 2


class CorpusSize(NamedTuple):
    documents: int
    tokens: int
    distinct_tokens: int


@dataclass(frozen=True)
class CountedBlock:
    """Document ids, their lengths in tokens, and n-gram counts of shape (orders, tokens)."""

    ids: pa.Array
    lengths: np.ndarray
    counts: np.ndarray


class CountedCorpus:
    """N-gram counts up to `order` for rows of `id`, `text` and `role`, stored in `scratch`."""

    def __init__(self, texts: DataFrame, order: int, scratch: ScratchDir) -> None:
        schema_prefix = f"role int, ids array<{get_column_type(texts, 'id')}>, documents long, tokens long, "
        blocks = map_batches(
            texts, _blocks, schema_prefix + "lengths binary, words binary, text binary"
        )
        self._blocks = scratch.store(
            blocks.withColumn("block", monotonically_increasing_id())
        )
        totals_by_role = (
            self._blocks.groupBy("role").sum("documents", "tokens").collect()
        )
        sizes = np.zeros((len(DocumentRole), 2), np.int64)
        for role, *size in totals_by_role:
            sizes[role] = size
        self._shards = max(
            ceil(sizes[:, 1].sum() / _TOKENS_PER_SHARD), get_shuffle_partitions(texts)
        )
        self._tasks = min(
            self._shards, get_shuffle_partitions(texts) + _MAX_ADDED_TASKS
        )

        with _enable_shuffle_cleanup(texts.sparkSession):
            responses = [scratch.store(self._exchange(n)) for n in range(1, order + 1)]
        self._answers = union_all(responses)
        vocab_sizes = (
            responses[0]
            .selectExpr("sum(distinct_trained)", "sum(distinct_retained)")
            .first()
        )
        self.trained = CorpusSize(
            *sizes[DocumentRole.RETAINED :].sum(axis=0).tolist(), vocab_sizes[0] or 0
        )
        self.retained = CorpusSize(
            *sizes[DocumentRole.RETAINED].tolist(), vocab_sizes[1] or 0
        )

    def map_all(self, func: Callable[[CountedBlock], Columns], ddl: str) -> DataFrame:
        """Apply `func` to every block, using counts from the full training set."""
        return self._map(self._blocks, self._answers, "trained", func, ddl)

    def map_deleted(
        self, func: Callable[[CountedBlock], Columns], ddl: str
    ) -> DataFrame:
        """Apply `func` to the held-out blocks, using counts from the retained split only."""
        blocks = self._blocks.where(col("role") == DocumentRole.DELETED.value)
        responses = self._answers.where("length(retained) > 0")
        return self._map(blocks, responses, "retained", func, ddl)

    def _exchange(self, order: int) -> DataFrame:
        build_requests = partial(
            _build_count_requests, order=order, shards=self._shards
        )
        request_schema = "block long, role int, shard int, keys binary, counts binary"
        response_fields = "block long, shard int, trained binary, retained binary, "
        return (
            map_batches(self._blocks.drop("ids"), build_requests, request_schema)
            .repartitionById(self._tasks, "shard")
            .groupBy("shard")
            .applyInArrow(
                _answers,
                response_fields + "distinct_trained long, distinct_retained long",
            )
            .withColumn("order", lit(order))
        )

    def _map(
        self,
        blocks: DataFrame,
        responses: DataFrame,
        counts_column: str,
        func: Callable[[CountedBlock], Columns],
        ddl: str,
    ) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(ddl))

        def process_block(block: pa.Table, totals: pa.Table) -> pa.Table:
            return pa.Table.from_pydict(
                func(_build_counted_block(block, totals)), schema
            )

        responses = responses.select(
            "block", "order", "shard", col(counts_column).alias("totals")
        )
        # Set the partition count explicitly, because blocks are much denser than typical rows.
        blocks_df, totals_df = (
            df.repartition(self._tasks, "block") for df in (blocks, responses)
        )
        return (
            blocks_df.groupBy("block")
            .cogroup(totals_df.groupBy("block"))
            .applyInArrow(process_block, ddl)
        )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files once a result is stored, so only one order's are on disk."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for role in DocumentRole:
            rows = batch.filter(pc.equal(batch["role"], role.value))
            for row_slice in slice_texts(rows["text"], _BLOCK_BYTES):
                words = split_words(pc.ascii_lower(rows["text"][row_slice]))
                vocabulary = as_list(words.vocabulary.cast(pa.binary()))
                hashes = np.append(
                    np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64), _END
                )
                tokens = np.insert(words.ids, np.cumsum(words.lengths), len(vocabulary))
                # Give frequent words small ids, which encode to shorter varints.
                by_frequency = np.argsort(-np.bincount(tokens))
                yield {
                    "role": [role.value],
                    "ids": pa.ListArray.from_arrays(
                        [0, len(words.lengths)], rows["id"][row_slice]
                    ),
                    "documents": [len(words.lengths)],
                    "tokens": [len(tokens)],
                    "lengths": encode_varints(words.lengths + 1),
                    "words": [hashes[by_frequency].astype("<u8").tobytes()],
                    "text": encode_varints(np.argsort(by_frequency)[tokens]),
                }


def _unpack_lengths(block: pa.Table) -> np.ndarray:
    return decode_varints(block["lengths"])[0].astype(np.int64)


def _ngram_hashes(block: pa.Table) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for n = 1, 2, 3 and so on."""
    hashes = token_hashes = np.frombuffer(block["words"][0].as_py(), "<u8")[
        decode_varints(block["text"])[0]
    ]
    doc_starts = start_offsets(_unpack_lengths(block))
    while True:
        yield hashes
        context_hashes = np.roll(hashes, 1)
        context_hashes[doc_starts] = _START
        hashes = mix64(context_hashes) + token_hashes


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[Columns]:
    for block in (
        pa.table(batch.slice(row, 1)) for batch in batches for row in range(len(batch))
    ):
        hashes = next(islice(_ngram_hashes(block), order - 1, None))
        keys, counts = np.unique(hashes, return_counts=True)
        shard_ids = (keys >> 32) * np.uint64(shards) >> 32
        sizes = run_lengths(shard_ids)
        shard_starts = start_offsets(sizes)
        deltas = np.diff(keys, prepend=np.uint64(0))
        deltas[shard_starts] = keys[shard_starts]
        yield {
            "block": pa.repeat(block["block"][0], len(sizes)),
            "role": pa.repeat(block["role"][0], len(sizes)),
            "shard": shard_ids[shard_starts],
            "keys": encode_varints(deltas, sizes),
            "counts": encode_varints(counts, sizes),
        }


def _answers(requests: pa.Table) -> pa.Table:
    """Sum one shard's counts. The first response row also holds its distinct n-gram counts."""
    (deltas, sizes), (counts, _) = decode_varints(requests["keys"]), decode_varints(
        requests["counts"]
    )
    keys = np.cumsum(deltas)
    keys -= np.repeat((keys - deltas)[start_offsets(sizes)], sizes)
    _, key_indices = np.unique(keys, return_inverse=True)
    roles = requests["role"].to_numpy()
    train_counts, retained_counts = (
        np.bincount(key_indices, counts * np.repeat(role_mask, sizes))
        for role_mask in (roles != DocumentRole.UNSEEN, roles == DocumentRole.RETAINED)
    )
    is_held_out = roles == DocumentRole.DELETED
    is_first = np.arange(len(sizes)) == 0
    counts_for_held_out = retained_counts[key_indices[np.repeat(is_held_out, sizes)]]
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "trained": encode_varints(train_counts[key_indices], sizes),
            "retained": encode_varints(counts_for_held_out, sizes * is_held_out),
            "distinct_trained": is_first * np.count_nonzero(train_counts),
            "distinct_retained": is_first * np.count_nonzero(retained_counts),
        }
    )


def _build_counted_block(block: pa.Table, responses: pa.Table) -> CountedBlock:
    responses, counts = responses.sort_by("shard"), []
    orders = range(1, pc.max(responses["order"]).as_py() + 1)
    for order, hashes in zip(orders, _ngram_hashes(block)):
        totals, _ = decode_varints(
            responses["totals"].filter(pc.equal(responses["order"], order))
        )
        counts.append(totals[np.unique(hashes, return_inverse=True)[1]])
    return CountedBlock(
        block["ids"][0].values, _unpack_lengths(block), np.stack(counts, dtype=float)
    )
