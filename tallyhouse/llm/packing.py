"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity.

Spark counts the pieces of each length, `linear_grouping` builds a packing plan from the counts, and
the n-th piece of a given length is assigned to the n-th slot of that length in the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import segment_ids, concat_ranges, start_offsets
from tallyhouse.llm.documents import select_id_and_text
from tallyhouse.llm.linear_grouping import BinGroup, plan_bins
from tallyhouse.llm.tokens import encoder_for
from tallyhouse.llm.workers import Columns, map_batches, slice_texts, get_column_type
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import running
from tallyhouse.operators.scratch import materialize

_SLOT_SCHEMA = "length long, first_rank long, slots long, repeats long, first_sequence long, base long"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    Pieces longer than `small_share` of the capacity are rounded up to at most `groups` sizes.
    """

    capacity: int = 1024
    groups: int = 256
    small_share: float = 0.25


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    capacity: int = PackingConfig.capacity,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns one row per piece: the document id, `piece`, `start`, `length`, `ids` and `ids_crc32`.

    `end_id` is appended to every document, so null or empty text yields only that token. There is
    no limit on document length, and only the first piece can be shorter than `capacity`. `ids` is
    little-endian uint16 if the vocabulary fits and uint32 otherwise; the checksum is always
    computed on the 32-bit form. Null and duplicate document ids are passed through, other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    tokenizer_broadcast = texts.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    schema_prefix = (
        f"id {get_column_type(texts, 'id')}, piece int, start long, length long"
    )
    tokenize_fn = partial(_pieces, tokenizer_broadcast, end_id, capacity)
    pieces = map_batches(
        texts, tokenize_fn, f"{schema_prefix}, ids_crc32 long, ids binary"
    )
    return pieces.withColumnRenamed("id", id_column)


def pack_pieces(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign each row a zero-based `sequence_id` and an `offset` within it, based on `length`.

    Pieces are contiguous within a sequence. Every row gets its own slot, including duplicates.
    Existing `sequence_id` and `offset` columns are overwritten, and other columns are preserved.
    Both output columns are null if `length` is null, below 1 or above the capacity. Empty input
    returns an empty DataFrame.
    """
    row_struct = struct(expr("*")).alias("row")
    pieces = pieces.drop("sequence_id", "offset")
    materialized = materialize(
        pieces.select(
            row_struct, col("length").cast("long"), xxhash64("*").alias("draw")
        ).withColumn("serial", monotonically_increasing_id())
    )
    lengths = materialized.drop("row").filter(col("length").between(1, config.capacity))
    counts = dict(lengths.groupBy("length").count().collect())
    plan = plan_bins(counts, config.capacity, config.groups, config.small_share)
    slots = create_literal_df(
        pieces.sparkSession, _iter_slot_ranges(plan), _SLOT_SCHEMA
    )

    ranked = running(lengths, ["length"], ["draw"], {"rank": lit(1)})
    in_slot_range = expr("rank - first_rank BETWEEN 0 AND slots - 1")
    assignments = lookup_join(
        ranked, slots, ["length"], "inner", where=in_slot_range, keys_from=lengths
    ).selectExpr(
        "serial",
        "first_sequence + (rank - first_rank) div repeats AS sequence_id",
        "base + (rank - first_rank) % repeats * length AS offset",
    )
    packed = materialized.join(assignments.hint("shuffle_hash"), "serial", "left")
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `length`, `ids` and `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    by_sequence = packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return by_sequence.agg(F.sum("length").alias("length"), sorted_pieces).selectExpr(
        "sequence_id",
        "length",
        "aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
        "pieces.offset AS offsets",
    )


def _pieces(
    tokenizer_broadcast: Broadcast,
    end_id: int,
    capacity: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    encoder = encoder_for(tokenizer_broadcast.value)
    storage_dtype = "<u2" if max(encoder.size - 1, end_id) < 2**16 else "<u4"
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            token_ids, token_counts = encoder.encode(batch["text"][row_slice])
            token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id)
            num_splits, remainders = np.divmod(token_counts, capacity)
            doc_indices = segment_ids(num_splits + 1)
            piece_indices = concat_ranges(0, num_splits + 1)
            lengths = np.where(
                piece_indices == 0, remainders[doc_indices] + 1, capacity
            )
            piece_tokens = np.split(token_ids, start_offsets(lengths)[1:])
            yield {
                "id": batch["id"][row_slice].take(doc_indices),
                "piece": piece_indices,
                "start": start_offsets(lengths)
                - start_offsets(token_counts + 1)[doc_indices],
                "length": lengths,
                "ids_crc32": list(map(zlib.crc32, piece_tokens)),
                "ids": [
                    tokens.astype(storage_dtype).tobytes() for tokens in piece_tokens
                ],
            }


def _iter_slot_ranges(plan: list[BinGroup]) -> Iterator[tuple[int, ...]]:
    """Yield the plan's slots as ranges of 1-based ranks among the pieces of each length."""
    assigned_counts: Counter = Counter()
    sequence_id = 0
    for bins in plan:
        offset = 0
        for length, repeats in bins.contents:
            yield length, assigned_counts[
                length
            ] + 1, bins.copies * repeats, repeats, sequence_id, offset
            assigned_counts[length] += bins.copies * repeats
            offset += length * repeats
        sequence_id += bins.copies
