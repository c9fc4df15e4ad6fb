"""Near-duplicate detection: 64-bit SimHash fingerprints, joined on Golay-code fuzzy hashes.

Each fingerprint is split into three segments. Segments within Hamming distance 2 share the index
of a nearby codeword. By the pigeonhole principle, four differing bits either leave one segment
equal and another within two bits, or leave all three within two bits. Each case has its own bucket
keys of 33 to 36 bits, so there are no false negatives and unrelated fingerprints rarely collide.
Candidate pairs are verified by exact Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, permutations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, lit
from xxhash import xxh64_intdigest

from tallyhouse.llm.arrays import concat_ranges, run_lengths, start_offsets
from tallyhouse.llm.components import connected_components, union_edges
from tallyhouse.llm.documents import (
    select_id_and_text,
    with_document_key,
    select_retained_documents,
)
from tallyhouse.llm.golay import INDEX_BITS, WORD_BITS, find_nearby_codewords
from tallyhouse.llm.workers import Columns, map_batches, make_text_udf
from tallyhouse.operators.frames import get_shuffle_partitions
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.scratch import ScratchDir, materialize

# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_FINGERPRINT_BATCH_SIZE = 4096
# Keys below this value are partial: they hold two codeword indices, and the third is appended after
# the shuffle, which cuts shuffled rows by two thirds. From _EARLY_EXPANSION_THRESHOLD fingerprints
# up, partial-key buckets would exceed the tile size, so keys are expanded before the shuffle.
_PARTIAL_KEY_FLAG = 1 << 2 * INDEX_BITS
_EARLY_EXPANSION_THRESHOLD = 10**8
_SAMPLES_PER_TILE = 64


@dataclass(frozen=True)
class SimHash:
    """SimHash deduplication settings.

    `tile_rows` only affects parallelism: skewed buckets are split into tiles of about this size,
    and every pair of tiles is compared.
    """

    shingle_words: int = 4
    max_distance: int = 4
    tile_rows: int = 4096

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance <= 4:
            raise ValueError(
                "the keys find all fingerprints up to 4 bits apart, and no further"
            )


def find_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    method: SimHash = SimHash(),
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (the minimum id in its component).

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle size
    forms a single shingle. Null or blank text has fingerprint 0, which is matched like any other,
    and a bit set in exactly half of the shingles resolves to 0. Duplicate rows are preserved,
    `component_id` is null only if all ids in the component are null, and empty input returns an
    empty result. Texts may have any length and other columns are ignored.
    """
    spark = documents.sparkSession
    fingerprint_fn = partial(fingerprints, shingle_words=method.shingle_words)
    fingerprint_col = make_text_udf(spark, fingerprint_fn, "fingerprint long")("text")[
        "fingerprint"
    ]
    texts_df = select_id_and_text(documents, id_column, text_column)
    fingerprints_df, row_count = ScratchDir(spark).store_measured(
        texts_df.select("id", fingerprint_col.alias("fingerprint")), F.count("*")
    )
    with ScratchDir(spark) as scratch:
        agg_exprs = F.min("id").alias("first_id"), F.count("*").alias("copies")
        distinct_df = scratch.store(
            fingerprints_df.groupBy("fingerprint").agg(*agg_exprs)
        )
        edges_df = find_spanning_edges(
            distinct_df, method, scratch, row_count >= _EARLY_EXPANSION_THRESHOLD
        )
        components_df = connected_components(edges_df, scratch).toDF(
            "fingerprint", "leader"
        )
        duplicates_df = scratch.store(
            lookup_join(distinct_df, components_df, ["fingerprint"])
            .filter("leader IS NOT NULL OR copies > 1")
            .selectExpr("fingerprint", "first_id", "nvl(leader, fingerprint) AS leader")
        )
        min_ids_df = scratch.store(
            duplicates_df.groupBy("leader").agg(F.min("first_id").alias("name"))
        )
        lookup_df = materialize(
            lookup_join(duplicates_df, min_ids_df, ["leader"]).select(
                "fingerprint", "name"
            )
        )
    return lookup_join(fingerprints_df, lookup_df, ["fingerprint"]).select(
        col("id").alias(id_column),
        "fingerprint",
        coalesce("name", "id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    method: SimHash = SimHash(),
) -> DataFrame:
    """Keep one row with the minimum id from each component of `find_near_duplicates`.

    Null ids sort first here. All input columns are preserved, regardless of their names.
    """
    keyed_df = with_document_key(documents, id_column, text_column)
    components_df = find_near_duplicates(keyed_df, "key", "text", method)
    return select_retained_documents(
        keyed_df, components_df.selectExpr("key", "key = component_id AS wins")
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    """Compute each text's SimHash as the bitwise strict majority of its shingles' XXH64 hashes."""
    majority_bits = np.zeros((len(texts), 64), bool)
    for row_bits, text in zip(majority_bits, texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        digests = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
        hashes = np.fromiter(digests, "<u8")
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        row_bits[:] = 2 * bit_counts > len(hashes)
    return {"fingerprint": np.packbits(majority_bits).view("<i8")}


def find_spanning_edges(
    distinct_df: DataFrame,
    method: SimHash,
    scratch: ScratchDir,
    finish_early: bool = False,
) -> DataFrame:
    """Return edges that span the connected components of the near-duplicate fingerprint graph.

    Each bucket emits at most one edge per member, regardless of how many of its pairs match.
    """
    bucket_fn = partial(_assign_buckets, finish_early=finish_early)
    fingerprints_df = distinct_df.select("fingerprint")
    schema = "bucket long, fingerprint long"
    # Sampling only detects skewed buckets to split into tiles; it never changes the candidate pairs.
    sample_fraction = min(_SAMPLES_PER_TILE / method.tile_rows, 1.0)
    skewed_df, skewed_count = scratch.store_measured(
        map_batches(fingerprints_df.sample(sample_fraction, seed=0), bucket_fn, schema)
        .groupBy("bucket")
        .agg(ceil(F.count("*") / (sample_fraction * method.tile_rows)).alias("tiles"))
        .filter("tiles > 2"),
        F.count("*"),
    )
    # Set the partition count explicitly: the input is small but fans out into many bucket keys.
    bucketed_df = map_batches(
        fingerprints_df.repartition(get_shuffle_partitions(fingerprints_df)),
        bucket_fn,
        schema,
    )
    tile_pair = lit(0)
    if skewed_count:
        bucketed_df = lookup_join(bucketed_df, skewed_df, ["bucket"]).fillna(
            {"tiles": 1}
        )
        bucketed_df = bucketed_df.withColumn(
            "own", expr("pmod(xxhash64(fingerprint), tiles)")
        )
        bucketed_df = bucketed_df.withColumn(
            "other", expr("explode(sequence(0, tiles - 1))")
        )
        bucketed_df = bucketed_df.filter("own <> other OR tiles = 1")
        tile_pair = expr("least(own, other) * tiles + greatest(own, other)")
    candidates_df = (
        bucketed_df.select("bucket", tile_pair.alias("tile_pair"), "fingerprint")
        .repartition("bucket", "tile_pair")
        .sortWithinPartitions("bucket", "tile_pair")
    )
    verify_fn = partial(_verified, max_distance=method.max_distance)
    return map_batches(candidates_df, verify_fn, "source long, target long")


def _extract_segment(simhashes: np.ndarray, segment: int) -> np.ndarray:
    bit_offset, width = _SEGMENTS[segment]
    return (simhashes >> bit_offset) & ((1 << width) - 1)


def _extend_keys_with_codewords(
    keys: np.ndarray, simhashes: np.ndarray, segment: int
) -> tuple[np.ndarray, ...]:
    """Extend each key with the index of every codeword near the given fingerprint segment."""
    row_indices, codeword_indices = find_nearby_codewords(
        _extract_segment(simhashes, segment)
    )
    return keys[row_indices] << INDEX_BITS | codeword_indices, simhashes[row_indices]


def _assign_buckets(
    batches: Iterator[pa.RecordBatch], finish_early: bool
) -> Iterator[Columns]:
    for batch in batches:
        for start in range(0, len(batch), _FINGERPRINT_BATCH_SIZE):
            simhashes = batch["fingerprint"][
                start : start + _FINGERPRINT_BATCH_SIZE
            ].to_numpy()
            for table_id, (exact_segment, fuzzy_segment) in enumerate(
                permutations(range(3), 2), 1
            ):
                keys = table_id << WORD_BITS | _extract_segment(
                    simhashes, exact_segment
                )
                keys, members = _extend_keys_with_codewords(
                    keys, simhashes, fuzzy_segment
                )
                yield {"bucket": keys, "fingerprint": members}
            keys = np.full(len(simhashes), table_id + 1 if finish_early else 0)
            members = simhashes
            for fuzzy_segment in range(3 if finish_early else 2):
                keys, members = _extend_keys_with_codewords(
                    keys, members, fuzzy_segment
                )
            yield {"bucket": keys, "fingerprint": members}


def _verified(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    """Yield verified edges from sorted rows, buffering the last bucket until it is complete."""
    buffer = np.zeros((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, np.stack([column.to_numpy() for column in batch.columns])]
        )
        last_bucket_start = int(run_lengths(buffer[0], buffer[1])[:-1].sum())
        yield _links(*buffer[:, :last_bucket_start], max_distance)
        buffer = buffer[:, last_bucket_start:]
    yield _links(*buffer, max_distance)


def _links(
    buckets: np.ndarray,
    tile_pairs: np.ndarray,
    simhashes: np.ndarray,
    max_distance: int,
) -> Columns:
    sizes = run_lengths(buckets, tile_pairs)
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    is_candidate = np.repeat(sizes > 1, sizes)
    is_complete = is_candidate & (buckets >= _PARTIAL_KEY_FLAG)
    is_partial = is_candidate & (buckets < _PARTIAL_KEY_FLAG)
    expanded_keys, expanded_simhashes = _extend_keys_with_codewords(
        group_ids[is_partial], simhashes[is_partial], 2
    )
    keys = np.concatenate([group_ids[is_complete] << INDEX_BITS, expanded_keys])
    order = np.argsort(keys)
    sizes = run_lengths(keys[order])
    simhashes = np.concatenate([simhashes[is_complete], expanded_simhashes])[
        order[np.repeat(sizes > 1, sizes)]
    ]
    return _build_spanning_forest(simhashes, sizes[sizes > 1], max_distance)


def _build_spanning_forest(
    simhashes: np.ndarray, sizes: np.ndarray, max_distance: int
) -> Columns:
    """Union matching bucket members at increasing offsets, skipping fully connected buckets."""
    nodes, node_ids = np.unique(simhashes, return_inverse=True)
    roots = np.arange(len(nodes))
    bucket_starts = start_offsets(sizes)
    max_offsets = np.repeat(sizes - 1, sizes) - concat_ranges(0, sizes)
    active = np.arange(len(simhashes))
    for offset in count(1):
        active = active[max_offsets[active] >= offset]
        if not len(active):
            break
        differing_bits = (simhashes[active] ^ simhashes[active + offset]).view(
            np.uint64
        )
        matches = active[np.bitwise_count(differing_bits) <= max_distance]
        union_edges(roots, node_ids[matches], node_ids[matches + offset])
        if offset.bit_count() == 1:
            member_roots = roots[node_ids]
            is_connected = np.minimum.reduceat(
                member_roots, bucket_starts
            ) == np.maximum.reduceat(member_roots, bucket_starts)
            max_offsets[np.repeat(is_connected, sizes)] = 0
    has_parent = roots != np.arange(len(nodes))
    return {"source": nodes[has_parent], "target": nodes[roots[has_parent]]}
