"""Detect benchmark contamination in training documents using BM25 retrieval and n-gram overlap.

Benchmark items are indexed as short overlapping spans. Each document is split into overlapping
passages, sized so that any span fits within one of them, and each passage is used as a query. A
retrieved item only counts as leaked if its question or answer also passes an n-gram overlap check.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    nullif,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import concat_ranges, start_offsets, sliding_windows
from tallyhouse.llm.bm25 import BM25Index
from tallyhouse.llm.documents import select_id_and_text, with_document_key, exclude_keys
from tallyhouse.llm.words import split_terms
from tallyhouse.llm.workers import Columns, map_batches, slice_texts, get_column_type
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.scratch import materialize

_EVIDENCE_COLUMNS = ("score", "question_overlap", "answer_overlap")
# Patterns that extract the question from a single-text item, from most to least reliable.
_QUESTION_PATTERNS = (
    r"(?is)\A(.*\S)\s+answer\s*:",
    r"(?s)\A(.*\?)\s+\S",
    r"(?s)\A(.*[.!])\s+\S",
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for retrieving and verifying benchmark items.

    A passage retrieves a span if it reaches `min_score` of the span's BM25 score against itself. A
    question or answer matches if at least `min_overlap` of its words are covered by shared n-grams
    of length `run_words`. A matching field of at least `telling_words` words is a leak on its own;
    a shorter one needs the other field to match too. That many consecutive matching words are a
    leak regardless of item length. Items with fewer than `fewest_words` words in total are too
    generic and are never reported. Items are indexed and broadcast in shards of about
    `shard_bytes`, and the documents are scanned once per shard.
    """

    span_words: int = 16
    passage_words: int = 64
    min_score: float = 0.5
    run_words: int = 4
    min_overlap: float = 0.6
    telling_words: int = 13
    fewest_words: int = 5
    shard_bytes: int = 16 * 1024 * 1024

    def __post_init__(self) -> None:
        if self.passage_words < self.span_words or self.min_score <= 0:
            raise ValueError(
                "a passage must hold a span, and min_score must be above 0"
            )


def split_questions_and_answers(
    benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text"
) -> DataFrame:
    """Split each item into question and answer at `Answer:`, the last `?` or the last sentence.

    If no pattern matches, the whole text is treated as the question.
    """
    candidates = (
        nullif(regexp_extract("text", pattern, 1), lit(""))
        for pattern in _QUESTION_PATTERNS
    )
    items = select_id_and_text(benchmark, id_column, text_column)
    return items.withColumn("question", coalesce(*candidates, "text")).selectExpr(
        "id AS item_id", "question", "substring(text, length(question) + 1) AS answer"
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row per document and leaked item: both ids, `score` and both overlaps (0 to 1).

    `items` must have `item_id`, `question` and `answer`. Matching ignores case and punctuation, and
    texts are never truncated. Null text is treated as empty: an empty document or item matches
    nothing, and an empty question or answer has a null overlap. Null and duplicate ids are passed
    through, items with identical text are all reported, other columns are ignored, and empty input
    produces empty output.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    items = items.select("item_id", "question", "answer").fillna(
        "", ["question", "answer"]
    )
    total_bytes = items.selectExpr(
        "sum(16 + octet_length(question) + octet_length(answer))"
    ).first()[0]
    num_shards = ceil((total_bytes or 1) / search.shard_bytes)
    schema = f"id {get_column_type(texts, 'id')}, item_id {get_column_type(items, 'item_id')}, "
    schema += ", ".join(f"{name} double" for name in _EVIDENCE_COLUMNS)
    shard_results = []
    for shard in range(num_shards):
        shard_items = (
            items.filter(pmod(xxhash64("*"), lit(num_shards)) == shard)
            .distinct()
            .toArrow()
        )
        broadcast_shard = documents.sparkSession.sparkContext.broadcast(
            _IndexShard(shard_items, search)
        )
        shard_results.append(
            materialize(
                map_batches(texts, partial(_search_batches, broadcast_shard), schema)
            )
        )
        broadcast_shard.destroy()
    return union_all(shard_results).withColumnRenamed("id", id_column)


def flag_contamination(
    documents: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return each row's id, `contaminated` flag, leak count `n_items` and best-match evidence.

    See `find_leaks`. Rows with the same id are evaluated separately unless their text is also the
    same. Ties for the best match go to the largest item id. Uncontaminated rows have null evidence.
    """
    keyed_df = with_document_key(documents, id_column, text_column)
    leaks = find_leaks(keyed_df, items, "key", "text", search).distinct()
    best_match = F.max(struct(*_EVIDENCE_COLUMNS, "item_id")).alias("clearest")
    summary = materialize(
        leaks.groupBy("key").agg(count("*").alias("n_items"), best_match)
    )
    return lookup_join(keyed_df.select("key"), summary, ["key"]).select(
        col("key.id").alias(id_column),
        expr("n_items IS NOT NULL AS contaminated"),
        expr("nvl(n_items, 0) AS n_items"),
        "clearest.*",
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the rows reported by `find_leaks`, preserving all input columns regardless of name."""
    keyed_df = with_document_key(documents, id_column, text_column)
    return exclude_keys(
        keyed_df, find_leaks(keyed_df, items, "key", "text", search).select("key")
    )


def _search_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    shard = shared.value
    for batch in batches:
        for chunk in slice_texts(batch["text"]):
            if leaks := list(shard.leaks(batch["text"][chunk])):
                text_indices, item_indices, *evidence = map(list, zip(*leaks))
                ids = {
                    "id": batch["id"][chunk].take(text_indices),
                    "item_id": shard.item_ids.take(item_indices),
                }
                yield ids | dict(zip(_EVIDENCE_COLUMNS, evidence))


class _IndexShard:
    """A shard of benchmark items encoded as term ids, with a BM25 index of their spans."""

    def __init__(self, items: pa.Table, search: LeakSearchConfig) -> None:
        self._search = search
        self.item_ids = items["item_id"].combine_chunks()
        pairs = zip(items["question"].to_pylist(), items["answer"].to_pylist())
        self._fields = split_terms(
            pa.array([text for pair in pairs for text in pair], pa.string())
        )
        self._starts = start_offsets(self._fields.lengths)
        lengths = self._fields.lengths.reshape(-1, 2).sum(axis=1)
        stride = ceil(search.span_words / 2)
        self._item_of_span, starts, sizes = sliding_windows(
            lengths, search.span_words, stride
        )
        terms = self._fields.ids[concat_ranges(starts, sizes)]
        self._index = BM25Index(terms, sizes, search.min_score) if len(sizes) else None

    def leaks(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield the text index, item index, score and both overlaps for each verified hit."""
        if self._index is None:
            return
        search, words = self._search, split_terms(texts)
        term_id_map = pc.index_in(words.vocabulary, self._fields.vocabulary).fill_null(
            -1
        )
        terms = term_id_map.to_numpy()[words.ids]
        stride = search.passage_words - search.span_words + 1
        text_indices, starts, sizes = sliding_windows(
            words.lengths, search.passage_words, stride
        )

        hits = defaultdict(dict)
        queries = terms[concat_ranges(starts, sizes)]
        for passages, spans, scores in self._index.search(queries, sizes):
            for passage, item_index, score in zip(
                passages, self._item_of_span[spans], scores
            ):
                best_scores = hits[text_indices[passage], item_index]
                best_scores[passage] = max(best_scores.get(passage, 0), score)
        for (text_index, item_index), best_scores in hits.items():
            neighbours = {
                passage + offset for passage in best_scores for offset in (-1, 0, 1)
            }
            valid_neighbours = (
                i
                for i in neighbours
                if 0 <= i < len(text_indices) and text_indices[i] == text_index
            )
            passages = [
                terms[starts[i] : starts[i] + sizes[i]].tolist()
                for i in valid_neighbours
            ]
            if overlaps := self._verified(item_index, passages):
                yield text_index, item_index, round(
                    max(best_scores.values()), 6
                ), *overlaps

    def _verified(
        self, item_index: int, passages: list[list[int]]
    ) -> list[float | None] | None:
        """Return the question and answer overlaps with the passages, or None if not a leak."""
        search = self._search
        overlaps = []
        item_terms = []
        long_field_matches = False
        for field in (2 * item_index, 2 * item_index + 1):
            start = self._starts[field]
            length = int(self._fields.lengths[field])
            terms = self._fields.ids[start : start + length].tolist()
            overlap_count = _count_overlapping_words(
                terms, passages, min(search.run_words, length)
            )
            overlaps.append(overlap_count / length if length else None)
            long_field_matches |= (
                length >= search.telling_words
                and overlap_count >= search.min_overlap * length
            )
            item_terms += terms
        all_fields_match = all(
            overlap >= search.min_overlap for overlap in overlaps if overlap is not None
        )
        is_leak = (
            all_fields_match
            or long_field_matches
            or _count_overlapping_words(item_terms, passages, search.telling_words)
        )
        return overlaps if is_leak and len(item_terms) >= search.fewest_words else None


def _count_overlapping_words(
    field: Sequence[int], passages: Sequence[Sequence[int]], ngram_size: int
) -> int:
    """Count the words of `field` covered by an n-gram that also occurs in a passage."""

    def iter_ngrams(terms: Sequence[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(terms[offset:] for offset in range(ngram_size)))

    passage_ngrams = set().union(*map(iter_ngrams, passages))
    starts = (
        start
        for start, ngram in enumerate(iter_ngrams(field))
        if ngram in passage_ngrams
    )
    return len({start + offset for start in starts for offset in range(ngram_size)})
