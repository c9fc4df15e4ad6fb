"""Tokenize and dictionary-encode texts, so per-word computations run once per distinct word."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import concat_ranges, start_offsets, segment_sums

# Thai, kana and Han, which are written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = re.compile(r"[\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff]")
_MIN_UNSPACED_CODE_POINT = 0x0E00
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts stored as a flat array of token IDs that index into `vocabulary`."""

    ids: np.ndarray
    lengths: np.ndarray
    vocabulary: pa.Array


def as_list(strings: pa.Array) -> list:
    """Convert Arrow strings or bytes to a list. Much faster than `to_pylist` for short values."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    lengths = pc.list_value_length(token_lists).to_numpy().astype(np.int64)
    empty_id = pc.index(encoded.dictionary, "").as_py()
    if empty_id < 0:
        return TokenizedTexts(ids, lengths, encoded.dictionary)
    is_word = ids != empty_id
    vocabulary = pa.concat_arrays(
        [encoded.dictionary[:empty_id], encoded.dictionary[empty_id + 1 :]]
    )
    return TokenizedTexts(
        (ids - (ids > empty_id))[is_word], segment_sums(is_word, lengths), vocabulary
    )


def split_terms(texts: pa.Array, categories: str = "LMN") -> TokenizedTexts:
    """Tokenize texts into case-folded runs of characters from the given Unicode categories.

    Defaults to letters, marks and numbers. In scripts without spaces, each character is a term.
    """
    folded = [
        unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()
    ]
    code_points = _code_points("".join(folded))
    max_code_point = int(code_points.max(initial=0))
    if max_code_point >= _MIN_UNSPACED_CODE_POINT:
        folded = [_UNSPACED_SCRIPT_PATTERN.sub(r" \g<0> ", text) for text in folded]
        code_points = _code_points("".join(folded))
    cleaned = str(
        _build_code_point_table(1 << max_code_point.bit_length(), categories)[
            code_points
        ].data,
        "utf-32-le",
    )
    lengths = np.fromiter(map(len, folded), np.int64, len(folded))
    spans = zip(start_offsets(lengths).tolist(), lengths.tolist())
    return split_words(
        pa.array([cleaned[start : start + size] for start, size in spans], pa.string())
    )


@cache
def _build_code_point_table(size: int, categories: str) -> np.ndarray:
    code_points = range(min(size, sys.maxunicode + 1))
    keep_mask = [unicodedata.category(chr(cp))[0] in categories for cp in code_points]
    return np.where(keep_mask, code_points, ord(" ")).astype("<u4")


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@dataclass(frozen=True)
class CharacterNgrams:
    """32-bit hashes of the character n-grams of words padded with a space on each side.

    `hashes` has one row per n-gram order and one column per start position, and `lengths` holds
    the number of columns per word. N-grams that extend past the padded word have hash 0.
    """

    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array, orders: Sequence[int]) -> CharacterNgrams:
        lengths = pc.utf8_length(vocabulary).to_numpy().astype(np.int64) + 1
        code_points = _code_points(
            " " + " ".join(as_list(vocabulary)) + " " * max(orders)
        )
        remaining_chars = np.repeat(lengths + 1, lengths) - concat_ranges(0, lengths)
        rolling_hash = np.zeros(len(remaining_chars), np.uint32)
        hash_rows = []
        for order in range(1, max(orders) + 1):
            next_chars = code_points[order - 1 : order - 1 + len(remaining_chars)]
            rolling_hash = (
                (rolling_hash ^ (rolling_hash >> 15)) + next_chars
            ) * _GOLDEN_RATIO
            if order in orders:
                hash_rows.append(rolling_hash * (remaining_chars >= order))
        return cls(np.stack(hash_rows), lengths)

    @cached_property
    def starts(self) -> np.ndarray:
        return start_offsets(self.lengths)

    def take(self, word_ids: np.ndarray) -> CharacterNgrams:
        lengths = self.lengths[word_ids]
        positions = concat_ranges(self.starts[word_ids], lengths)
        return CharacterNgrams(self.hashes.take(positions, axis=1), lengths)

    def totals(self, table: np.ndarray) -> np.ndarray:
        """Look up each n-gram's hash bucket in `table` and sum per word. Row 0 must be zero."""
        by_position = sum(
            table.take(row, axis=0) for row in hash_buckets(self.hashes, len(table))
        )
        return segment_sums(by_position, self.lengths)


def hash_buckets(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map 32-bit hashes to bucket indices. The table `size` must be a power of two."""
    return hashes >> (33 - size.bit_length())
