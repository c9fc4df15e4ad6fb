"""Fuzzy hashing with the binary Golay code (Berkovich and El-Qawasmeh, 2000).

The code is perfect: each 23-bit word is within Hamming distance 3 of exactly one of 4,096
codewords. Decoding a word and its 23 neighbours yields the one or six codewords within distance 4.
Two words within distance 2 share a neighbour, and therefore one of these codewords.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

from tallyhouse.llm.arrays import segment_ids, concat_ranges, start_offsets

WORD_BITS, INDEX_BITS = 23, 12
_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word and codeword indices for pairs within Hamming distance 4."""
    error_patterns, syndrome_counts = _build_syndrome_table()
    syndromes = _compute_syndromes(words)
    match_counts = syndrome_counts[syndromes]
    word_indices = segment_ids(match_counts)
    nearby_codewords = (
        words[word_indices]
        ^ error_patterns[
            concat_ranges(start_offsets(syndrome_counts)[syndromes], match_counts)
        ]
    )
    return word_indices, nearby_codewords >> _CHECK_BITS


@cache
def codewords() -> np.ndarray:
    """Return all codewords in index order. Each is its index followed by the check bits."""
    shifted = np.arange(1 << INDEX_BITS) << _CHECK_BITS
    remainders = shifted.copy()
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        remainders ^= (remainders >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return shifted | remainders


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    return words ^ codewords()[words >> _CHECK_BITS]


@cache
def _build_syndrome_table() -> tuple[np.ndarray, np.ndarray]:
    """Return error patterns of up to four bits sorted by syndrome, and the count per syndrome."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    error_patterns = np.array(
        [
            sum(flipped_bits)
            for count in range(5)
            for flipped_bits in combinations(bit_masks, count)
        ]
    )
    syndromes = _compute_syndromes(error_patterns)
    return error_patterns[np.argsort(syndromes, kind="stable")], np.bincount(syndromes)
