"""Bulk tokenization with a `tokenizers` definition, encoding each distinct word once per batch."""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import start_offsets, segment_sums
from tallyhouse.llm.words import TokenizedTexts, as_list

_WORDS_PER_CALL = 512
# The pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Plain words keep their boundaries when concatenated, and their characters are classified the same
# way in all recent Unicode versions.
_PLAIN_WORD_PATTERN = r"\A[ \n][\x00-\x{7ff}\x{2010}-\x{2027}]*[!-~\x{c0}-\x{7ff}]\z"
_MAX_PLAIN_WORD_BYTES = 128


class Encoder:
    """Batch equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, without truncation.

    A standard byte-level tokenizer never merges across word boundaries, so texts are split into
    words and each distinct word is encoded once. Plain words use `tiktoken`, which is several times
    faster, when it is guaranteed to produce the same ids. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = _respects_word_boundaries(config)
        self._by_rank = (
            _build_rank_encoding(self._tokenizer, config["model"])
            if self._by_word
            else None
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._added_pattern = "|".join(
            re.escape(token.content) for token in added_tokens.values()
        )
        vocabulary = self._tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        # A byte-level vocabulary represents each byte as one character, except in added tokens.
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in added_tokens.items():
            self._token_bytes[token_id] = len(token.content.encode())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the flattened token ids and the token count per text."""
        if not self._by_word:
            encode = self._tokenizer.encode
            encodings = (
                encode(text, add_special_tokens=False) for text in as_list(texts)
            )
            packed = [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]
            return _unpack_token_ids(pa.array(packed, pa.large_binary()))
        words = _split_at_word_boundaries(texts)
        is_plain = self._are_plain(words.vocabulary)
        plain_words = words.vocabulary.filter(is_plain)
        fallback_words = words.vocabulary.filter(~is_plain)
        token_ids = (
            self._by_rank.encode_ordinary("".join(as_list(plain_words)))
            if len(plain_words)
            else []
        )
        for batch in batched(as_list(fallback_words), _WORDS_PER_CALL):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [list(batch)], is_pretokenized=True, add_special_tokens=False
            )
            token_ids += encoding.ids
        packed = self._per_word(
            np.array(token_ids, "<u4"), pa.concat_arrays([plain_words, fallback_words])
        )
        packed_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        ids, lengths = _unpack_token_ids(packed.take(packed_indices[words.ids]))
        return ids, segment_sums(lengths, words.lengths)

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        def matches_pattern(pattern: str) -> np.ndarray:
            return pc.match_substring_regex(words, pattern).to_numpy(
                zero_copy_only=False
            )

        if self._by_rank is None:
            return np.zeros(len(words), bool)
        is_plain = matches_pattern(_PLAIN_WORD_PATTERN) & (
            pc.binary_length(words).to_numpy() <= _MAX_PLAIN_WORD_BYTES
        )
        return (
            is_plain & ~matches_pattern(self._added_pattern)
            if self._added_pattern
            else is_plain
        )

    def _per_word(self, token_ids: np.ndarray, words: pa.Array) -> pa.Array:
        """Split the token ids of concatenated words into one packed byte string per word."""
        word_ends = np.cumsum(pc.binary_length(words).to_numpy())
        token_ends = np.cumsum(self._token_bytes[token_ids])
        offsets = 4 * np.searchsorted(token_ends, np.append(0, word_ends), "right")
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """Return an encoder, cached per worker so that later tasks do not rebuild it."""
    return Encoder(tokenizer_json)


def _unpack_token_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened token ids and per-row counts from a newly built (unsliced) binary array."""
    lengths = pc.binary_length(packed).to_numpy() // 4
    return np.frombuffer(packed.buffers()[2] or b"", "<u4", lengths.sum()), lengths


def _build_rank_encoding(tokenizer: Tokenizer, model: dict) -> Encoding | None:
    """Convert a byte-level BPE model to a `tiktoken` encoding, or return None if ids could differ.

    `tiktoken` merges any adjacent pair that forms a token, lowest id first. This matches the merge
    order if ids increase along the merge list, and applies only listed merges if every token
    encodes to itself.
    """
    if model.get("type") != "BPE" or model.get("dropout") or model.get("ignore_merges"):
        return None
    # Printable Latin-1 bytes map to themselves; the rest map to code points from U+0100, in order.
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate(sorted(set(range(0x100)) - set(printable_bytes)), 0x100)
    )
    vocabulary = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, [*printable_bytes, *byte_decoder]), *merged_tokens]
    if any(
        [part.value for part in tokenizer.model.tokenize(token)] != [token]
        for token in tokens
    ):
        return None
    if any(
        vocabulary[previous] >= vocabulary[current]
        for previous, current in pairwise(merged_tokens)
    ):
        return None
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): vocabulary[token]
        for token in tokens
    }
    return Encoding(
        "ranked", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _respects_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    crosses_boundary = (
        token["lstrip"]
        or token["rstrip"]
        or token["content"].split() != [token["content"]]
        for token in config.get("added_tokens", [])
    )
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(crosses_boundary)
    )


def _split_at_word_boundaries(texts: pa.Array) -> TokenizedTexts:
    """Split before each space or line feed that follows a known non-whitespace character."""
    content = b"".join(texts.cast(pa.binary()).to_pylist())
    data = np.frombuffer(content, np.uint8)
    # Visible ASCII and two-byte characters with a lead byte of 0xC3 or above are never whitespace.
    ends_non_whitespace = (data > 0x20) & (data < 0x7F)
    ends_non_whitespace[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_non_whitespace[:-1] & (
        (data[1:] == 0x20) | (data[1:] == 0x0A)
    )
    text_offsets = np.append(
        start_offsets(pc.binary_length(texts).to_numpy()), len(data)
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
    encoded = pa.Array.from_buffers(
        pa.large_string(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    lengths = np.diff(np.searchsorted(word_offsets, text_offsets))
    return TokenizedTexts(encoded.indices.to_numpy(), lengths, encoded.dictionary)
