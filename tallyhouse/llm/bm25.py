"""A BM25 inverted index with threshold retrieval using block-max WAND.

All posting lists are split into blocks at the same entry ids, and each block stores its maximum
impact (Ding and Suel, 2011; Dimopoulos, Nepomnyachiy and Suel, 2013). A query skips blocks whose
maxima cannot sum to the threshold, and advances its cursors from pivot to pivot in the rest.
Cursor updates are vectorised across queries. The long posting lists of common terms are only
probed at blocks selected by rarer terms, and are never fully scanned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.arrays import (
    segment_ids,
    concat_ranges,
    run_lengths,
    slice_by_weight,
    start_offsets,
    segment_sums,
)

_K1, _B = 1.2, 0.75
_MAX_CELLS_PER_BATCH = 2**17
_ROUNDING_TOLERANCE = 1e-7
_PRUNING_FRACTION = 0.25

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class BM25Index:
    """An index of entries, given as a flat array of zero-based term ids and the entry `lengths`.

    Scores are normalised by each entry's score against itself, so one threshold works for any entry
    length and term rarity. A score of 1 means the query contains all of the entry's terms. The
    threshold must be positive, and entries must be non-empty.
    """

    def __init__(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        threshold: float,
        entries_per_block: int = 4,
    ) -> None:
        self._threshold = threshold - _ROUNDING_TOLERANCE
        self._size = len(lengths)
        self._blocks = len(lengths) // entries_per_block + 1
        postings = terms.astype(np.int64) * self._size + segment_ids(lengths)
        self._postings, term_freqs = np.unique(postings, return_counts=True)
        term_ids, self._entries = np.divmod(self._postings, self._size)

        doc_freqs = np.bincount(term_ids)[term_ids]
        idf = np.log1p((self._size - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = _K1 * (1 - _B + _B * lengths[self._entries] / lengths.mean())
        impacts = idf * term_freqs * (_K1 + 1) / (term_freqs + length_norm)
        self._impacts = impacts / np.bincount(self._entries, impacts)[self._entries]

        keys = term_ids * self._blocks + self._entries // entries_per_block
        self._block_sizes = run_lengths(keys)
        self._block_starts = start_offsets(self._block_sizes)
        self._block_keys = keys[self._block_starts]
        self._block_maxima = np.maximum.reduceat(self._impacts, self._block_starts)

        # Prune each entry's most frequent terms, up to a fraction of the threshold. A hit must get
        # the rest from the remaining (lead) terms, which drive candidate selection. Each entry's
        # impacts sum to 1.
        freq_order = np.lexsort((-doc_freqs, self._entries))
        lead_impacts = self._impacts.copy()
        cumulative_impacts = (
            np.cumsum(lead_impacts[freq_order]) - self._entries[freq_order]
        )
        lead_impacts[
            freq_order[cumulative_impacts < _PRUNING_FRACTION * self._threshold]
        ] = 0
        maxima = np.maximum.reduceat(lead_impacts, self._block_starts)
        self._lead_maxima = maxima[maxima > 0]
        lead_terms, self._lead_blocks = np.divmod(
            self._block_keys[maxima > 0], self._blocks
        )
        self._leads_of_term = np.bincount(lead_terms, minlength=term_ids[-1] + 1)
        self._first_lead_of_term = start_offsets(self._leads_of_term)

    def search(self, terms: np.ndarray, lengths: np.ndarray) -> Iterator[Hits]:
        """Yield arrays of query ids, entry ids and scores for all hits that reach the threshold.

        Queries use the same format as entries. Repeated terms count once; -1 marks an unknown term.
        """
        in_vocabulary = (terms >= 0) & (terms < len(self._leads_of_term))
        pairs = np.sort(
            segment_ids(lengths)[in_vocabulary] << 32 | terms[in_vocabulary]
        )
        pairs = pairs[start_offsets(run_lengths(pairs))]
        queries, terms = pairs >> 32, pairs & 0xFFFFFFFF
        costs = (
            np.bincount(queries, self._leads_of_term[terms]).astype(np.int64)
            + self._blocks
        )
        for batch in slice_by_weight(costs, _MAX_CELLS_PER_BATCH):
            pair_slice = slice(*np.searchsorted(queries, [batch.start, batch.stop]))
            candidates = self._promising(
                queries[pair_slice] - batch.start, terms[pair_slice]
            )
            for cells, entries, scores in self._wand(*candidates):
                yield cells // self._blocks + batch.start, entries, scores

    def _promising(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells that pass the lead-term bound, paired with each query term's block."""
        counts = self._leads_of_term[terms]
        lead_indices = concat_ranges(self._first_lead_of_term[terms], counts)
        cells = (
            np.repeat(queries * self._blocks, counts) + self._lead_blocks[lead_indices]
        )
        upper_bounds = np.bincount(cells, self._lead_maxima[lead_indices])
        cells = np.flatnonzero(
            upper_bounds >= (1 - _PRUNING_FRACTION) * self._threshold
        )

        starts, ends = (
            np.searchsorted(queries, cells // self._blocks + step) for step in (0, 1)
        )
        cells = np.repeat(cells, ends - starts)
        keys = (
            terms[concat_ranges(starts, ends - starts)] * self._blocks
            + cells % self._blocks
        )
        blocks = np.searchsorted(self._block_keys, keys)
        exists = self._block_keys.take(blocks, mode="clip") == keys
        return cells[exists], blocks[exists]

    def _wand(self, cells: np.ndarray, blocks: np.ndarray) -> Iterator[Hits]:
        """Run WAND on each cell, a (query, block) pair, with one cursor per term."""
        cursors = self._block_starts[blocks]
        while len(cursors):
            order = np.argsort(cells * self._size + self._entries[cursors])
            cells = cells[order]
            blocks = blocks[order]
            cursors = cursors[order]
            entries = self._entries[cursors]
            maxima = self._block_maxima[blocks]
            sizes = run_lengths(cells)
            starts = start_offsets(sizes)

            # The pivot is the first entry whose cumulative upper bound reaches the threshold.
            upper_bounds = np.cumsum(maxima)
            upper_bounds -= np.repeat(upper_bounds[starts] - maxima[starts], sizes)
            pivot_candidates = np.where(
                upper_bounds >= self._threshold, entries, self._size
            )
            pivots = np.minimum.reduceat(pivot_candidates, starts)

            # Score the pivot once no cursor is behind it; otherwise advance lagging cursors to it.
            aligned = entries[starts] == pivots
            on_pivot = entries == np.repeat(np.where(aligned, pivots, -1), sizes)
            scores = segment_sums(
                self._impacts[cursors[on_pivot]], segment_sums(on_pivot, sizes)
            )
            is_hit = scores >= self._threshold
            yield cells[starts[is_hit]], pivots[is_hit], scores[is_hit]

            targets = np.repeat(pivots + aligned, sizes)
            active = np.flatnonzero(targets < self._size)
            cells = cells[active]
            blocks = blocks[active]
            cursors = cursors[active]
            skips = np.maximum(targets - entries, 0)[active]
            cursors = np.searchsorted(self._postings, self._postings[cursors] + skips)
            in_block = cursors < self._block_starts[blocks] + self._block_sizes[blocks]
            cells = cells[in_block]
            blocks = blocks[in_block]
            cursors = cursors[in_block]
