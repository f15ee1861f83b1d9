"""Word shingle sets: construction, MinHash signatures and exact intersection sizes."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from orderlens.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    iter_pairs_within_runs,
    concat_ranges,
    run_offsets,
    mix64,
)
from orderlens.llm.text import NON_SPACE, Words, sequence_hashes

N_MINHASHES = 128

_MINHASH_FACTORS = (
    mix64(np.arange(1, N_MINHASHES + 1, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
        np.uint32
    )
    | 1
)
# Shingles in more than _MAX_SPARSE_HOLDERS sets are counted by dense matrix product, in batches of _DENSE_SHINGLES.
_MAX_SPARSE_HOLDERS, _DENSE_SHINGLES = 24, 1024


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes per text, stored in one flat array with offsets in ``bounds``."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], n_words: int) -> "ShingleSets":
        """Build shingles of ``n_words`` consecutive words. A shorter text yields one, or none if it has no words."""
        words = Words.split(texts, NON_SPACE)
        lengths = np.diff(words.bounds)
        # Zero-pad each text so that short texts still form a full shingle.
        starts = lengths_to_offsets(lengths + n_words)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = words.hashes()
        counts = np.maximum(lengths - n_words + 1, lengths > 0)
        shingles = sequence_hashes(padded, concat_ranges(starts[:-1], counts), n_words)
        bounds = lengths_to_offsets(counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[bounds] = True
        return cls(
            shingles[is_first[:-1]],
            bounds - np.searchsorted(np.flatnonzero(~is_first), bounds),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def part(self, start: int, end: int) -> "ShingleSets":
        bounds = self.bounds[start : end + 1]
        return ShingleSets(self.shingles[bounds[0] : bounds[-1]], bounds - bounds[0])

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint for each non-empty set."""
        starts = self.bounds[:-1][self.sizes > 0]
        return np.column_stack(
            [
                np.add.reduceat(hashes, starts)
                for hashes in (self.shingles, mix64(self.shingles))
            ]
        )

    def signatures(self) -> np.ndarray:
        """Return a MinHash signature for each non-empty set: ``N_MINHASHES`` values, each truncated to 16 bits."""
        starts = self.bounds[:-1][self.sizes > 0]
        shingles = self.shingles.astype(np.uint32)
        minhashes = [
            np.minimum.reduceat(shingles * factor, starts)
            for factor in _MINHASH_FACTORS
        ]
        return np.stack(minhashes, axis=1).astype(np.uint16)

    def overlaps(self) -> np.ndarray:
        """Return the pairwise intersection sizes as a strictly upper triangular matrix."""
        n_sets = len(self.sizes)
        order = np.argsort(self.shingles, kind="stable")
        postings = np.repeat(np.arange(n_sets), self.sizes)[order]
        bounds = run_offsets(self.shingles[order])
        doc_freq = np.diff(bounds)
        overlaps = np.zeros((n_sets, n_sets), np.int32)

        rare = np.flatnonzero((doc_freq > 1) & (doc_freq <= _MAX_SPARSE_HOLDERS))
        rare_postings = postings[concat_ranges(bounds[rare], doc_freq[rare])]
        for left, right in iter_pairs_within_runs(lengths_to_offsets(doc_freq[rare])):
            np.add.at(
                overlaps.ravel(),
                rare_postings[left] * n_sets + rare_postings[right],
                np.int32(1),
            )

        frequent = np.flatnonzero(doc_freq > _MAX_SPARSE_HOLDERS)
        for start in range(0, len(frequent), _DENSE_SHINGLES):
            batch = frequent[start : start + _DENSE_SHINGLES]
            incidence = np.zeros((len(batch), n_sets), np.float32)
            incidence[
                np.repeat(np.arange(len(batch)), doc_freq[batch]),
                postings[concat_ranges(bounds[batch], doc_freq[batch])],
            ] = 1
            overlaps += np.triu(incidence.T @ incidence, 1).astype(np.int32)
        return overlaps
