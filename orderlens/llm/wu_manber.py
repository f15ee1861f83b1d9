"""Wu-Manber multi-pattern search (1994), applied to words instead of characters.

A cursor hashes the last block of words in a candidate match. The shift table gives how far it can advance without
skipping a match; when the shift is zero, the block's hash bucket lists the patterns to verify. Hundreds of cursors, each
scanning its own segment of the text, advance in lockstep so that the search can be vectorized with NumPy.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from orderlens.llm.arrays import concat_ranges, run_offsets
from orderlens.llm.text import Words, sequence_hashes

_BLOCK_WORDS = 3
_WORDS_PER_CURSOR = 64
_SLOTS_PER_WORD = 8


class PatternTable(NamedTuple):
    """Distinct patterns of one length. Each length has its own table because the shortest pattern caps every shift."""

    length: int
    shifts: np.ndarray
    keys: (
        np.ndarray
    )  # Sorted ascending. High bits: bucket of the pattern's last block; low bits: prefix hash.
    firsts: np.ndarray  # Start offset of each pattern in the items' words.
    item_bounds: np.ndarray
    items: np.ndarray  # Items containing each pattern, delimited by ``item_bounds``.


def build_tables(items: Words, window_size: int) -> list[PatternTable]:
    """Index each item's n-grams of ``window_size`` words. A shorter item is a single pattern; empty items are skipped."""
    n_words = np.diff(items.bounds)
    hashes = items.hashes()
    word_ids = (
        items.spellings(np.arange(len(hashes))).dictionary_encode().indices.to_numpy()
    )
    lengths = np.minimum(n_words, window_size)
    tables = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        item_idx = np.flatnonzero(lengths == length)
        starts = concat_ranges(items.bounds[item_idx], n_words[item_idx] - length + 1)
        n_slots = 2 ** max(
            16, int(_SLOTS_PER_WORD * n_words[item_idx].sum()).bit_length()
        )
        keys = _lookup_keys(hashes, starts, length, n_slots)

        patterns = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
        order = np.lexsort([*patterns.T, keys])
        bounds = run_offsets(
            patterns[order].view(f"V{length * patterns.itemsize}").ravel()
        )
        distinct_idx = order[bounds[:-1]]
        shifts = _build_shift_table(hashes, starts[distinct_idx], length, n_slots)
        item_ids = items.owners(starts[order])
        tables.append(
            PatternTable(
                length,
                shifts,
                keys[distinct_idx],
                starts[distinct_idx],
                bounds,
                item_ids,
            )
        )
    return tables


def search(
    words: Words, items: Words, tables: Sequence[PatternTable]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of matched words and the sorted, distinct (text, item) matches as two parallel arrays."""
    hashes = words.hashes()
    n_items = len(items.bounds)
    is_match = np.zeros(len(hashes), bool)
    pairs = [np.empty(0, np.int64)]
    for table in tables:
        starts, pattern_ids = _find_occurrences(words, hashes, items, table)
        for offset in range(table.length):
            is_match[starts + offset] = True
        text_ids, pattern_ids = np.divmod(
            np.unique(words.owners(starts) * len(table.keys) + pattern_ids),
            len(table.keys),
        )
        item_counts = (
            table.item_bounds[pattern_ids + 1] - table.item_bounds[pattern_ids]
        )
        item_ids = table.items[
            concat_ranges(table.item_bounds[pattern_ids], item_counts)
        ]
        pairs.append(np.repeat(text_ids, item_counts) * n_items + item_ids)
    return is_match, *np.divmod(np.unique(np.concatenate(pairs)), n_items)


def _find_occurrences(
    words: Words, hashes: np.ndarray, items: Words, table: PatternTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and pattern index of every match, verified byte by byte."""
    starts = _find_candidate_starts(hashes, table)
    starts = starts[words.owners(starts) == words.owners(starts + table.length - 1)]
    keys = _lookup_keys(hashes, starts, table.length, len(table.shifts))
    low = np.searchsorted(table.keys, keys)
    high = np.searchsorted(table.keys, keys, side="right")
    starts = np.repeat(starts, high - low)
    pattern_ids = concat_ranges(low, high - low)
    for offset in range(table.length):
        text_words = words.spellings(starts + offset)
        pattern_words = items.spellings(table.firsts[pattern_ids] + offset)
        is_equal = text_words.to_numpy(zero_copy_only=False) == pattern_words.to_numpy(
            zero_copy_only=False
        )
        starts = starts[is_equal]
        pattern_ids = pattern_ids[is_equal]
    return starts, pattern_ids


def _find_candidate_starts(hashes: np.ndarray, table: PatternTable) -> np.ndarray:
    """Return the start offsets that the shift table cannot rule out."""
    block_size = min(_BLOCK_WORDS, table.length)
    n_starts = len(hashes) - table.length + 1
    cursors = np.arange(0, n_starts, _WORDS_PER_CURSOR)
    limits = np.minimum(cursors + _WORDS_PER_CURSOR, n_starts)
    candidates = [cursors[:0]]
    while len(cursors):
        shifts = table.shifts[
            _hash_slots(
                hashes,
                cursors + table.length - block_size,
                block_size,
                len(table.shifts),
            )
        ]
        candidates.append(cursors[shifts == 0])
        cursors = cursors + np.maximum(shifts, 1)
        is_active = cursors < limits
        cursors = cursors[is_active]
        limits = limits[is_active]
    return np.concatenate(candidates)


def _build_shift_table(
    hashes: np.ndarray, starts: np.ndarray, length: int, n_slots: int
) -> np.ndarray:
    """Compute, for each hash slot, the minimum distance from any of its blocks to the end of a pattern."""
    block_size = min(_BLOCK_WORDS, length)
    max_shift = min(length - block_size + 1, 255)
    shifts = np.full(n_slots, max_shift, np.uint8)
    for shift in reversed(range(max_shift)):
        shifts[
            _hash_slots(
                hashes, starts + length - block_size - shift, block_size, n_slots
            )
        ] = shift
    return shifts


def _hash_slots(
    hashes: np.ndarray, starts: np.ndarray, block_size: int, n_slots: int
) -> np.ndarray:
    return sequence_hashes(hashes, starts, block_size) & (n_slots - 1)


def _lookup_keys(
    hashes: np.ndarray, starts: np.ndarray, length: int, n_slots: int
) -> np.ndarray:
    block_size = min(_BLOCK_WORDS, length)
    prefix_hashes = sequence_hashes(hashes, starts, max(length - block_size, 1))
    return (
        _hash_slots(hashes, starts + length - block_size, block_size, n_slots) << 32
        | prefix_hashes >> 32
    )
