"""NumPy and Arrow helpers for the work inside one task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator: its increment and the two multipliers of its finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A permutation of unsigned 64-bit numbers in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal values."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def slice_by_size(sizes: Sequence[int] | np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes sum to less than ``limit`` plus the size of their last item."""
    return (
        slice(*ends)
        for ends in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def iter_pairs_within_runs(
    bounds: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of positions that share a run, one distance at a time so that memory follows the positions."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    first, distance = np.arange(bounds[-1]), 1
    while len(first := first[first + distance < ends[first]]):
        yield first, first + distance
        distance += 1


def connected_component_labels(
    n: int, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """For each of ``n`` positions, the smallest one that the links from ``first`` to ``second`` connect it with."""
    label = np.arange(n)
    while (apart := label[first] != label[second]).any():
        first = label[first[apart]]
        second = label[second[apart]]
        np.minimum.at(label, np.maximum(first, second), np.minimum(first, second))
        while (label != label[label]).any():
            label = label[label]
    return label


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """One struct per position of the equally long fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    owners: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """One list per row, given the ascending row number of each value."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(n_rows + 1)).astype(np.int32), values
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Recut batches that are sorted by a numeric key so that no group is split; give each with its groups' bounds.

    Unlike ``applyInArrow``, this lets one call handle thousands of small groups.
    """
    unfinished = []
    for batch in batches:
        rows = pa.Table.from_batches([*unfinished, batch])
        bounds = run_offsets(rows[key].to_numpy())[:-1]
        if len(bounds) > 1:
            yield rows.slice(0, bounds[-1]), bounds
            rows = rows.slice(bounds[-1])
        unfinished = rows.to_batches()
    if n_rows := sum(map(len, unfinished)):
        yield pa.Table.from_batches(unfinished), np.array([0, n_rows])
