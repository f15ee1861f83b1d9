"""Vectorized word tokenization and hashing, and helpers for running text kernels as Arrow UDFs."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from orderlens.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    mix64,
)

# Approximate input size per kernel call, small enough for the kernel's arrays to stay in the CPU cache.
BLOCK_BYTES = 2**19

# Lookup tables that map word bytes to 1, for two definitions of a word: any byte except ASCII whitespace, or ASCII
# letters and digits plus all non-ASCII bytes.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """Word boundaries for a batch of texts concatenated in ``data``. All offsets are in bytes."""

    data: bytes
    text_starts: np.ndarray
    edges: np.ndarray  # Interleaved start and end offsets of the words.
    bounds: (
        np.ndarray
    )  # Index of each text's first word, followed by the total word count.

    @classmethod
    def split(cls, texts: Sequence[bytes], word_table: bytes) -> "Words":
        """Lowercase ASCII letters and tokenize the texts into runs of the bytes flagged in ``word_table``."""
        data, text_starts = join_texts(texts)
        return cls.marked(data.lower(), text_starts, byte_mask(data, word_table))

    @classmethod
    def marked(
        cls, data: bytes, text_starts: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Tokenize concatenated texts using a boolean mask of word bytes."""
        edges = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        return cls(data, text_starts, edges, np.searchsorted(edges, text_starts) // 2)

    @property
    def starts(self) -> np.ndarray:
        return self.edges[0::2]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1::2]

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends)

    def spellings(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the given words as an Arrow array."""
        buffers = [None, pa.py_buffer(self.edges), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), max(len(self.edges) - 1, 0), buffers
        ).take(2 * word_indices)

    def code_points(self, text_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the given texts."""
        if not len(offsets):
            return offsets
        continuations = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        starts = self.text_starts[text_indices]
        return (
            offsets
            - starts
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, starts)
            )
        )


def join_texts(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts with a newline around each, and return the buffer and their start offsets.

    Trailing padding makes an 8-byte read safe from any position in a text.
    """
    return b"\n".join([b"", *texts, b"\n" * 8]), 1 + lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


def byte_mask(data: bytes, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that a 0/1 lookup table maps to 1."""
    return np.frombuffer(data.translate(table), bool)


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range in a ``join_texts`` buffer, reading 8-byte chunks."""
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = (
        mix64(chunks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    long_ranges = np.flatnonzero(lengths > 8)
    n_chunks = (lengths[long_ranges] - 1) >> 3
    range_ids = np.repeat(long_ranges, n_chunks)
    offsets = 8 * concat_ranges(np.ones_like(long_ranges), n_chunks)
    tail_chunks = chunks[starts[range_ids] + offsets] & _LOW_BYTE_MASKS.take(
        lengths[range_ids] - offsets, mode="clip"
    )
    np.add.at(
        hashes,
        range_ids,
        mix64(tail_chunks + offsets.view(np.uint64) * GOLDEN_RATIO_64),
    )
    return hashes


def sequence_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, n_words: int
) -> np.ndarray:
    """Hash the n-gram of ``n_words`` words beginning at each index in ``starts``."""
    combined = word_hashes[starts]
    for offset in range(1, n_words):
        combined *= GOLDEN_RATIO_64
        combined += word_hashes[offset:][starts]
    return mix64(combined)


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def text_blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield the texts in order, in blocks of about ``BLOCK_BYTES``. A text is never split across blocks."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    return (
        as_bytes(texts[row_slice]) for row_slice in slice_by_size(sizes, BLOCK_BYTES)
    )


def make_text_udf(
    kernel: Callable[[list[bytes]], pa.Array | list], ddl: str
) -> Callable[[Column | str], Column]:
    """Wrap ``kernel`` as an Arrow UDF. The kernel takes a block of texts and returns one ``ddl``-typed value each."""
    result_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(texts: pa.Array) -> pa.Array:
        results = [pa.array(kernel(block), arrow_type) for block in text_blocks(texts)]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into filters, which would run the kernel twice.
    return arrow_udf(apply, result_type).asNondeterministic()
