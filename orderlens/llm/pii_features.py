"""Tokenization, feature extraction and graph construction for the PII conditional random field.

Only tokens that are capitalized or contain a digit or an at sign are PII candidates. Other tokens serve as context.
"""

import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlens.llm.arrays import GOLDEN_RATIO_64
from orderlens.llm.pii_patterns import PATTERN_KINDS, extract_digits, is_card
from orderlens.llm.skip_chain import Edges, TokenGraph
from orderlens.llm.text import (
    ALPHANUMERIC,
    NON_SPACE,
    Words,
    byte_mask,
    hash_ranges,
    join_texts,
)

KINDS = (*PATTERN_KINDS, "name", "id")
# Each label is (kind, whether the token continues a span). The first label is for non-PII tokens.
LABELS = (
    (None, False),
    *((kind, False) for kind in KINDS),
    ("card", True),
    ("phone", True),
    ("name", True),
)

# Cue words that precede PII, by role, in English, German, French and Spanish. Cues are never tagged as PII themselves.
CUES = {
    "short title": "mr mrs ms dr prof mme mlle sr sra",
    "short phone": "tel",
    "title": "mister professor herr frau madame monsieur señor señora",
    "greeting": "dear hello regards sincerely signed",
    "name": "name author nom nombre",
    "phone": "phone telephone mobile fax call telefon téléphone teléfono",
    "card": "card visa mastercard amex kreditkarte carte tarjeta",
    "id": "ssn passport iban reisepass passeport pasaporte",
    "none": "sir madam customer team everyone all world us the i",
}

_FEATURES_PER_TEMPLATE = 256
N_FEATURES = 9 * _FEATURES_PER_TEMPLATE

_CUE_HASHES = Words.split(
    [words.encode() for words in CUES.values()], NON_SPACE
).hashes()
_CUE_ROLES = np.array(
    [role for role, words in enumerate(CUES.values(), 1) for _ in words.split()] + [0]
)
_N_ABBREVIATED_ROLES = 2

_TOKEN_BYTES = bytes(ALPHANUMERIC[byte] or byte in b"@+_" for byte in range(256))
_JOINERS = bytes(byte in b".-'/%" for byte in range(256))
_DIGITS = bytes(byte in b"0123456789" for byte in range(256))
_ENDS_CLAUSE = np.array([byte in b".!?|\n" for byte in range(256)])
_IS_SEPARATOR = np.array([byte in b" ()-" for byte in range(256)])
# Uppercase lookup table for all code points that take one or two bytes in UTF-8.
_IS_UPPER = np.array([chr(code_point).isupper() for code_point in range(0x800)])

Span = tuple[int, int, str]


class Tokens(NamedTuple):
    """A tokenized batch of texts, the indices of its PII candidates, and the graph over those candidates."""

    words: Words
    candidates: np.ndarray
    graph: TokenGraph

    @classmethod
    def of(
        cls, texts: Sequence[bytes], pattern_spans: Sequence[Sequence[Span]]
    ) -> "Tokens":
        """Tokenize and featurize ``texts``, using each text's matches in ``pattern_spans`` as evidence."""
        words = _tokenize(texts)
        data = np.frombuffer(words.data, np.uint8)
        lowered = words.data.lower()
        hashes = hash_ranges(lowered, words.starts, words.ends)
        roles = _CUE_ROLES[
            pc.index_in(hashes, pa.array(_CUE_HASHES)).fill_null(-1).to_numpy()
        ]
        n_digits = _count_marked_bytes(words, byte_mask(words.data, _DIGITS))
        n_at_signs = _count_marked_bytes(words, data == ord("@"))
        is_capitalized = _is_upper(data, words.starts)
        candidates = np.flatnonzero(
            (is_capitalized & (roles == 0)) | (n_digits > 0) | (n_at_signs > 0)
        )

        starts = words.starts[candidates]
        ends = words.ends[candidates]
        digit_counts = n_digits[candidates]
        is_all_caps = (ends - starts > 1) & _is_upper(data, starts + 1)
        shape_masks = [
            n_at_signs[candidates] > 0,
            data[starts] == ord("+"),
            (digit_counts > 0) & is_capitalized[candidates],
            digit_counts > 0,
        ]
        shape = np.select([*shape_masks, is_all_caps], [1, 2, 3, 4, 5])

        has_prev = _continues_previous(words, data, candidates)
        has_next = np.append(has_prev[1:], False)[: len(has_prev)]
        number_ids = np.cumsum(
            ~(has_prev & (digit_counts > 0) & (np.roll(digit_counts, 1) > 0))
        )
        digits_in_number = np.bincount(number_ids, digit_counts).astype(int)[number_ids]

        text_salts = np.repeat(
            np.arange(len(texts), dtype=np.uint64) * GOLDEN_RATIO_64,
            np.diff(words.bounds),
        )
        mention_hashes, passes_luhn = _hash_mentions(
            lowered, starts, ends, digit_counts
        )
        mention_hashes += text_salts[candidates]
        occurs_lowercase = _is_in(
            mention_hashes, (hashes + text_salts)[~is_capitalized & (n_digits == 0)]
        )
        skip_edges, n_mentions = _build_skip_edges(
            mention_hashes, ends - starts >= np.where(digit_counts > 0, 4, 3)
        )

        n_dots, n_dashes = (
            _count_marked_bytes(words, data == ord(char))[candidates] for char in ".-"
        )
        starts_clause = (
            np.isin(candidates, words.bounds)
            | _ENDS_CLAUSE[data[words.ends[candidates - 1]]]
        )
        surface_features = [
            2 * has_prev + has_next,
            np.minimum(digit_counts, 20),
            np.minimum(digits_in_number, 24),
            5 * np.minimum(n_dots, 4) + np.minimum(n_dashes, 4),
            2 * starts_clause + occurs_lowercase,
        ]
        evidence = [
            *_preceding_cue_roles(words, data, roles, candidates),
            span_labels(words, candidates, pattern_spans),
            1 * passes_luhn,
        ]
        features = (
            np.array([*surface_features, *evidence]) * 6
            + shape
            + _FEATURES_PER_TEMPLATE * np.arange(9)[:, None]
        )
        # Surface features are averaged over a word's mentions, while each mention's evidence gets full weight.
        values = np.array(
            [1 / n_mentions] * len(surface_features) + [row > 0 for row in evidence],
            np.float32,
        )
        targets = np.flatnonzero(has_prev)
        blocked = np.outer([continues for _, continues in LABELS], ~has_prev)
        chain_edges = Edges(
            targets - 1, targets, np.maximum(values[0, targets - 1], values[0, targets])
        )
        return cls(
            words,
            candidates,
            TokenGraph(features, values, blocked, chain_edges, skip_edges),
        )


def span_labels(
    words: Words, candidates: np.ndarray, spans: Sequence[Sequence[Span]]
) -> np.ndarray:
    """Return the label index of each candidate token, given each text's spans as byte offsets."""
    starts = words.starts[candidates]
    ends = words.ends[candidates]
    labels = np.zeros(len(candidates), int)
    for offset, text_spans in zip(words.text_starts.tolist(), spans, strict=False):
        for start, end, kind in text_spans:
            lo = np.searchsorted(ends, offset + start, side="right")
            hi = np.searchsorted(starts, offset + end)
            labels[lo:hi] = LABELS.index((kind, False))
            if (kind, True) in LABELS:
                labels[lo + 1 : hi] = LABELS.index((kind, True))
    return labels


def _tokenize(texts: Sequence[bytes]) -> Words:
    """Tokenize texts, preserving case and single internal punctuation marks such as dots, dashes and apostrophes."""
    data, text_starts = join_texts(texts)
    mask = byte_mask(data, _TOKEN_BYTES)
    return Words.marked(
        data,
        text_starts,
        mask | byte_mask(data, _JOINERS) & np.roll(mask, 1) & np.roll(mask, -1),
    )


def _count_marked_bytes(words: Words, mask: np.ndarray) -> np.ndarray:
    """Count the bytes selected by ``mask`` in each token."""
    n_edges_before = np.searchsorted(words.edges, np.flatnonzero(mask), side="right")
    return np.bincount(n_edges_before, minlength=len(words.edges) + 1)[1::2]


def _is_upper(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    first = data[offsets].astype(np.int16)
    second = data[offsets + 1]
    return _IS_UPPER[
        np.where(
            first & 0xE0 == 0xC0,
            (first & 0x1F) << 6 | second & 0x3F,
            first * (first < 128),
        )
    ]


def _continues_previous(
    words: Words, data: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Flag candidates separated from the previous candidate by at most two spaces, parentheses or dashes."""
    gap_starts = words.ends[candidates - 1]
    gap_ends = words.starts[candidates]
    is_adjacent = (
        (gap_ends - gap_starts <= 2)
        & _IS_SEPARATOR[data[gap_starts]]
        & _IS_SEPARATOR[data[gap_ends - 1]]
    )
    return is_adjacent & (np.diff(candidates, prepend=-2) == 1)


def _preceding_cue_roles(
    words: Words, data: np.ndarray, roles: np.ndarray, candidates: np.ndarray
) -> list[np.ndarray]:
    """Return the cue role one token before each candidate, and the nearest two or three back, within the clause."""
    first_token = words.bounds[words.owners(candidates)]
    in_clause = np.ones(len(candidates), bool)
    lagged_roles = []
    for lag in (1, 2, 3):
        previous = np.maximum(candidates - lag, 0)
        role = roles[previous]
        is_abbreviation = (role > 0) & (role <= _N_ABBREVIATED_ROLES)
        in_clause &= (candidates - lag >= first_token) & (
            is_abbreviation | ~_ENDS_CLAUSE[data[words.ends[previous]]]
        )
        lagged_roles.append(role * (in_clause & (role < len(CUES))))
    return [
        lagged_roles[0],
        np.where(lagged_roles[1] > 0, lagged_roles[1], lagged_roles[2]),
    ]


def _hash_mentions(
    lowered: bytes, starts: np.ndarray, ends: np.ndarray, digit_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's hash, ignoring case, possessive suffixes and number separators, and its Luhn check result."""
    data = np.frombuffer(lowered, np.uint8)
    is_possessive = (
        (ends - starts > 2)
        & (data[ends - 2] == ord("'"))
        & (data[ends - 1] == ord("s"))
    )
    hashes = hash_ranges(lowered, starts, ends - 2 * is_possessive)
    passes_luhn = np.zeros(len(starts), bool)
    for token in np.flatnonzero(digit_counts >= 4).tolist():
        normalized = lowered[starts[token] : ends[token]].translate(None, b"+.-/")
        hashes[token], passes_luhn[token] = zlib.crc32(
            normalized
        ), normalized == extract_digits(normalized) and is_card(normalized)
    return hashes, passes_luhn


def _is_in(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    common = pa.array(lookup).filter(pc.is_in(lookup, pa.array(values)))
    return pc.is_in(values, common).to_numpy(zero_copy_only=False)


def _build_skip_edges(
    hashes: np.ndarray, is_distinctive: np.ndarray
) -> tuple[Edges, np.ndarray]:
    """Return edges from each distinctive token's first mention to its repeats, and the mention count per token."""
    tokens = np.flatnonzero(is_distinctive)
    n_mentions = np.ones(len(hashes))
    _, first_idx, groups, counts = np.unique(
        hashes[tokens], return_index=True, return_inverse=True, return_counts=True
    )
    n_mentions[tokens] = counts[groups]
    repeats = np.flatnonzero(first_idx[groups] != np.arange(len(tokens)))
    return (
        Edges(
            tokens[first_idx[groups[repeats]]],
            tokens[repeats],
            np.ones(len(repeats), np.float32),
        ),
        n_mentions,
    )
