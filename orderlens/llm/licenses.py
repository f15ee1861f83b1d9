"""Fuzzy matching of short license notices, tolerant of typos and OCR errors.

A phrase that allows k edits is split into k + 1 seeds, so any match must contain at least one seed exactly. A single
regex pass prefilters the texts that contain a seed, and fuzzy matching runs only on a small window around each hit.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from orderlens.llm.text import ALPHANUMERIC, Words, make_text_udf
from orderlens.session import repartition_if_needed


class Notice(NamedTuple):
    """A license phrase (lowercase words separated by single spaces) and its maximum edit distance."""

    label: str
    phrase: str
    max_edits: int


# Standard wordings of common notices. Phrases one edit away from another license require an exact match.
NOTICES = (
    Notice("agpl", "gnu affero general public license", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
    Notice("apache-2", "apache license version 2", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("cc-by", "cc by 4", 0),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-nd", "attribution noderivatives", 2),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc0", "cc0 1 0 universal", 1),
    Notice("epl", "eclipse public license", 2),
    Notice("gpl", "gnu general public license", 2),
    Notice("gpl-2", "gnu general public license version 2", 3),
    Notice("gpl-3", "gnu general public license version 3", 3),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mit", "under the mit license", 2),
    Notice("mit", "permission is hereby granted free of charge", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("mpl", "under the mpl license", 0),
    Notice("public-domain", "released into the public domain", 3),
)

_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_WORD = re.compile(f"[^{_SEPARATORS}]+")
_MATCH_SCHEMA = "struct<word: bigint, start: bigint, end: bigint, label: string, phrase: string, edits: int>"


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Find the license notices in each row of ``docs`` without a shuffle.

    Matching ignores ASCII punctuation, whitespace and case. A match covers whole words, and a phrase's trailing
    version number must match exactly. Every exact match is reported and suppresses fuzzy matches of other phrases on
    the same span. Among overlapping fuzzy matches of a phrase, one with the fewest edits is kept.

    Returns ``doc_id``, ``n_words``, ``matches`` (ordered by position: zero-based index of the first word, start and
    exclusive end in code points, label, phrase, edits), the sorted distinct ``labels``, and ``score`` (the highest
    1 - edits / phrase length, or 0 with no match). Null text is treated as empty. Duplicate rows are preserved.
    """
    matchers = [_NoticeMatcher(notice) for notice in notices]
    seeds = sorted({seed for matcher in matchers for _, seed in matcher.seeds})
    seed_pattern = "|".join(f"[{_SEPARATORS}]+".join(seed.split(" ")) for seed in seeds)

    def scan_texts(texts: list[bytes]) -> list[tuple]:
        n_words = np.diff(Words.split(texts, ALPHANUMERIC).bounds).tolist()
        texts = [text.lower() for text in texts]
        seed_mask = pc.match_substring_regex(
            pa.array(texts, pa.large_binary()), seed_pattern
        ).to_pylist()
        matches = (
            _find_matches(text, matchers) if has_seed else []
            for text, has_seed in zip(texts, seed_mask, strict=True)
        )
        return list(zip(n_words, matches, strict=True))

    scan_result = make_text_udf(
        scan_texts, f"n_words bigint, matches array<{_MATCH_SCHEMA}>"
    )("text")
    return (
        repartition_if_needed(docs.select("doc_id", "text"))
        .select("doc_id", scan_result.alias("found"))
        .selectExpr(
            "doc_id",
            "found.*",
            "sort_array(array_distinct(found.matches.label)) AS labels",
            "coalesce(array_max(transform(found.matches, m -> 1 - m.edits / length(m.phrase))), 0D) AS score",
        )
    )


class _NoticeMatcher:
    """Matches one notice against text normalized to words separated by single spaces."""

    def __init__(self, notice: Notice):
        phrase = notice.phrase
        n_seeds = notice.max_edits + 1
        if (
            phrase != " ".join(_WORD.findall(phrase))
            or not 0 < n_seeds <= len(phrase) // 2
        ):
            raise ValueError(
                f"{notice} needs lower-case words between single spaces, two characters for each seed."
            )
        self.notice = notice
        seed_offsets = [len(phrase) * i // n_seeds for i in range(n_seeds + 1)]
        self.seeds = [
            (start, phrase[start:end]) for start, end in pairwise(seed_offsets)
        ]
        body, version = re.fullmatch(r"(.*?)((?: [0-9]+)?)", phrase).groups()
        body_patterns = [
            body,
            *(f"(?:{body}){{e<={edits}}}" for edits in range(1, n_seeds)),
        ]
        self.patterns = [
            regex.compile(f"(?<= )(?! ){pattern}{version}(?<! )(?= )")
            for pattern in body_patterns
        ]

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, edits)`` for each match."""
        for start, end in self._windows(text):
            yield from self._verify(text, start, end, 0)

    def _windows(self, text: str) -> list[list[int]]:
        """Return disjoint windows around seed hits, sized to fit the phrase, its edits and a space on each side."""
        candidate_starts = []
        padding = self.notice.max_edits + 1
        windows = []
        for offset, seed in self.seeds:
            position = -1
            while (position := text.find(seed, position + 1)) >= 0:
                candidate_starts.append(position - offset)
        for start in sorted(candidate_starts):
            if not windows or start - padding > windows[-1][1]:
                windows.append([max(start - padding, 0), 0])
            windows[-1][1] = start + len(self.notice.phrase) + padding
        return windows

    def _verify(
        self, text: str, start: int, end: int, edits: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield matches at edit distance ``edits``, recursively searching the gaps with one more edit allowed."""
        if edits > self.notice.max_edits:
            return
        for match in self.patterns[edits].finditer(
            text, start, end, overlapped=edits == 0
        ):
            yield from self._verify(text, start, match.start(), edits + 1)
            yield match.start(), match.end(), edits
            start = match.end()
        yield from self._verify(text, start, end, edits + 1)


def _find_matches(
    lowercase_text: bytes, matchers: Sequence[_NoticeMatcher]
) -> list[tuple]:
    text = lowercase_text.decode(errors="replace")
    words = _WORD.findall(text)
    normalized = f" {' '.join(words)} "
    candidates = [
        (matcher.notice, *match)
        for matcher in matchers
        for match in matcher.find(normalized)
    ]
    if not candidates:
        return []
    normalized_starts = list(accumulate((len(word) + 1 for word in words), initial=1))
    word_spans = [word.span() for word in _WORD.finditer(text)]
    matches = []
    exact_spans = {(start, end) for _, start, end, edits in candidates if edits == 0}
    for notice, start, end, edits in candidates:
        if edits == 0 or (start, end) not in exact_spans:
            first = bisect_right(normalized_starts, start) - 1
            last = bisect_right(normalized_starts, end) - 1
            matches.append(
                (
                    first,
                    word_spans[first][0],
                    word_spans[last][1],
                    notice.label,
                    notice.phrase,
                    edits,
                )
            )
    return sorted(matches)
