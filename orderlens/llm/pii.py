"""PII detection and redaction using patterns and a skip-chain conditional random field (CRF).

Patterns match email and IP addresses and well-formed card and phone numbers. The CRF adds entities that need context:
names, ID numbers, local phone numbers and mistyped card numbers. Once an entity is detected, its other mentions in the
document get the same label. The model has only a few thousand weights, and tagging requires no shuffle.
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, octet_length, when

from orderlens.functions.draws import DEFAULT_SEED, uniform
from orderlens.llm import skip_chain
from orderlens.llm.pii_examples import make_example
from orderlens.llm.pii_features import (
    KINDS,
    LABELS,
    N_FEATURES,
    Span,
    Tokens,
    span_labels,
)
from orderlens.llm.pii_patterns import find_patterns
from orderlens.llm.skip_chain import MIN_EDGE_WEIGHT, Potentials
from orderlens.llm.text import make_text_udf
from orderlens.session import repartition_if_needed

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)


@dataclass(frozen=True)
class PersonalDataTagger:
    """A fitted tagger for the PII kinds email, ip, card, phone, name and id."""

    potentials: Potentials

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[bytes, Sequence[Span]]]
    ) -> "PersonalDataTagger":
        """Train on UTF-8 texts annotated with ``(start, end, kind)`` spans, using end-exclusive byte offsets."""
        texts = [text for text, _ in examples]
        spans = [annotations for _, annotations in examples]
        tokens = Tokens.of(texts, [find_patterns(text) for text in texts])
        kind_mismatch = np.array(
            [[kind != other_kind for other_kind, _ in LABELS] for kind, _ in LABELS]
        )
        continuation_mask = np.array([is_continuation for _, is_continuation in LABELS])
        transition_weights = np.where(
            continuation_mask,
            MIN_EDGE_WEIGHT * kind_mismatch,
            -1.0 * (np.arange(len(LABELS)) > 0)[:, None],
        )
        initial_potentials = Potentials(
            np.zeros((len(LABELS), N_FEATURES)),
            transition_weights,
            MIN_EDGE_WEIGHT / 2 * kind_mismatch,
        )
        return cls(
            skip_chain.fit(
                initial_potentials,
                tokens.graph,
                span_labels(tokens.words, tokens.candidates, spans),
            )
        )

    @classmethod
    def bootstrap(
        cls,
        docs: DataFrame,
        n_examples: int = 500,
        max_example_bytes: int = 2000,
        seed: int = DEFAULT_SEED,
    ) -> "PersonalDataTagger":
        """Train without annotations by injecting synthetic PII into a sample of the corpus.

        Selects ``n_examples`` texts of at most ``max_example_bytes`` from a random sample about ten times that size.
        If too few texts qualify, they are reused; if none do, the examples contain only the synthetic mentions.
        """
        random_value = uniform(seed, "examples", "doc_id")
        candidates_df = docs.select("doc_id", "text").filter(
            random_value * docs.count() < 10 * n_examples
        )
        sample = (
            candidates_df.filter(octet_length("text") <= max_example_bytes)
            .orderBy(random_value, "text")
            .take(n_examples)
        )
        rng = random.Random(seed)
        texts = [row.text for row in sample] or [""]
        return cls.fit(
            [make_example(text, rng) for text in islice(cycle(texts), n_examples)]
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``spans`` (kind, start and exclusive end in code points, ``by_pattern``) for each row.

        Includes every pattern match and every CRF span not fully covered by pattern matches. Spans are ordered by
        start and then kind, and may overlap. Null text is treated as empty. Duplicate rows are preserved.
        """
        spans = make_text_udf(self._spans, _SPANS_SCHEMA)("text")
        return repartition_if_needed(docs.select("doc_id", "text")).select(
            "doc_id", spans.alias("spans")
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span from ``find`` with its kind, e.g. ``[email]``. Nulls and other columns are unchanged."""

        def redact_texts(texts: list[bytes]) -> list[str]:
            decoded = (text.decode(errors="replace") for text in texts)
            return list(map(_mask_spans, decoded, self._spans(texts)))

        return repartition_if_needed(docs).withColumn(
            "text",
            when(isnotnull("text"), make_text_udf(redact_texts, "string")("text")),
        )

    def _spans(self, texts: list[bytes]) -> list[list[tuple[str, int, int, bool]]]:
        pattern_matches = [find_patterns(text) for text in texts]
        tokens = Tokens.of(texts, pattern_matches)
        words, detections = tokens.words, []
        is_matched = np.zeros(len(words.data), bool)
        for text_offset, matches in zip(
            words.text_starts.tolist(), pattern_matches, strict=False
        ):
            for start, end, kind in matches:
                is_matched[text_offset + start : text_offset + end] = True
                detections.append(
                    (text_offset + start, KINDS.index(kind), text_offset + end, True)
                )
        for start, end, kind in self._tag(tokens):
            if not is_matched[start:end].all():
                detections.append((start, kind, end, False))

        starts, kinds, ends, by_pattern = (
            np.array(sorted(detections), int).reshape(-1, 4).T
        )
        text_indices = np.searchsorted(words.text_starts, starts, side="right") - 1
        spans = [[] for _ in texts]
        span_fields = np.array(
            [
                text_indices,
                kinds,
                words.code_points(text_indices, starts),
                words.code_points(text_indices, ends),
                by_pattern,
            ]
        )
        for text_idx, kind, start, end, is_pattern_match in span_fields.T.tolist():
            spans[text_idx].append((KINDS[kind], start, end, bool(is_pattern_match)))
        return spans

    def _tag(self, tokens: Tokens) -> list[list[int]]:
        """Return the start, end and kind of each token span that the CRF labels as PII."""
        labels = skip_chain.best_labels(self.potentials, tokens.graph)
        spans = []
        starts = tokens.words.starts[tokens.candidates]
        ends = tokens.words.ends[tokens.candidates]
        for token_idx in np.flatnonzero(labels):
            kind, is_continuation = LABELS[labels[token_idx]]
            if is_continuation and LABELS[labels[token_idx - 1]][0] == kind:
                spans[-1][1] = ends[token_idx]
            else:
                spans.append([starts[token_idx], ends[token_idx], KINDS.index(kind)])
        return spans


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
