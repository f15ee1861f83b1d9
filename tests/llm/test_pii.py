"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import itertools
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import skip_chain
from orderlens.llm.pii import PersonalDataTagger
from orderlens.llm.pii_patterns import find_patterns
from orderlens.llm.reports import read_corpus_table
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, with_conflicting_columns


def reference_matches(text):
    """Return PII matches using an unoptimized regex reference implementation."""

    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(match):
        doubled = (
            digit * (1 + position % 2)
            for position, digit in enumerate(extract_digits(match)[::-1])
        )
        return sum(sum(divmod(value, 10)) for value in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (*m.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, tiny_dir):
    return PersonalDataTagger.bootstrap(read_corpus_table(spark, tiny_dir))


def collect_tagged_spans(tagger, documents, texts):
    rows_by_id = collect_by_id(tagger.find(documents(texts)))
    return [
        [(span.kind, text[span.start : span.end]) for span in rows_by_id[doc_id].spans]
        for doc_id, text in enumerate(texts)
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.-+ (", "@x.y", "0", "1.2.", "256", "0255.", "4111", "1111 1111", "+1"]
        )
    )
)
def test_find_patterns_matches_reference(fragments):
    assert find_patterns("".join(fragments).encode()) == reference_matches(
        "".join(fragments)
    )


def test_find_patterns_scans_long_runs_in_linear_time():
    start_time = time.process_time()
    assert (
        find_patterns(b" x ".join(run * 200_000 for run in (b"a", b"7", b"@a", b"+1 ")))
        == []
    )
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    ("skips", "tolerance"),
    [([[0], [3]], 1e-5), ([[0, 2], [3, 4]], 1e-2)],
    ids=["tree", "loop"],
)
def test_message_passing_matches_brute_force_inference(skips, tolerance):
    rng = np.random.default_rng(0)
    potentials = skip_chain.Potentials(
        rng.normal(size=(3, 5)), -rng.random((3, 3)), -rng.random((3, 3))
    )
    edges = [
        skip_chain.Edges(*np.array(endpoints), rng.random(len(endpoints[0])))
        for endpoints in ([[0, 1, 3], [1, 2, 4]], skips)
    ]
    graph = skip_chain.TokenGraph(
        np.arange(5)[None], np.ones((1, 5)), np.zeros((3, 5), bool), *edges
    )
    labelings = np.array(list(itertools.product(range(3), repeat=5)))
    scores = potentials.tokens[labelings, range(5)].sum(axis=1)
    for weights, (src, dst, strengths) in zip(potentials[1:], edges, strict=True):
        scores += weights[labelings[:, src], labelings[:, dst]] @ strengths
    exact_marginals = (
        np.array([np.exp(scores) @ (labelings == label) for label in range(3)])
        / np.exp(scores).sum()
    )
    np.testing.assert_allclose(
        skip_chain.marginals(potentials, graph)[0], exact_marginals, atol=tolerance
    )
    assert (
        skip_chain.best_labels(potentials, graph) == labelings[scores.argmax()]
    ).all()


def test_name_label_propagates_to_distant_mentions(tagger, documents):
    suffix = (
        "It rained in Lisbon. " * 200
        + "Okafor left, and OKAFOR's dog too. "
        + "Ask Okafor now. " * 30
    )
    with_cue, without_cue = collect_tagged_spans(
        tagger,
        documents,
        [f"We met Dr. Ada Okafor there. {suffix}", f"We met there. {suffix}"],
    )
    assert with_cue == [
        ("name", name)
        for name in ["Ada Okafor", "Okafor", "OKAFOR's", *["Okafor"] * 30]
    ]
    assert without_cue == []


def test_crf_detects_pii_missed_by_patterns(tagger, documents):
    cases = {
        "my phone: 555-010-9999 and again 5550109999 today": [
            ("phone", "555-010-9999"),
            ("phone", "5550109999"),
        ],
        "the passport number is X12345678 but not Y87654321": [("id", "X12345678")],
        "codes 1234567812345678 4111111111111111 follow": [
            ("card", "4111111111111111")
        ],
        "write to josé@mail.example.org soon": [("email", "josé@mail.example.org")],
        "order 1234567812345678 of 2024-01-31 under the MIT License, card 3": [],
    }
    assert (
        dict(
            zip(
                cases, collect_tagged_spans(tagger, documents, list(cases)), strict=True
            )
        )
        == cases
    )


def test_redaction_preserves_schema_and_non_pii_text(tagger, documents):
    texts = ["🙂 a.b@c.org, +1 (555) 010-9999 at 10.0.0.1", *EDGE_CASE_TEXTS]
    docs_df = with_conflicting_columns(documents(texts).union(documents(texts[:1])))
    redacted_df = tagger.redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert [row.text for row in sorted(redacted_df.collect())] == [
        "🙂 [email], [phone] at [ip]"
    ] * 2 + EDGE_CASE_TEXTS


def test_tagger_bootstraps_from_corpus_without_text(documents):
    spans = collect_tagged_spans(
        PersonalDataTagger.bootstrap(documents([None])),
        documents,
        ["Dear Ada, it is a@b.org"],
    )
    assert spans == [[("name", "Ada"), ("email", "a@b.org")]]
