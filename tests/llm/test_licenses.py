"""Tests for fuzzy matching of license notices. The misspelled notices are synthetic test data."""

import random

import pytest

from orderlens.llm.licenses import Notice, find_notices
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, with_conflicting_columns


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_min_edit_distance_matches_brute_force_over_word_spans(documents):
    rng = random.Random(1)
    notice = Notice("mpl", "mozilla public license", 3)
    texts = []
    for _ in range(400):
        chars = list(notice.phrase)
        for _ in range(rng.randint(0, 5)):
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", "l", "é", " "])
        texts.append(
            f"{rng.choice(['', 'a ', 'see the '])}{''.join(chars)}{rng.choice(['', ' e', ' for more'])}"
        )
    for doc_id, row in collect_by_id(find_notices(documents(texts), [notice])).items():
        words = texts[doc_id].split()
        spans = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_distance = min(edit_distance(span, notice.phrase) for span in spans)
        assert min((match.edits for match in row.matches), default=4) == min(
            min_distance, 4
        ), texts[doc_id]


def test_matches_have_spans_labels_and_a_score(documents):
    texts = [
        "Été 🙂 -- released UNDER the\nMIT licence.",
        "CC BY-NC cc_by_nc, but not CC BY-NX",
        "Apache License, Version 1.1 or the Apache Lisense, Version 2.0",
        "under the MPL license",
    ]
    docs = with_conflicting_columns(
        documents(texts + EDGE_CASE_TEXTS).union(documents(texts[:1]))
    )
    rows = find_notices(docs).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(rows_by_id) + 1
    assert rows_by_id[0].matches == [(3, 18, 39, "mit", "under the mit license", 1)]
    assert rows_by_id[0].score == pytest.approx(20 / 21)
    assert [(match.word, match.edits) for match in rows_by_id[1].matches] == [
        (0, 0),
        (3, 0),
    ]
    assert [texts[2][match.start : match.end] for match in rows_by_id[2].matches] == [
        "Apache Lisense, Version 2"
    ]
    assert (rows_by_id[3].labels, rows_by_id[3].score) == (["mpl"], 1.0)
    assert all(
        (row.matches, row.labels, row.score) == ([], [], 0.0)
        for row in rows
        if row.doc_id >= len(texts)
    )


@pytest.mark.parametrize(
    "notice",
    [Notice("x", "Upper case", 0), Notice("x", "a (b", 0), Notice("x", "tiny", 3)],
)
def test_rejects_invalid_notice_phrase(documents, notice):
    with pytest.raises(ValueError):
        find_notices(documents([]), [notice])
