"""Tests for the array kernels shared by the corpus operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm.arrays import (
    iter_pairs_within_runs,
    connected_component_labels,
    rebatch_by_key,
)
from orderlens.llm.text import NON_SPACE, Words
from tests.llm.support import reference_connected_components, tokenize_words


@settings(deadline=None)
@given(st.lists(st.text("aAb\0é漢🙂 \n\x0b", max_size=40), max_size=6))
def test_words_have_correct_offsets_and_collision_free_hashes(texts):
    words = Words.split([text.encode() for text in texts], NON_SPACE)
    expected = [word for text in texts for word in tokenize_words(text)]
    word_indices = np.arange(len(expected))
    assert [
        word.decode() for word in words.spellings(word_indices).to_pylist()
    ] == expected
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )

    doc_indices = words.owners(word_indices)
    spans = zip(
        doc_indices,
        words.code_points(doc_indices, words.starts),
        words.code_points(doc_indices, words.ends),
        strict=True,
    )
    assert [
        texts[doc_index][start:end].lower() for doc_index, start, end in spans
    ] == expected


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_connected_component_labels_match_reference(edges):
    labels = connected_component_labels(20, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(labels)) == reference_connected_components(range(20), edges)


def test_pairs_do_not_cross_run_boundaries():
    pairs = [
        pair
        for pair_batch in iter_pairs_within_runs(np.array([0, 3, 4, 6]))
        for pair in zip(*pair_batch, strict=True)
    ]
    assert sorted(pairs) == [(0, 1), (0, 2), (1, 2), (4, 5)]


def test_rebatch_by_key_merges_groups_split_across_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3, 4], [4])
    ]
    groups = [
        np.split(batch["key"].to_numpy(), bounds[1:-1])
        for batch, bounds in rebatch_by_key(batches, "key")
    ]
    assert [group.tolist() for batch_groups in groups for group in batch_groups] == [
        [1],
        [2, 2, 2, 2],
        [3],
        [4, 4],
    ]
