"""Tests for shingle sets, the Chosen Path similarity join and connected components."""

import itertools
import random

import numpy as np
import pytest

from orderlens.llm import text_links
from orderlens.llm.chosen_path import required_tree_count
from orderlens.llm.components import connected_components
from orderlens.llm.near_duplicates import NearDuplicateDetector
from orderlens.llm.shingles import ShingleSets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    reference_connected_components,
    random_words,
    with_conflicting_columns,
    tokenize_words,
)


def shingles(text, n_words):
    words = tokenize_words(text)
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, len(words) > 0))
    }


def apply_random_edits(rng, words, n_edits):
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return " ".join(
        random_words(rng, 1, 3)[0] if pos in edit_positions else word
        for pos, word in enumerate(words)
    )


def brute_force_duplicate_groups(texts):
    shingle_sets = dict(enumerate(shingles(text, 3) for text in texts))
    pairs = itertools.combinations(shingle_sets.items(), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 100 * len(left & right) >= 85 * len(left | right)
    ]
    return {
        doc_id: (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in reference_connected_components(shingle_sets, edges).items()
    }


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of texts in each tile compared during the test."""
    sizes, original_link = [], text_links._link

    def link_spy(n_words, threshold, tiles):
        sizes.extend(size for _, size in tiles.groupBy("tile").count().collect())
        return original_link(n_words, threshold, tiles)

    monkeypatch.setattr(text_links, "_link", link_spy)
    return sizes


@pytest.fixture(scope="module")
def hard_texts():
    """A near-threshold cluster, a long similarity chain, texts sharing a passage, exact duplicates, and edge cases."""
    rng = random.Random(0)
    base_words = random_words(rng, 60)
    chain_words = random_words(rng, 400)
    shared_passage = random_words(rng, 40)
    texts = [apply_random_edits(rng, base_words, rng.randint(1, 3)) for _ in range(200)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        " ".join(shared_passage + random_words(rng, 30)) + suffix
        for _ in range(60)
        for suffix in [" A", " a"]
    ]
    texts += ["one and\tthe  same"] * 200 + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


def test_overlaps_are_exact_for_rare_and_common_shingles(hard_texts):
    texts = hard_texts[:200]
    shingle_sets = ShingleSets.of([(text or "").encode() for text in texts], 3)
    expected = [shingles(text, 3) for text in texts]
    assert shingle_sets.sizes.tolist() == list(map(len, expected))
    assert (
        shingle_sets.overlaps()
        == np.triu([[len(left & right) for right in expected] for left in expected], 1)
    ).all()


@pytest.mark.parametrize(
    "bounds", [{}, {"leaf_size": 8, "block_size": 32}], ids=["usual", "tiny"]
)
def test_duplicate_groups_match_brute_force(documents, hard_texts, bounds):
    assert collect_by_id(
        NearDuplicateDetector(3, 0.85, **bounds).group(documents(hard_texts))
    ) == brute_force_duplicate_groups(hard_texts)


def test_template_variants_need_few_comparisons_and_keep_bridge_edges(
    table, tile_sizes
):
    rng = random.Random(2)
    base_words = random_words(rng, 400, 10**9)
    texts = [
        apply_random_edits(rng, base_words[start : start + 187], 1)
        for start in (0, 45, 90)
        for _ in range(200)
    ]
    # Each edge on the path between the first two template variants is exactly at the threshold: 170 of 200 shingles.
    texts += [" ".join(base_words[start : start + 187]) for start in (0, 15, 30, 45)]
    rows = [(0, node, -node, 185, text) for node, text in enumerate(texts)]
    members = table(
        "group bigint, node bigint, votes bigint, n_shingles bigint, text string", rows
    )
    edges = text_links.verify_links(members, 3, 0.85, block_size=16).collect()
    roots = reference_connected_components(range(len(texts)), edges)
    assert roots == {
        doc_id: root
        for doc_id, _, root, _ in brute_force_duplicate_groups(texts).values()
    }
    assert set(roots.values()) == {0, 400}
    assert sum(tile_sizes) < 6 * len(texts)


def test_repeated_row_is_compared_once_with_its_near_duplicate(table, tile_sizes):
    words = random_words(random.Random(3), 60, 10**9)
    docs = table(
        "doc_id bigint, text string",
        [(1, " ".join(words[:-1]))] + [(2, " ".join(words))] * 3000,
    )
    assert NearDuplicateDetector().group(docs).groupBy(
        "component_id"
    ).count().collect() == [(1, 3001)]
    assert tile_sizes == [2]


def test_detects_pairs_at_threshold_but_not_below(documents):
    rng, texts = random.Random(1), []
    for n_words in [44, 45] * 400:
        words = random_words(rng, n_words, 10**9)
        texts += [" ".join(words), " ".join(words[:36])]
    retained_ids = {
        row.doc_id
        for row in NearDuplicateDetector().group(documents(texts)).collect()
        if row.kept
    }
    assert {doc_id for doc_id in range(1600) if doc_id % 4 != 1} <= retained_ids
    assert sum(doc_id % 4 == 1 for doc_id in retained_ids) <= 2


def test_higher_recall_and_lower_thresholds_require_more_trees():
    assert (
        1
        == required_tree_count(1, 0.99)
        < required_tree_count(0.9, 0.9)
        < required_tree_count(0.9, 0.999)
        < required_tree_count(0.8, 0.999)
    )


def test_deduplicate_keeps_one_row_per_group(table):
    rows = [
        (7, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (None, "a b"),
        (4, None),
        (5, None),
        (6, "c"),
        (7, "a b"),
    ]
    docs = with_conflicting_columns(table("doc_id int, text string", rows))
    deduplicated = NearDuplicateDetector().deduplicate(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sorted(row.doc_id or 0 for row in deduplicated.collect()) == [0, 3, 4, 5, 6]


def test_connected_components_handles_long_chain_star_and_self_loop(table):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *((999, node) for node in range(200, 400)),
        (500, 500),
    ]
    expected = reference_connected_components(itertools.chain(*edges), edges)
    actual = dict(
        connected_components(table("node bigint, other bigint", edges)).collect()
    )
    assert actual == {node: root for node, root in expected.items() if node != root}
