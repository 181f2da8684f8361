from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_by_doc_id,
    random_text,
)
from tests.support.compare import assert_results_equal, run_sql
from tunelake.expected import load_expected_sql
from tunelake.llm import signature_trees
from tunelake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tunelake.llm.queries import similar_documents
from tunelake.llm.signature_trees import SignatureTree


def connected_components(n_nodes, edges):
    roots = list(range(n_nodes))
    for a, b in edges:
        edge_roots = {roots[a], roots[b]}
        roots = (
            [min(edge_roots) if root in edge_roots else root for root in roots]
            if len(edge_roots) > 1
            else roots
        )
    return roots


def similar_pairs(sets, percent):
    indexed_pairs = combinations(enumerate(sets), 2)
    return [
        (a, b)
        for (a, left), (b, right) in indexed_pairs
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]


def brute_force(texts, size, percent):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        for words in tokenized
    ]
    return list(
        zip(
            map(len, shingle_sets),
            connected_components(
                len(shingle_sets), similar_pairs(shingle_sets, percent)
            ),
        )
    )


def make_near_duplicate_texts(seed):
    """Generate a shuffled test corpus for near-duplicate detection.

    It includes copies near the similarity threshold, a chain of successively edited copies, texts that share a
    passage, and texts with very few distinct words.
    """
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    passage = random_text(rng, 80)
    for length in (6, 12, 25, 40, 60, 100, 200, 400):
        original = random_text(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(length // 25 + 2))
            for _ in range(15)
        ]
        texts += [
            f"{original} {random_text(rng, suffix_len)}"
            for suffix_len in range(0, length // 3, length // 20 + 1)
        ]
    for _ in range(30):
        texts += [
            f"{passage} {random_text(rng, rng.randrange(40))}",
            random_text(rng, rng.randrange(4, 60), vocabulary=2),
        ]
    texts.append(random_text(rng, 150))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("words", "percent"), [(5, 80), (4, 85), (1, 50), (3, 100)])
def test_groups_match_brute_force(spark, words, percent):
    texts = make_near_duplicate_texts(percent)
    groups = near_duplicate_groups(documents(spark, texts), words, percent)
    assert collect_by_doc_id(groups, "n_shingles", "component_id") == brute_force(
        texts, words, percent
    )


def test_groups_match_brute_force_when_blocks_span_many_tiles(
    slicing_spark, monkeypatch
):
    monkeypatch.setattr(signature_trees, "TILE_WEIGHT", 2500)
    monkeypatch.setattr(signature_trees, "CHILDREN_ABOVE_TILES", 2)
    texts = make_near_duplicate_texts(1)
    groups = near_duplicate_groups(documents(slicing_spark, texts))
    assert collect_by_doc_id(groups, "n_shingles", "component_id") == brute_force(
        texts, 5, 80
    )


@pytest.mark.parametrize("bits", [64, 1 << 16])
def test_tree_components_match_brute_force_regardless_of_bitmap_saturation(
    monkeypatch, bits
):
    monkeypatch.setattr(signature_trees, "MAX_BITMAP_BITS", bits)
    rng = random.Random(bits)
    base_tokens = [rng.sample(range(2000), rng.randrange(5, 300)) for _ in range(12)]
    sets = [
        {token for token in rng.choice(base_tokens) if rng.random() < 0.88} | {-1}
        for _ in range(200)
    ]
    rows = [
        {"root": root, "size": len(tokens), "tokens": list(tokens)}
        for root, tokens in enumerate(sets)
    ]
    assert connected_components(
        200, SignatureTree(pa.array(rows), 85).links()
    ) == connected_components(200, similar_pairs(sets, 85))


def test_large_cluster_needs_one_verification_per_near_duplicate():
    rows = [
        {"root": root, "size": 101, "tokens": [*range(100), 100 + root]}
        for root in range(500)
    ]
    tree = SignatureTree(pa.array(rows), 85)
    assert len(list(tree.links())) == tree.verified == 499


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(2)
    words = random_text(rng, 24, 10**9).split()
    prefix = random_text(rng, 60_000)
    texts = [" ".join(words), " ".join(words[:20]), " ".join(words[5:])]
    texts += [
        prefix,
        f"{prefix} {random_text(rng, 10_000)}",
        f"{prefix} {random_text(rng, 40_000)}",
    ]
    assert collect_by_doc_id(
        drop_near_duplicates(documents(spark, texts)), "doc_id"
    ) == [0, 2, 3, 5]


def test_report_matches_reference_sql(spark, data_root):
    folder = str(data_root / "sf0.01")
    assert_results_equal(
        similar_documents(spark, folder),
        run_sql(folder, load_expected_sql("similar_documents")),
    )
