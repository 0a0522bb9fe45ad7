"""Tests for MinHash signatures, connected components and near-duplicate clusters, checked against all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from nightloom.llm import near_copies
from nightloom.llm.components import connected_components
from nightloom.llm.darts import Cells
from nightloom.llm.near_copies import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_copy_classes,
)
from tests.llm.helpers import to_row_multiset, split_words, generate_words, text


def shingles(content):
    words = split_words(content)
    return Counter(
        tuple(words[start : start + 5]) or content or ""
        for start in range(max(len(words) - 4, 1))
    )


def jaccard_similarity(left, right):
    return (left & right).total() / (left | right).total()


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def apply_random_edits(words, seed, n_edits):
    words, rng = list(words), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return words


def test_signatures_estimate_weighted_jaccard_similarity():
    base = generate_words(1, 4000)
    phrase = generate_words(2, 12)
    texts = [
        base,
        apply_random_edits(base, 1, 60),
        base[:1500],
        phrase * 3,
        phrase * 9,
        phrase,
        ["alone"],
        generate_words(3, 300),
    ]
    cells = Cells.of_shingles(pa.array(map(text, texts)), 5)
    signatures = cells.signatures(2048)
    exact_similarities = cells.similarities()
    for a, b in combinations(range(len(texts)), 2):
        assert exact_similarities[a, b] == jaccard_similarity(
            shingles(text(texts[a])), shingles(text(texts[b]))
        )
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(
            exact_similarities[a, b], abs=0.04
        )
    assert (
        Cells.of_shingles(pa.array([text(phrase)]), 5).signatures(2048) == signatures[5]
    ).all()


def test_connected_components_of_chain_and_star_graphs(frame, tmp_path):
    chain_nodes = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *[(150, leaf) for leaf in range(100, 130)],
    ]
    roots_df = connected_components(
        frame("node LONG, root LONG", *[(max(edge), min(edge)) for edge in edges]),
        str(tmp_path),
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(roots_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize("block", [256, 3])
def test_clusters_match_all_pairs_comparison(documents, block):
    rng = random.Random(block)
    texts = [generate_words(seed, 150) for seed in range(6)]
    for seed in range(110):
        texts.append(
            apply_random_edits(
                rng.choice(texts[:2] + texts[6:]), seed, rng.randint(0, 5)
            )
        )
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), map(text, texts)))
    shingles_by_id = {doc_id: shingles(content) for doc_id, content in rows}
    roots = find_connected_components(
        shingles_by_id,
        [
            (a, b)
            for a, b in combinations(shingles_by_id, 2)
            if jaccard_similarity(shingles_by_id[a], shingles_by_id[b]) >= 0.8
        ],
    )
    assert 10 < len(set(roots.values())) < 80
    clusters_df = near_copy_classes(
        documents(*rows), NearDuplicateSettings(block=block)
    )
    assert to_row_multiset(clusters_df, "doc_id", "class_id", "kept") == Counter(
        (a, b, a == b) for a, b in roots.items()
    )


def test_documents_sharing_only_boilerplate_are_not_compared_across_blocks(
    documents, monkeypatch
):
    boilerplate = generate_words(0, 300)
    compared_nodes = []
    original_links = near_copies._links
    distinct_rows = [
        (doc_id, text(boilerplate, generate_words(doc_id, 90)))
        for doc_id in range(1, 201)
    ]
    near_duplicate = (
        201,
        text(boilerplate, apply_random_edits(generate_words(200, 90), 1, 1)),
    )

    def spy_on_links(tiles_df, *args):
        compared_nodes.append({node for (node,) in tiles_df.select("node").collect()})
        return original_links(tiles_df, *args)

    monkeypatch.setattr(near_copies, "_links", spy_on_links)
    clusters_df = near_copy_classes(
        documents(*distinct_rows, near_duplicate), NearDuplicateSettings(block=8)
    )
    assert to_row_multiset(clusters_df, "doc_id", "class_id") == Counter(
        (doc_id, min(doc_id, 200)) for doc_id in range(1, 202)
    )
    within_block_nodes, cross_block_nodes = compared_nodes
    assert len(within_block_nodes) > 150 and cross_block_nodes <= {200, 201}


def test_keeps_one_full_row_per_cluster_for_edge_cases(documents):
    long_doc = generate_words(1, 150_000)
    expected_rows = [
        (1, None),
        (3, "?!"),
        (4, "!?"),
        (6, "Two words"),
        (8, text(long_doc)),
        (10, text(long_doc[:75_000], generate_words(2, 75_000))),
    ]
    expected_rows += [
        (11, "a repeated row"),
        (None, "Two words"),
        (12, "one id"),
        (12, "another text"),
    ]
    duplicate_rows = [
        (2, ""),
        (5, "?!"),
        (7, "two, WORDS"),
        (9, text(apply_random_edits(long_doc, 1, 500))),
        (11, "a repeated row"),
        (13, "one id"),
    ]
    docs_df = documents(*expected_rows, *duplicate_rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and to_row_multiset(
        deduplicated_df, "doc_id", "text"
    ) == Counter(expected_rows)


def test_empty_input(documents):
    assert drop_near_duplicates(documents()).count() == 0
