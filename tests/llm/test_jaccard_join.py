"""Test Jaccard connected components and edges against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np

from paygrain.llm import adaptive_prefix, jaccard_join
from tests.llm.corpora import (
    Rows,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    table,
    collect_tuples,
)


def shingles(text: str | None, shingle_size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def similar_pairs(
    rows: Rows, shingle_size: int, threshold: float
) -> list[tuple[int, int]]:
    sets = [shingles(text, shingle_size) for _, text in rows]
    min_similarity = Fraction(str(threshold))
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(rows)), 2)
    )
    return [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and overlap >= min_similarity * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def brute_force_clusters(
    rows: Rows, shingle_size: int, threshold: float
) -> list[tuple]:
    labels = np.arange(len(rows))
    for a, b in similar_pairs(rows, shingle_size, threshold):
        labels[labels == labels[a]] = labels[b]
    doc_labels = sorted(
        (doc_id, label)
        for (doc_id, _), label in zip(rows, labels)
        if doc_id is not None
    )
    min_ids = {label: doc_id for doc_id, label in reversed(doc_labels)}
    return [
        (doc_id, len(shingles(text, shingle_size)), min_ids.get(label))
        for (doc_id, text), label in zip(rows, labels)
    ]


def make_near_duplicate_rows() -> Rows:
    """Return a large near-threshold cluster, a long chain, exact duplicates, pairs and texts sharing a passage."""
    texts = [
        mutate_text(generate_text(0, 100), seed, 1 + seed % 3) for seed in range(120)
    ]
    texts += [
        " ".join(generate_text(1, 400).split()[start : start + 80])
        for start in range(0, 200, 4)
    ]
    texts += [generate_text(2, 50)] * 30 + [
        mutate_text(generate_text(10 + seed // 2, 20 + seed // 2), seed, seed % 2)
        for seed in range(80)
    ]
    texts += [
        f"{generate_text(3, 90)} {generate_text(100 + seed, seed % 20)}"
        for seed in range(40)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_components_match_brute_force_on_edge_cases(spark):
    # Documents 20 and 21 share 17 of 20 shingles, so their similarity is exactly the threshold.
    rows = [
        *make_edge_case_rows(),
        (20, generate_text(9, 23)),
        (21, generate_text(9, 20)),
        (22, mutate_text(generate_text(4, 30_000), 0, 99)),
    ]
    components_df = jaccard_join.jaccard_components(
        table(spark, rows), words=4, threshold=0.85
    )
    assert Counter(collect_tuples(components_df)) == Counter(
        brute_force_clusters(rows, 4, 0.85)
    )
    assert (21, 17, 20) in collect_tuples(components_df)


def test_clusters_spanning_many_tiles_match_brute_force(
    spark, small_blocks, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TILE_TOKENS", 3000)
    rows = make_near_duplicate_rows()
    components_df = jaccard_join.jaccard_components(
        table(spark, rows), words=4, threshold=0.85
    )
    assert sorted(collect_tuples(components_df)) == brute_force_clusters(rows, 4, 0.85)


def test_finds_all_edges_between_distinct_shingle_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_TOKENS", 9000)
    rows = make_near_duplicate_rows()
    membership_df, edges_df = jaccard_join.jaccard_edges(table(spark, rows))
    node_by_doc_id = dict(collect_tuples(membership_df))
    expected = {
        tuple(sorted((node_by_doc_id[a], node_by_doc_id[b])))
        for a, b in similar_pairs(rows, 5, 0.8)
    }
    assert sorted(collect_tuples(edges_df)) == sorted(
        (a, b) for a, b in expected if a != b
    )


def test_prefix_level_increases_only_while_cost_is_low():
    rare, common = [2] * 10, [10**6] * 100
    assert (
        adaptive_prefix.choose_prefix_level(np.array(rare + common), basic_prefix=10)
        == 1
    )
    assert (
        adaptive_prefix.choose_prefix_level(np.array(rare + common), basic_prefix=8)
        == 3
    )
    assert (
        adaptive_prefix.choose_prefix_level(np.array(rare * 11), basic_prefix=10)
        == adaptive_prefix.MAX_LEVEL
    )
