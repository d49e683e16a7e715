"""Tests that the prefix-tree Jaccard join matches a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import jaccard_join
from ordermill.llm.cliques import find_cliques
from ordermill.llm.components import connected_components
from ordermill.llm.jaccard_join import drop_near_duplicates, link_near_duplicates
from ordermill.llm.prefix_tree import SetBlock, find_similar_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    tokenize_on_whitespace,
    generate_text,
    table,
    words,
)
from tests.support import to_multiset

SETS = st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=12)


def is_similar(a, b, threshold) -> bool:
    return bool(a) and len(a & b) >= Fraction(str(threshold)) * len(a | b)


def brute_force_jaccard_join(texts, shingle_size, threshold):
    sets = []
    for text in texts:
        tokens = [match[0] for match in tokenize_on_whitespace(ascii_lower(text))]
        sets.append(
            {
                tuple(tokens[n : n + shingle_size])
                for n in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
            }
        )
    adjacency = [
        [n for n, b in enumerate(sets) if n != m and is_similar(a, b, threshold)]
        for m, a in enumerate(sets)
    ]
    component_ids = list(range(len(sets)))
    for _ in sets:
        component_ids = [
            min(component_ids[n] for n in [m, *neighbors])
            for m, neighbors in enumerate(adjacency)
        ]
    return [
        (n, len(sets[n]), component_ids[n], len(adjacency[n]), component_ids[n] == n)
        for n in range(len(sets))
    ]


@settings(max_examples=300)
@given(SETS, SETS, st.sampled_from([0.3, 0.5, 0.8, 1]))
def test_prefix_tree_finds_all_similar_pairs(indexed_sets, probe_sets, threshold):
    blocks = [
        SetBlock(
            [np.array(sorted(items)) for items in side],
            np.array([len(items) for items in side]),
        )
        for side in (indexed_sets, probe_sets)
    ]
    matches = find_similar_sets(*blocks, Fraction(str(threshold)))
    assert {(m, n) for m, neighbors in matches for n in neighbors} == {
        (m, n)
        for m, a in enumerate(indexed_sets)
        for n, b in enumerate(probe_sets)
        if is_similar(a, b, threshold)
    }


@pytest.mark.parametrize(
    ("size", "threshold", "block_sets"), [(3, 0.9, 1024), (5, 0.8, 8)]
)
def test_links_and_components_match_brute_force(cluster, size, threshold, block_sets):
    rng = Random(size)
    boilerplate = generate_text(rng, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "one\ttwo",
        "One two\n",
        "two one",
        "É",
        "é",
        "again " * 9,
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(12))}" for _ in range(30)
    ]
    for length, num_variants in [(12, 6), (30, 10), (100, 50), (300, 12)]:
        variants = [words(rng, length, 40)]
        for _ in range(num_variants):
            edited = list(rng.choice(variants))
            position = rng.randrange(length)
            edited[position : position + rng.randrange(2)] = words(
                rng, rng.randrange(2)
            )
            variants.append(edited)
        texts += map(" ".join, variants)
    chain_words = words(rng, 140)
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 80, 3)]
    rng.shuffle(texts)

    linked_df = link_near_duplicates(table(cluster, texts), size, threshold, block_sets)
    assert to_multiset(linked_df.drop("text")) == to_multiset(
        brute_force_jaccard_join(texts, size, threshold)
    )


def test_links_at_exact_threshold_with_null_and_duplicate_ids(spark):
    ten_words, nine_words, eight_words = (
        " ".join("abcdefghij"[:count]) for count in (10, 9, 8)
    )
    docs = [
        (4, ten_words),
        (4, ten_words),
        (None, nine_words),
        (2, eight_words),
        (4, "unrelated"),
        (None, "alone"),
    ]
    linked_df = link_near_duplicates(table(spark, docs), 1, 0.9)
    assert to_multiset(
        linked_df.select("doc_id", "component_id", "n_links")
    ) == to_multiset(
        [(4, 4, 2), (4, 4, 2), (None, 4, 2), (2, 2, 0), (4, 4, 0), (None, None, 0)]
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    long_text = generate_text(Random(1), 60_000)
    docs = [
        (3, long_text),
        (2, f"{long_text} more"),
        (2, f"{long_text} more"),
        (7, "other"),
        (8, None),
        (9, ""),
    ]
    deduped_df = drop_near_duplicates(table(spark, docs))
    assert to_multiset(deduped_df) == to_multiset(docs[2:])


def test_clique_radius_is_half_the_max_jaccard_distance(spark):
    shingles = list(range(20))
    sets = [(n, 7, 20, n, shingles) for n in (1, 2, 3)]
    sets += [
        (4, 7, 18, 1, shingles[2:]),
        (5, 7, 17, 1, shingles[:17]),
        (0, 7, 23, 1, shingles),
    ]
    sets += [(8, 9, 1, 1, [30]), (9, 9, 1, 1, [31])]
    schema = "node long, crowd long, size long, copies long, shingles array<long>"
    cliques_df = find_cliques(
        spark.createDataFrame(sets, schema).coalesce(1), Fraction(4, 5)
    )
    assert to_multiset(cliques_df) == to_multiset(
        [(1, 1, 6), (2, 1, 5), (3, 1, 4), (4, 1, 6)]
    )


def test_dense_near_duplicate_cluster_is_compared_only_with_outliers(
    spark, monkeypatch
):
    rng = Random(2)
    base_words = words(rng, 200)
    texts = [" ".join([*base_words, f"copy{n}"]) for n in range(160)]
    texts += [
        *texts[:3],
        *(" ".join(base_words + words(rng, extra)) for extra in (30, 47, 49)),
    ]
    original_tiles = jaccard_join._tiles
    tile_row_counts = []

    def spy_tiles(sets, block_sets):
        tiles_df = original_tiles(sets, block_sets)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    linked_df = link_near_duplicates(table(spark, texts), 5, 0.8, block_sets=8)
    assert to_multiset(linked_df.drop("text")) == to_multiset(
        brute_force_jaccard_join(texts, 5, 0.8)
    )
    assert sum(tile_row_counts) < 2 * len(texts)


def test_long_path_forms_one_connected_component(spark):
    path = Random(1).sample(range(200), 200)
    edges_df = spark.createDataFrame(
        [*pairwise(path), (500, 501), (600, 600)], "a long, b long"
    )
    expected = [(node, 0) for node in range(1, 200)] + [(501, 500)]
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected)
