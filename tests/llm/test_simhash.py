"""Test SimHash, BK-trees, connected components and near-duplicate groups against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from coverlake.llm import queries
from coverlake.llm.bk_tree import build_tree, hamming_distance, search_tree
from coverlake.llm.components import connected_components
from coverlake.llm.corpus import read_table
from coverlake.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from tests.llm.corpora import (
    CLASHING_NAMES,
    make_documents_df,
    generate_text,
    generate_corpus_with_duplicates,
)
from tests.support import assert_same_rows, create_df, physical_plan


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(set(fingerprints), 2)
        if hamming_distance(*pair) <= max_distance
    ]


def brute_force_simhash_groups(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            i
            for i, other in doc_fingerprints
            if other in components[fingerprint] and i is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


@settings(deadline=None)
@given(st.text("aAbÉé \x1c \t\n\x0b", max_size=40))
def test_simhash_matches_reference_implementation(text):
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


@settings(deadline=None)
@given(st.lists(st.integers(-300, 300), min_size=1, unique=True), st.integers(0, 3))
def test_bk_tree_returns_exactly_the_nodes_within_radius(nodes, radius):
    probes = range(-40, 40)
    for probe, matches in zip(
        probes, search_tree(nodes, build_tree(nodes), probes, radius)
    ):
        assert sorted(matches) == [
            i for i, node in enumerate(nodes) if hamming_distance(node, probe) <= radius
        ]


@pytest.mark.parametrize(("distance", "tree_size"), [(2, 8), (3, 1024)])
def test_skewed_shards_preserve_connected_components(spread_spark, distance, tree_size):
    rng = random.Random(distance)
    bit_masks = [-(1 << 63), *(1 << bit for bit in rng.sample(range(63), 23))]
    fingerprints = {
        12345 ^ sum(rng.sample(bit_masks, rng.randrange(7))) for _ in range(600)
    }
    fingerprints_df = create_df(
        spread_spark,
        [(fingerprint,) for fingerprint in fingerprints],
        "fingerprint long",
    )
    edges = link_similar_fingerprints(fingerprints_df, distance, tree_size).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_long_chain_and_star_graphs_map_to_minimum_node_id(spark):
    chain = random.Random(3).sample(range(100, 160), 60)
    edges = [*pairwise(chain), *((99, leaf) for leaf in range(50)), (7, 7), (500, 500)]
    expected = [(n, 100) for n in range(101, 160)] + [
        (n, 0) for n in (*range(1, 50), 99)
    ]
    assert_same_rows(
        connected_components(create_df(spark, edges, "a long, b long")), expected
    )


@pytest.mark.parametrize("session", ["spark", "spread_spark"])
def test_distinct_rows_are_shuffled_only_above_broadcast_threshold(request, session):
    rows = [
        (2, "a b c"),
        (None, "a b c"),
        (1, "A B  C"),
        (None, "other"),
        (4, None),
        (3, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(request.getfixturevalue(session), rows)
    )
    assert ("hashpartitioning" in physical_plan(deduplicated_df, "simple")) == (
        session == "spread_spark"
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "A B  C"), (None, "other"), (3, "")],
    )


def test_groups_edge_case_rows_and_keeps_one_row_per_group(spread_spark):
    long_text = generate_text(random.Random(4), 30_000)
    rows = [
        *generate_corpus_with_duplicates(seed=5),
        (3001, long_text),
        (3000, f"Another {long_text}"),
        (None, "no id"),
    ]
    docs_df = make_documents_df(spread_spark, rows)
    expected = list(brute_force_simhash_groups(rows))
    actual = near_duplicate_groups(docs_df).collect()
    assert_same_rows(
        [
            (i, fingerprint % 2**64, component_id)
            for i, fingerprint, component_id in actual
        ],
        expected,
    )
    assert {row.component_id for row in actual if row.doc_id == 3001} == {3000}

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert (
        physical_plan(deduplicated_df, "simple").count("Exchange") == 2
    ), "one for texts, one for ids"
    representatives = {
        (i, fingerprint, *CLASHING_NAMES)
        for i, fingerprint, component_id in expected
        if i == component_id
    }
    assert_same_rows(
        [
            (r.doc_id, reference_simhash(r.text), *r[2:])
            for r in deduplicated_df.collect()
        ],
        representatives,
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_simhash_groups_query_matches_brute_force(spark, small_folder):
    rows = (
        read_table(spark, small_folder, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (i, f"{fingerprint:016x}", component_id)
        for i, fingerprint, component_id in brute_force_simhash_groups(rows)
    ]
    assert_same_rows(queries.simhash_groups(spark, small_folder), expected)
