"""Tests that near-duplicate clusters match the connected components from all-pairs edit distance."""

import random
from itertools import combinations

import pytest

from pennant.llm.components import find_component_roots
from pennant.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from pennant.llm.order_minhash import NearDuplicateRule
from tests.llm.texts import (
    create_documents_df,
    edit_distance,
    edited,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
    generate_words,
)


def find_connected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def brute_force_cluster_duplicates(texts: dict[int, str]) -> dict[int, int]:
    tokens = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    shingles = {
        n: [tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))]
        for n, w in tokens.items()
    }

    def is_similar(first: list, second: list) -> bool:
        return bool({*first} & {*second}) and 5 * edit_distance(first, second) <= max(
            len(first), len(second)
        )

    pairs = combinations(texts, 2)
    return find_connected_components(
        texts, [(a, b) for a, b in pairs if is_similar(shingles[a], shingles[b])]
    )


def build_near_duplicate_corpus() -> dict[int, str]:
    """Build copies above and below the threshold, a chain of cumulative edits, shared passages and swapped halves."""
    rng = random.Random(5)
    vocabulary = generate_words("pool", 500)
    texts = [
        edited(rng, generate_words(seed, 60), rng.randrange(4), vocabulary)
        for seed in [0, 0, 0, 1, 2] * 16
    ]
    texts.append(generate_words("chain", 60))
    for _ in range(15):
        texts.append(edited(rng, texts[-1], 2, vocabulary))
    texts += [
        generate_words("shared", 40) + generate_words(-n, 5 + n) for n in range(1, 20)
    ]
    texts += [
        generate_words("a", 30) + generate_words("b", 30),
        generate_words("b", 30) + generate_words("a", 30),
    ]
    texts += [["la"] * 50, ["la"] * 55, ["la"] * 100, ["one"], ["ONE"], ["one", "two"]]
    rng.shuffle(texts)
    return {doc_id: " ".join(text) for doc_id, text in enumerate(texts, -3)}


@pytest.mark.parametrize("tile_shingles", [1 << 19, 2000])
def test_clusters_match_brute_force_for_any_tile_size(spark, tile_shingles):
    texts = build_near_duplicate_corpus()
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts.items()), tile_shingles=tile_shingles
    )
    assert dict(clusters_df.collect()) == brute_force_cluster_duplicates(texts)


def test_signatures_capture_order_and_repetition_unlike_plain_minhash(spark):
    first = generate_words("a", 200)
    second = generate_words("b", 200)
    texts = [
        " ".join(text)
        for text in (first + second, second + first, (first + second) * 3)
    ]
    sketches = (
        create_documents_df(spark, enumerate(texts))
        .select(NearDuplicateRule(shingle_words=1).sketch("text"))
        .collect()
    )
    original, swapped, repeated = (row[0] for row in sketches)
    assert original.minima == swapped.minima
    assert (
        len({*original.signatures} & {*swapped.signatures})
        < 16
        > len({*original.signatures} & {*repeated.signatures})
    )


def test_handles_edge_case_rows_and_clashing_columns(spark):
    long_text = generate_text("long", 150_000)
    text = generate_text("text", 50)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, text),
        (4, text),
        (5, text.upper().replace(" ", "\n")),
    ]
    rows += [
        (None, text),
        (None, text),
        (6, long_text),
        (7, f"new start {long_text[:400_000]} x {long_text[400_100:]}"),
    ]
    rows += [(8, long_text[:400_000])]
    deduped_rows = (
        drop_near_duplicates(with_clashing_columns(create_documents_df(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in deduped_rows] == [
        None,
        None,
        1,
        4,
        6,
        8,
    ] and preserves_clashing_columns(deduped_rows)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_finds_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (300, 300),
        (200, 100),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots_df = find_component_roots(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(roots_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
