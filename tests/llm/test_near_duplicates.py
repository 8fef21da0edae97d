"""Test the Jaccard join, near-duplicate vector detection and connected components against brute-force references."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from hashmark.llm import links
from hashmark.llm.components import connected_components
from hashmark.llm.embeddings import SignTables, cosine_measure, near_duplicate_vectors
from hashmark.llm.jaccard import LSHForest, JaccardJoin
from hashmark.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    perturb_text,
    collect_by_id,
    find_connected_components,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(links, "MAX_BLOCK_ITEMS", 16)


def compute_jaccard_similarities(texts):
    features = {
        doc_id: words(text) for doc_id, text in sorted(texts.items()) if words(text)
    }
    features = {
        doc_id: {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}
        for doc_id, tokens in features.items()
    }
    overlaps = {
        (a, b): len(features[a] & features[b]) for a, b in combinations(features, 2)
    }
    return {
        (a, b): overlap / (len(features[a]) + len(features[b]) - overlap)
        for (a, b), overlap in overlaps.items()
    }


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    ).coalesce(2)


def test_connected_components_of_paths_stars_and_cycles(spark):
    path = random.Random(1).sample(range(1000), 40)
    edges = {
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1990, 2010)),
        (-1, -2),
        (-2, -1),
    }
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, component_id)
        for node, (_, component_id) in expected.items()
        if node != component_id
    )


def test_jaccard_links_match_brute_force(spark, small_blocks):
    rng = random.Random(2)
    hot_text = generate_text(rng, 120)
    long_text = generate_text(rng, 30_000)
    chain = [generate_text(rng, 100)]
    boundary_text = generate_text(rng, 12)
    for _ in range(8):
        chain.append(perturb_text(rng, chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        long_text,
        perturb_text(rng, long_text, 50),
        boundary_text,
        f"{boundary_text} two more",
        *[hot_text] * 40,
    ]
    texts += [
        hot_text.replace(" ", "\n"),
        *(perturb_text(rng, hot_text, rng.randrange(1, 4)) for _ in range(60)),
    ]
    for original in (generate_text(rng, 100) for _ in range(60)):
        texts += [original, perturb_text(rng, original, rng.randrange(2, 4))]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected = {
        pair: similarity
        for pair, similarity in compute_jaccard_similarities(texts).items()
        if similarity >= 0.8
    }

    join = JaccardJoin(
        create_documents_df(
            spark, [*texts.items(), *list(texts.items())[::9], (None, hot_text)]
        )
    )
    actual = collect_by_id(join.classes())
    assert {
        doc_id: (row.n_links, row.class_id) for doc_id, row in actual.items()
    } == find_connected_components(texts, expected)
    assert all(row.kept == (row.class_id == doc_id) for doc_id, row in actual.items())
    duplicate_ids = {
        right_id for (_, right_id), similarity in expected.items() if similarity == 1
    }
    pairs = {
        (left_id, right_id): similarity
        for left_id, right_id, similarity in join.pairs().collect()
    }
    assert pairs == {
        pair: similarity
        for pair, similarity in expected.items()
        if not duplicate_ids & set(pair)
    }
    assert 0.8 in pairs.values()
    assert join.prefixes == [LSHForest().depth, LSHForest().prefix_for(0.8)]


def test_highly_similar_documents_skip_short_prefixes(spark):
    text = generate_text(random.Random(3), 500)
    join = JaccardJoin(
        create_documents_df(
            spark, [(1, text), (2, f"{text} more"), (2, f"{text} else")]
        )
    )
    assert join.prefixes == [LSHForest().depth]
    assert sorted(join.classes().collect()) == [(1, 1, 1, True), (2, 1, 1, False)]


def test_rejects_unreachable_recall_target():
    with pytest.raises(ValueError, match="recall"):
        LSHForest(trees=2).prefix_for(0.5)


def test_cosine_links_match_brute_force(spark, small_blocks):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(150, 24))
    dense_cluster = centres[0] + rng.normal(size=(300, 24)) * rng.choice(
        [0.01, 0.3], size=(300, 1), p=[0.9, 0.1]
    )
    matrix = np.vstack(
        [
            centres,
            centres + 0.45 * rng.normal(size=centres.shape),
            dense_cluster,
            [centres[1]] * 30,
        ]
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = {
        *map(
            tuple,
            np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1)).tolist(),
        ),
        (-1, -2),
        (-1, -3),
        (-2, -3),
    }

    invalid_vectors = [
        None,
        [],
        [0.0] * 24,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    edge_case_vectors = [
        [1.0, 2.0],
        [1e300, 2e300],
        [1e-300, 2e-300],
        [1.0, 2.0, 0.0],
        *invalid_vectors,
        *invalid_vectors,
    ]
    vectors = dict(enumerate(matrix.tolist())) | {
        -i: vector for i, vector in enumerate(edge_case_vectors, 1)
    }
    actual = collect_by_id(
        near_duplicate_vectors(
            create_embeddings_df(
                spark, [*vectors.items(), (5, vectors[5]), (None, vectors[5])]
            )
        )
    )
    assert {
        vec_id: (row.n_links, row.component_id) for vec_id, row in actual.items()
    } == find_connected_components(vectors, expected)
    assert all(
        row.kept == (row.component_id == vec_id) for vec_id, row in actual.items()
    )


def test_links_dense_cluster_without_tiling(spark, small_blocks):
    dense_cluster = 1 + 0.05 * np.random.default_rng(5).normal(size=(200, 8))
    rows = [
        (item, 1 + item % 2, vector)
        for item, vector in enumerate(dense_cluster.tolist())
    ]
    payloads_df = create_small_dataframe(
        spark, rows, "item long, copies long, payload array<double>"
    )
    tiles = links.Tiles.of(
        payloads_df.selectExpr("item", "8 AS size", "0L AS bucket"),
        payloads_df,
        cosine_measure(0.9),
    )
    assert tiles.seated(tiles.cores()).count() == 0
    assert sorted(row[:3] for row in tiles.links().collect()) == [
        (item, 300 - copies, 0) for item, copies, _ in rows
    ]


def test_counts_links_between_two_cores_and_non_core_items_once(spark, small_blocks):
    angles = np.random.default_rng(6).normal(np.repeat([0.0, 0.5], 100), 0.15)
    rows = [
        (item, 1, [math.cos(angle), math.sin(angle)])
        for item, angle in enumerate(angles)
    ]
    # Two distant items with smaller IDs force the halves into separate groups, although all other items share bucket 0.
    rows += [(-1, 1, [-1.0, 0.0]), (-2, 1, [0.0, -1.0])]
    members = [
        (item, 2, bucket) for item in range(200) for bucket in (0, 1 + item // 100)
    ] + [(-1, 2, 1), (-2, 2, 2)]
    payloads_df = create_small_dataframe(
        spark, rows, "item long, copies long, payload array<double>"
    )
    members = create_small_dataframe(
        spark, members, "item long, size long, bucket long"
    )
    tiles = links.Tiles.of(members, payloads_df, cosine_measure(0.9))

    core_sizes = [size for _, size in tiles.cores().groupBy("core").count().collect()]
    assert len(core_sizes) == 2 and all(50 < size < 100 for size in core_sizes)
    expected = (np.cos(np.subtract.outer(angles, angles)) >= 0.9).sum(axis=1) - 1
    assert dict(tiles.links().groupBy("item").sum("n_links").collect()) == dict(
        enumerate(expected.tolist())
    )


def test_larger_datasets_use_more_hash_bits_at_same_recall():
    small_index, large_index = (
        SignTables.reaching(0.999, 0.9, count) for count in (10**4, 10**8)
    )
    assert small_index.signs < large_index.signs
    for index in (small_index, large_index):
        assert (
            1 - (1 - (1 - math.acos(0.9) / math.pi) ** index.signs) ** index.tables
            >= 0.999
        )


def test_empty_inputs(spark):
    assert JaccardJoin(create_documents_df(spark, {})).classes().collect() == []
    assert near_duplicate_vectors(create_embeddings_df(spark, [])).collect() == []
