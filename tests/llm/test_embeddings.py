"""Tests for near-duplicate embedding search and beam widening by recall audits."""

from collections import Counter
from pathlib import Path

import numpy as np

from earnscope.llm.embeddings import VectorSearchConfig, find_near_duplicate_vectors
from earnscope.llm.hnsw import HnswIndex
from earnscope.workspace import shared_dir
from tests.llm.corpora import reference_components, table

SCHEMA = "vec_id bigint, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_test_vectors():
    """Return noise, pairs on both sides of the threshold, a dense cluster and exact duplicates."""
    rng = np.random.default_rng(1)
    noise = rng.standard_normal((4_000, 64))
    pairs = noise[:600] + 0.3 * rng.standard_normal((600, 64))
    cluster = noise[700] + 0.08 * rng.standard_normal((400, 64))
    return np.concatenate([noise, pairs, cluster, noise[[5] * 300]])


def test_hnsw_search_is_exact_when_beam_width_equals_index_size():
    vectors = unit(np.random.default_rng(2).standard_normal((300, 8)))
    index = HnswIndex(vectors, degree=2, beam=4)
    actual = [pair for a, b in index.within(vectors, 0.7, 300) for pair in zip(a, b)]
    assert sorted(actual) == list(zip(*np.nonzero(vectors @ vectors.T >= 0.7)))


def test_edges_and_components_match_brute_force(spark):
    vectors = make_test_vectors()
    adjacency = unit(vectors) @ unit(vectors).T >= 0.95
    true_degrees = adjacency.sum(axis=1) - 1
    embeddings_df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    config = VectorSearchConfig(first_beam=1)
    result = find_near_duplicate_vectors(embeddings_df, search=config)
    ids, degrees, roots, keep_flags = np.array(sorted(result.groups.collect())).T
    expected = np.array(
        list(
            reference_components(
                ids, np.argwhere(np.triu(adjacency, 1)).tolist()
            ).values()
        )
    )

    assert (degrees <= true_degrees).all() and degrees.sum() % 2 == 0
    assert np.mean(degrees[true_degrees > 0] / true_degrees[true_degrees > 0]) >= 0.99
    assert (expected[roots] == expected).all() and np.mean(roots == expected) >= 0.998
    assert (keep_flags == (roots == ids)).all()
    audits = result.audits.collect()
    assert len(audits) == 16 and all(row.recall >= 0.95 for row in audits)
    assert max(row.beam for row in audits) > config.first_beam


def test_searches_all_shard_pairs_under_task_limit_and_deletes_index_files(
    spark, monkeypatch
):
    monkeypatch.setattr("earnscope.llm.embeddings.MAX_TASKS", 4)
    originals = np.random.default_rng(3).standard_normal((100, 32))
    rows = enumerate(np.concatenate([originals, 3 * originals]).tolist())
    config = VectorSearchConfig(first_beam=200, shard_rows=40)
    result = find_near_duplicate_vectors(table(spark, rows, SCHEMA), search=config)
    assert sorted(result.groups.collect()) == [
        (i, 1, i % 100, i < 100) for i in range(200)
    ]
    assert sorted(row[:2] for row in result.audits.collect()) == list(np.ndindex(5, 5))
    assert not list(Path(shared_dir(spark)).glob("graphs_*"))


def test_invalid_vectors_have_no_matches(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, -inf]] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 2.0, 0.0]),
        (21, [3.0]),
        (None, [1.0, 2.0]),
    ]
    rows += [
        (30, [1e300, 2e300]),
        (31, [1e-300, 2e-300]),
        (32, [1.0, 2.0]),
        (32, [1.0, 2.0]),
    ]
    assert Counter(
        find_near_duplicate_vectors(table(spark, rows, SCHEMA)).groups.collect()
    ) == {
        **{(i, 0, i, True): 1 for i in [*range(12), 20, 21, None]},
        (30, 3, 30, True): 1,
        (31, 3, 30, False): 1,
        (32, 3, 30, False): 2,
    }


def test_cosine_threshold_is_inclusive(spark):
    vectors = [
        [1.0, 0.0, 0.0, 0.0],
        [1.0, 1.0, 1.0, 1.0],
        [1 - 1e-12, -1.0, -1.0, -1.0],
    ]
    result = find_near_duplicate_vectors(
        table(spark, enumerate(vectors), SCHEMA), search=VectorSearchConfig(0.5)
    )
    assert [row.n_links for row in sorted(result.groups.collect())] == [1, 1, 0]
