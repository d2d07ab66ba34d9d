"""Compare embedding deduplication with brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reachmark.llm.embedding_dedup import find_embedding_duplicates
from tests.llm.corpora import COLLIDING_COLUMNS, to_multiset, find_connected_components

COLUMNS = "vec_id", "n_links", "component_id", "kept"


def create_embeddings_df(spark, rows):
    embeddings_df = spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    )
    return embeddings_df.withColumns(
        {name: F.lit("clash") for name in [*COLLIDING_COLUMNS, "vector"]}
    )


def sample_vectors_at_cosine(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    """For each input vector, sample a unit vector with exactly the given cosine similarity."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors: np.ndarray) -> Counter:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = find_connected_components(len(vectors), zip(*np.nonzero(adjacency)))
    return Counter(
        (n, adjacency[n].sum() - 1, min(x), n == min(x))
        for n, x in enumerate(components)
    )


@pytest.mark.parametrize("width, tile_side", [(64, 2048), (20, 40)])
def test_exhaustive_probing_matches_brute_force(spread_spark, width, tile_side):
    rng = np.random.default_rng(width)
    base = rng.normal(size=(400, width))
    near_duplicates = sample_vectors_at_cosine(rng, base[:200], 0.9001)
    dense_cluster = sample_vectors_at_cosine(
        rng, np.repeat(base[-1:], 300, axis=0), 0.95
    )
    transitive_duplicates = sample_vectors_at_cosine(rng, near_duplicates[:80], 0.93)
    below_threshold = sample_vectors_at_cosine(rng, base[200:], 0.8999)
    vectors = rng.permutation(
        np.vstack(
            [
                base,
                near_duplicates,
                transitive_duplicates,
                below_threshold,
                dense_cluster,
                near_duplicates[:30],
                3 * base[:9],
            ]
        )
    )
    embeddings_df = create_embeddings_df(spread_spark, enumerate(vectors.tolist()))
    result_df = find_embedding_duplicates(
        embeddings_df, probe_deviations=math.inf, max_sample=500, tile_side=tile_side
    )
    assert to_multiset(result_df, *COLUMNS) == brute_force_dedup(vectors)


def test_default_probing_finds_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(4000, 64))
    vectors = np.vstack([base, sample_vectors_at_cosine(rng, base, 0.9001)])
    rows = find_embedding_duplicates(
        create_embeddings_df(spark, enumerate(vectors.tolist())), max_sample=2000
    ).collect()
    assert all(
        row.n_links <= 1 and row.component_id % 4000 == row.vec_id % 4000
        for row in rows
    )
    assert sum(row.n_links for row in rows) / len(vectors) >= 0.999


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [0.0, -0.0]),
        (4, [0.0, 0.0]),
        (5, [1.0, None]),
        (6, [1.0, math.nan]),
        (7, [1.0, math.inf]),
        (8, [1.0, math.inf]),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (9, [1e300]),
        (None, [1e-300, 0.0, 0.0]),
        (11, [-1.0, 0.0]),
        (None, None),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(1, 9), 11, None]]
    duplicates = [
        (10, 3, 9, False),
        (10, 3, 9, False),
        (9, 3, 9, True),
        (None, 3, 9, False),
    ]
    assert to_multiset(
        find_embedding_duplicates(create_embeddings_df(spark, rows)), *COLUMNS
    ) == Counter(singletons + duplicates)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_handles_empty_and_single_row_inputs(spark, rows):
    expected = Counter((vec_id, 0, vec_id, True) for vec_id, _ in rows)
    assert (
        to_multiset(
            find_embedding_duplicates(create_embeddings_df(spark, rows)), *COLUMNS
        )
        == expected
    )
