"""Find near-duplicate embeddings using an inverted file index with product quantization (IVF-PQ).

Identical vectors are deduplicated first. Each distinct vector is stored as a compact code in its
assigned (home) list and probes every list likely to contain a neighbour. Each list estimates
distances from its codes by table lookup, and candidate pairs are verified by exact cosine
similarity. The estimation error is bounded by the stored vector's quantization error, so this
filtering step introduces no false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmark.llm.arrays import (
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from reachmark.llm.corpus import Batches, Columns, hash_sample, map_batches
from reachmark.llm.quantizer import ProductQuantizer
from reachmark.llm.texts import Texts
from reachmark.llm.tiles import (
    UnionFind,
    partition_into_tiles,
    iter_complete_tiles,
    with_component_min,
)
from reachmark.operators.graph import connected_components
from reachmark.operators.keyed import merge_counts, lookup
from reachmark.sources.scratch import materialize

_SUBSPACE_WIDTH = 8
_SAMPLES_PER_LIST = 8
_SCORE_BATCH_SIZE = 2**21
# Tolerance for rounding error in single-precision estimates.
_TOLERANCE = 1e-3

_INDEX_SCHEMA = (
    "node binary, copies long, vector {vector}, "
    "list int, probes array<int>, code binary, error float"
)
# Each row holds either a node's link count within a tile or an edge to a connected node.
_LINKS_SCHEMA = "node binary, n_links long, target binary"


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    probe_deviations: float = 5.0,
    max_sample: int = 32_768,
    tile_side: int = 2048,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` values is
    at least ``min_cosine``. ``component_id`` is the smallest id in the connected component, and
    rows with that id are kept. Vectors that are null, empty or zero, or that contain a null or
    non-finite value, are never linked. Shorter vectors are zero-padded, and duplicate rows are
    linked to each other.

    The quantizer is fitted on at most ``max_sample`` vectors, but all vectors are indexed. A link
    is missed only if the pair's difference, projected across the boundary between their lists,
    exceeds ``probe_deviations`` standard deviations for a random direction. The search is exact
    when ``probe_deviations`` is at least the square root of the dimension.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    dedup_key = F.when(is_valid, vector.cast("string")).otherwise(
        F.concat_ws("", "vec_id")
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long"),
        F.unhex(F.md5(dedup_key)).alias("node"),
        F.when(is_valid, vector).alias("vector"),
    )
    nodes = materialize(rows.select("vec_id", "node"))
    vectors = materialize(
        rows.where(F.col("vector").isNotNull())
        .groupBy("node")
        .agg(F.count("*").alias("copies"), F.first("vector").alias("vector"))
    )

    matches = materialize(
        _search_neighbors(vectors, min_cosine, probe_deviations, max_sample, tile_side)
    )
    links = (
        matches.where("target IS NOT NULL")
        .selectExpr("node AS source", "target")
        .distinct()
    )
    components = materialize(connected_components(links))
    exact_duplicate_counts = vectors.selectExpr("node", "copies - 1 AS n_links")
    link_counts = merge_counts(
        ["node"], matches.select("node", "n_links"), exact_duplicate_counts
    )
    clustered = with_component_min(nodes, components, F.col("vec_id"), "component_id")
    return lookup(clustered, link_counts.where("n_links > 0"), ["node"]).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _search_neighbors(
    vectors: DataFrame,
    min_cosine: float,
    probe_deviations: float,
    max_sample: int,
    tile_side: int,
) -> DataFrame:
    n_vectors, max_dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_vectors:
        return map_batches(vectors, lambda batches: (), _LINKS_SCHEMA)
    n_subspaces = math.ceil(max_dim / _SUBSPACE_WIDTH)
    sampled_rows = hash_sample(vectors, max_sample, F.xxhash64("node"))
    sample = sampled_rows.toArrow().sort_by("node")["vector"]
    n_lists = max(1, min(round(math.sqrt(n_vectors)), len(sample) // _SAMPLES_PER_LIST))
    sample = _l2_normalize(_as_matrix(sample, n_subspaces * _SUBSPACE_WIDTH))
    quantizer = ProductQuantizer.fitted(sample, n_lists, n_subspaces)

    # If a list boundary separates two vectors, one of them is within half their distance of it.
    radius = math.sqrt(2 - 2 * min_cosine)
    margin = min(1.0, probe_deviations / math.sqrt(max_dim)) * radius / 2 + _TOLERANCE
    schema = _INDEX_SCHEMA.format(
        vector=vectors.schema["vector"].dataType.simpleString()
    )
    index = materialize(
        map_batches(vectors, partial(_index_vectors, quantizer, margin), schema)
    )
    is_home = F.col("bucket") == F.col("list")
    home_only_cols = {
        name: F.when(is_home, F.col(name)) for name in ("probes", "code", "error")
    }
    probe_rows = index.withColumn("bucket", F.explode("probes"))
    members = probe_rows.withColumns({"home": is_home, **home_only_cols})
    scan = partial(_scan_lists, quantizer, min_cosine)
    return map_batches(partition_into_tiles(members, tile_side), scan, _LINKS_SCHEMA)


def _as_matrix(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to float64 rows, scaling each by a power of two so squares can't overflow."""
    values, offsets = flatten_list_array(column)
    matrix = np.zeros((len(column), dim))
    matrix.ravel()[
        concat_ranges(np.arange(len(column)) * dim, np.diff(offsets))
    ] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _index_vectors(
    quantizer: ProductQuantizer, margin: float, batches: Batches
) -> Iterator[Columns]:
    n_lists, dim = quantizer.centroids.shape
    step = max(1, _SCORE_BATCH_SIZE // n_lists)
    for rows in (
        batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
    ):
        vectors = _l2_normalize(_as_matrix(rows["vector"], dim))
        home_lists, probe_mask = quantizer.probes(vectors, margin)
        codes, errors = quantizer.encode(vectors, home_lists)
        probes = to_list_array(
            np.nonzero(probe_mask)[1], lengths_to_offsets(probe_mask.sum(axis=1))
        )
        packed_codes = Texts(
            codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
        ).to_arrow()
        yield *rows.columns, home_lists, probes, packed_codes, errors.astype(np.float32)


def _scan_lists(
    quantizer: ProductQuantizer, min_cosine: float, batches: Batches
) -> Iterator[Columns]:
    for rows, offsets, stored_counts in iter_complete_tiles(batches):
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        union_find = UnionFind(nodes)
        n_links = np.zeros(len(rows), np.int64)
        for start, end, n_stored in zip(offsets, offsets[1:], stored_counts):
            if n_stored:
                left_idx, right_idx = start + _find_similar_pairs(
                    quantizer, min_cosine, rows[start:end], n_stored
                )
                np.add.at(n_links, left_idx, copies[right_idx])
                np.add.at(n_links, right_idx, copies[left_idx])
                union_find.connect(left_idx, right_idx)
        sources, targets = union_find.links()
        linked_idx = np.flatnonzero(n_links)
        yield nodes[linked_idx], n_links[linked_idx], [None] * len(linked_idx)
        yield sources, np.zeros(len(sources), np.int64), targets


def _find_similar_pairs(
    quantizer: ProductQuantizer, min_cosine: float, tile: pa.Table, n_stored: int
) -> np.ndarray:
    """Return the similar pairs this tile is responsible for, as two rows of indices into it.

    Two vectors that probe each other's lists are compared twice. The pair is emitted only by the
    tile that stores the vector whose node key sorts first.
    """
    vectors = _as_matrix(tile["vector"], quantizer.centroids.shape[1])
    query_idx = np.flatnonzero(tile["asks"].to_numpy())
    codes = Texts.of(tile["code"][:n_stored]).data.reshape(n_stored, -1)
    queries = _l2_normalize(vectors[query_idx])
    inverted_list = tile["bucket"][0].as_py()
    estimates = quantizer.squared_distances(queries, inverted_list, codes)
    max_distances = (
        math.sqrt(2 - 2 * min_cosine) + tile["error"][:n_stored].to_numpy() + _TOLERANCE
    )
    candidates = estimates <= max_distances[:, None] ** 2

    candidate_idx = np.flatnonzero(candidates.any(axis=1))
    query_mask = candidates.any(axis=0)
    left = vectors[candidate_idx]
    right = vectors[query_idx[query_mask]]
    cosines = (
        left @ right.T / np.outer(*(np.linalg.norm(x, axis=1) for x in (left, right)))
    )
    left_idx, right_idx = np.nonzero(
        candidates[candidate_idx][:, query_mask] & (cosines >= min_cosine)
    )
    left_idx = candidate_idx[left_idx]
    right_idx = query_idx[query_mask][right_idx]

    probes, offsets = flatten_list_array(tile["probes"][:n_stored])
    probe_mask = np.zeros((n_stored, len(quantizer.centroids)), bool)
    probe_mask[owners(offsets), probes] = True
    rank = np.argsort(np.argsort(Texts.of(tile["node"]).data.view("V16")))
    should_emit = ~probe_mask[left_idx, tile["list"].to_numpy()[right_idx]] | (
        rank[left_idx] < rank[right_idx]
    )
    return np.stack([left_idx[should_emit], right_idx[should_emit]])
