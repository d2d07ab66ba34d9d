"""Test SimHash deduplication against brute force, and that buckets cover all close pairs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash

from reachmark.llm import simhash
from reachmark.llm.simhash import drop_near_duplicates, find_simhash_duplicates
from reachmark.llm.tiles import partition_into_tiles
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    find_connected_components,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def compute_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def make_near_duplicate_chains() -> list[tuple[int, str]]:
    """Build documents by successive one-word edits, so a chain's ends match only transitively."""
    rng = random.Random(1)
    words = split_words(generate_text(7, 600))
    documents = []
    for doc_id in rng.sample(range(100, 400), 120):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        documents.append((doc_id, " ".join(words)))
    return documents


@pytest.fixture(scope="module")
def corpus() -> tuple[list, list[int], list[set[int]]]:
    documents = make_edge_case_documents() + make_near_duplicate_chains()
    fingerprints = [compute_simhash(text) for _, text in documents]
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return documents, fingerprints, find_connected_components(len(fingerprints), edges)


@pytest.mark.parametrize("segments, tile_side", [(3, 1024), (3, 2), (2, 1024)])
def test_components_match_brute_force(spread_spark, corpus, segments, tile_side):
    documents, fingerprints, components = corpus
    expected = Counter()
    for (doc_id, _), fingerprint, component in zip(documents, fingerprints, components):
        member_ids = [
            documents[member][0]
            for member in component
            if documents[member][0] is not None
        ]
        expected[
            doc_id,
            fingerprint - (fingerprint >> 63 << 64),
            min(member_ids, default=None),
        ] += 1
    result_df = find_simhash_duplicates(
        create_documents_df(spread_spark, documents),
        segments=segments,
        tile_side=tile_side,
    )
    assert max(map(len, components)) > 15
    assert to_multiset(result_df, "doc_id", "fingerprint", "component_id") == expected


def test_keeps_exactly_one_row_per_component(spark, corpus):
    documents, fingerprints, components = corpus
    docs_df = create_documents_df(spark, documents)
    deduplicated_df = drop_near_duplicates(docs_df)
    component_ids = [
        min(components[documents.index((row.doc_id, row.text))])
        for row in deduplicated_df.collect()
    ]
    assert (
        sorted(component_ids) == sorted(set(map(min, components)))
        and deduplicated_df.columns == docs_df.columns
    )


@pytest.mark.parametrize(
    "distance, segments", [(4, 3), (4, 2), (3, 3), (1, 1), (0, 3), (6, 4)]
)
def test_pairs_within_hamming_distance_probe_each_others_home_buckets(
    spark, distance, segments
):
    rng, pairs = random.Random(distance), []
    for _ in range(300):
        fingerprint = rng.getrandbits(64)
        neighbor = fingerprint ^ sum(
            1 << bit for bit in rng.sample(range(64), distance)
        )
        pairs.append((fingerprint - 2**63, neighbor - 2**63))
    nodes_df = spark.createDataFrame(
        [(node,) for pair in pairs for node in pair], "node long"
    )
    probed_buckets = defaultdict(set)
    home_buckets = defaultdict(set)
    for bucket, node, is_home in simhash._replicate_to_buckets(
        nodes_df, distance, segments
    ).collect():
        probed_buckets[node].add(bucket)
        home_buckets[node].update([bucket] * is_home)
    assert all(
        home_buckets[a] & probed_buckets[b] and home_buckets[b] & probed_buckets[a]
        for a, b in pairs
    )


def test_skewed_bucket_is_split_into_small_tiles_covering_each_pair_once(spark):
    members_df = spark.range(300).selectExpr(
        "7 AS bucket", "id AS node", "id % 3 = 0 AS home"
    )
    rows_by_tile = defaultdict(list)
    for row in partition_into_tiles(members_df, side=20).collect():
        rows_by_tile[row.tile].append(row)
    pairs = [
        (query.node, candidate.node)
        for rows in rows_by_tile.values()
        for query in rows
        for candidate in rows
        if query.asks and candidate.answers
    ]
    assert max(map(len, rows_by_tile.values())) < 80
    assert sorted(pairs) == [
        (query, candidate) for query in range(300) for candidate in range(0, 300, 3)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
