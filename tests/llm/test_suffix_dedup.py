"""Test substring deduplication against brute force, and suffix sorting against ``sorted``."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reachmark.llm.arrays import changes
from reachmark.llm.deep_shallow import sort_suffixes
from reachmark.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)


def brute_force_dedup(documents, min_bytes: int) -> Counter:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    seen, expected = set(), Counter()
    for doc_id, data in sorted(
        encoded_docs, key=lambda x: (x[0] is None, x[0] or 0, x[1])
    ):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removed_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(data[start : start + min_bytes])
        spans = tuple(match.span() for match in re.finditer(b"\1+", removed_mask))
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        expected[doc_id, len(data), sum(removed_mask), spans, retained_bytes] += 1
    return expected


def collect_results(result_df) -> Counter:
    return Counter(
        (*row[:3], tuple(map(tuple, row.removed)), row[4])
        for row in result_df.collect()
    )


def make_overlapping_documents() -> list[tuple[int, str]]:
    """Build documents from substrings of one text, with lengths on either side of 100 bytes."""
    rng = random.Random(3)
    source = generate_text(50, 500, ["ab", "ba", "c"])
    substrings = (
        [
            source[(start := rng.randrange(1500)) : start + rng.randint(60, 140)]
            for _ in range(4)
        ]
        for _ in range(150)
    )
    return [(1000 - index, "|".join(parts)) for index, parts in enumerate(substrings)]


@pytest.mark.parametrize(
    "min_bytes, bucket_contexts, block_bytes",
    [
        (100, 10_000, 2**22),
        (100, 10_000, 9000),
        (100, 3, 30_000),
        (50, 20, 30_000),
        (9, 50, 50_000),
    ],
)
def test_deduplication_matches_brute_force(
    spark, min_bytes, bucket_contexts, block_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    documents = make_edge_case_documents() + make_overlapping_documents()
    result_df = remove_duplicate_substrings(
        create_documents_df(session, documents), min_bytes, bucket_contexts, block_bytes
    )
    assert collect_results(result_df) == brute_force_dedup(documents, min_bytes)


def test_duplicate_must_reach_min_length_within_one_document(spark):
    text = generate_text(1, 200, ["ka", "lo", "mi", "su"])
    documents = [
        (1, text[:150]),
        (2, text[150:400]),
        (3, text[100:220]),
        (4, text[:99]),
        (5, text[:100]),
    ]
    removed_counts = {
        row.doc_id: row.n_removed
        for row in remove_duplicate_substrings(
            create_documents_df(spark, documents)
        ).collect()
    }
    assert removed_counts == {1: 0, 2: 0, 3: 0, 4: 0, 5: 100}


@pytest.mark.parametrize("documents", [[], [(1, None), (2, "short")], [(1, "x" * 101)]])
def test_handles_empty_and_small_corpora(spark, documents):
    assert collect_results(
        remove_duplicate_substrings(create_documents_df(spark, documents))
    ) == brute_force_dedup(documents, 100)


def test_texts_are_shuffled_once(spark):
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, make_overlapping_documents()), block_bytes=9000
    )
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert final_plan.count("ReusedExchange") == 2


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(
        st.sampled_from([b"a" * 30, b"ab" * 20, b"\xff", b"\0", b"b"]), max_size=25
    ),
    st.integers(8, 100),
    st.integers(1, 300),
)
def test_suffix_sort_is_stable_within_each_group(parts, depth, group_size):
    data = b"".join(parts)
    suffixes = np.arange(max(len(data) - depth + 1, 0))

    def sort_key(start: int) -> tuple[int, bytes]:
        return start // group_size, data[start : start + depth]

    group_starts = changes(suffixes // group_size)
    order, is_first = sort_suffixes(
        np.frombuffer(data, np.uint8), suffixes, group_starts, depth
    )
    expected = sorted(suffixes.tolist(), key=sort_key)
    assert order.tolist() == expected
    keys = list(map(sort_key, expected))
    assert is_first.tolist() == [
        current != previous for previous, current in zip([None, *keys], keys)
    ]
