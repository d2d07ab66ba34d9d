"""Test that rows with duplicate ids are split across blocks without changing the results."""

import pytest

from reachmark.llm.counting import BlockedCorpus
from reachmark.llm.cross_entropy import cross_entropy_difference
from reachmark.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm import test_cross_entropy, test_suffix_dedup
from tests.llm.corpora import create_documents_df, create_ids_df, generate_text

BLOCK_BYTES = 4000
DOCUMENTS = [
    *((n, generate_text(n, 30)) for n in range(12)),
    *((7, f"{generate_text(n, 4)} {generate_text(70, 30)}") for n in range(60)),
    *((None, f"{generate_text(n, 4)} {generate_text(80, 30)}") for n in range(30)),
    *[(9, generate_text(90, 30)), (None, generate_text(91, 30)), (9, None)] * 60,
]


def test_block_size_is_bounded_with_duplicate_ids_and_rows(spark):
    blocks = BlockedCorpus(create_documents_df(spark, DOCUMENTS), BLOCK_BYTES)
    sizes = blocks.map(
        lambda x: [[[len(x.texts)], [len(x.texts.data)]]], "n long, size long"
    )
    rows = sizes.collect()
    assert sum(row.n for row in rows) == len(DOCUMENTS)
    assert max(row.size for row in rows) < 1.1 * BLOCK_BYTES


def test_preserves_order_of_rows_with_same_id_across_blocks(spark):
    result = remove_duplicate_substrings(
        create_documents_df(spark, DOCUMENTS), block_bytes=BLOCK_BYTES
    )
    assert test_suffix_dedup.collect_results(
        result
    ) == test_suffix_dedup.brute_force_dedup(DOCUMENTS, 100)


def test_trusted_ids_apply_across_blocks(spark):
    docs = create_documents_df(spark, DOCUMENTS)
    trusted = create_ids_df(spark, [1, 7, 7, None])
    result = cross_entropy_difference(
        docs, trusted, prior_weight=20.0, block_bytes=BLOCK_BYTES
    )
    actual = result.select(
        "doc_id", "n_tokens", "n_unknown", "target_loss", "background_loss"
    )
    expected = sorted(
        test_cross_entropy.brute_force_cross_entropy(DOCUMENTS, {1, 7}, 2, 20.0),
        key=str,
    )
    for got, want in zip(
        sorted(map(tuple, actual.collect()), key=str), expected, strict=True
    ):
        assert got == pytest.approx(want)
