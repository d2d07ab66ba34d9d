"""Compare distributed n-gram losses with a dictionary-based reference implementation."""

import math
from collections import Counter

import numpy as np
import pytest

from reachmark.llm import counting
from reachmark.llm.cross_entropy import cross_entropy_difference
from tests.llm.corpora import (
    create_documents_df,
    create_ids_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def brute_force_cross_entropy(
    documents, trusted_ids: set, order: int, prior_weight: float
) -> list[tuple]:
    target_mask = [doc_id in trusted_ids for doc_id, _ in documents]
    doc_words = [split_words(text) for _, text in documents]
    word_counts = Counter(
        word
        for words, in_target in zip(doc_words, target_mask)
        if in_target
        for word in words
    )
    padded = [
        ["<s>"] * order + [w if word_counts[w] >= 2 else "<u>" for w in t] + ["</s>"]
        for t in doc_words
    ]

    def extract_ngrams(tokens: list[str]) -> list[list[tuple]]:
        ends = range(order + 1, len(tokens) + 1)
        return [
            [tuple(tokens[end - n : end]) for n in range(1, order + 1)] for end in ends
        ]

    def compute_losses(
        train_mask: list[bool], target_size: int | None = None
    ) -> tuple[list[float], int]:
        train_docs = [
            tokens for tokens, in_train in zip(padded, train_mask) if in_train
        ]
        ngram_counts = Counter(
            ngram
            for tokens in train_docs
            for ngrams in extract_ngrams(tokens)
            for ngram in ngrams
        )
        context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
        weight = prior_weight * (
            1 if target_size is None else context_counts[()] / max(target_size, 1)
        )

        def compute_token_loss(ngrams: list[tuple], in_train: bool) -> float:
            probability = max(ngram_counts[ngrams[0]] - in_train, 1) / (
                context_counts[()] - in_train + 2
            )
            for ngram in ngrams[1:]:
                probability = (
                    ngram_counts[ngram] - in_train + weight * probability
                ) / (context_counts[ngram[:-1]] - in_train + weight)
            return -math.log2(probability)

        mean_losses = [
            np.mean(
                [compute_token_loss(ngrams, in_train) for ngrams in extract_ngrams(t)]
            )
            for t, in_train in zip(padded, train_mask)
        ]
        return mean_losses, context_counts[()]

    target_losses, n_target_tokens = compute_losses(target_mask)
    background_losses, _ = compute_losses([True] * len(documents), n_target_tokens)
    token_counts = [(len(tokens) - order, tokens.count("<u>")) for tokens in padded]
    return [
        (doc[0], *n, t, b)
        for doc, n, t, b in zip(
            documents, token_counts, target_losses, background_losses
        )
    ]


@pytest.mark.parametrize(
    "order, block_bytes, trusted",
    [
        (2, 2**22, {1, 2, 5, 13, 22}),
        (3, 20_000, {3, 9, 10, 21, 23}),
        (1, 50_000, {4}),
        (2, 9e4, set()),
    ],
)
@pytest.mark.parametrize("fan_out", [counting.FAN_OUT, 3])
def test_losses_match_brute_force(
    spread_spark, monkeypatch, order, block_bytes, trusted, fan_out
):
    monkeypatch.setattr(counting, "FAN_OUT", fan_out)
    documents = make_edge_case_documents()
    trusted_ids_df = create_ids_df(spread_spark, [*trusted, *trusted, None, 777])
    result = cross_entropy_difference(
        create_documents_df(spread_spark, documents),
        trusted_ids_df,
        order,
        prior_weight=20.0,
        block_bytes=block_bytes,
    ).collect()
    actual = [
        (r.doc_id, r.n_tokens, r.n_unknown, r.target_loss, r.background_loss)
        for r in result
    ]
    expected = brute_force_cross_entropy(documents, trusted, order, 20.0)
    for row, expected_row in zip(
        sorted(actual, key=str), sorted(expected, key=str), strict=True
    ):
        assert row == pytest.approx(expected_row)
    assert all(row.score == row.target_loss - row.background_loss for row in result)


def test_held_out_in_domain_documents_score_lowest(spark):
    in_domain = [
        (doc_id, generate_text(doc_id, 300, ["ka", "lo", "mi", "ne"]))
        for doc_id in range(40)
    ]
    out_of_domain = [
        (doc_id, generate_text(doc_id, 300, ["ka", "zu", "ox"]))
        for doc_id in range(40, 80)
    ]
    result_df = cross_entropy_difference(
        create_documents_df(spark, in_domain + out_of_domain),
        create_ids_df(spark, range(20)),
    )
    scores = dict(result_df.select("doc_id", "score").collect())
    assert (
        max(scores[n] for n in range(20, 40))
        < 0
        < min(scores[n] for n in range(40, 80))
    )


def test_empty_input_returns_no_scores(spark):
    assert (
        cross_entropy_difference(
            create_documents_df(spark, []), create_ids_df(spark, [1])
        ).collect()
        == []
    )
