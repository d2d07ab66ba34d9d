"""Test quality rules against brute force, and the classifier on held-out and synthetic data."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reachmark.llm.quality_classifier import (
    classify_quality,
    parse_host_and_path,
    with_site_posteriors,
)
from reachmark.llm.quality_rules import METRIC_COLUMNS, apply_quality_rules
from reachmark.llm.stages import read_dataset
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    create_ids_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def compute_quality_metrics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbols, base_failed = re.findall("[#*$%&|<>]", text), len(words) < 10 or 5 * len(
        repeated_positions
    ) > len(words)
    counts = len(words), len("".join(words)), len(symbols), len(lines) - len(set(lines))
    return *counts, len(repeated_positions), base_failed


@pytest.fixture(scope="module")
def split_sample(spark, large_sample_dir):
    docs_df, labels_df = (
        read_dataset(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    return docs_df, labels_df.where("doc_id % 3 > 0"), labels_df.where("doc_id % 3 = 0")


def compute_retention_rates(scored_df, held_out_df) -> dict[str, float]:
    category = (
        F.when(F.col("quality") == 0, "poor")
        .when(F.col("toxic") == 1, "toxic")
        .otherwise("clean")
    )
    by_category = scored_df.join(held_out_df, "doc_id").groupBy(category)
    return dict(by_category.agg(F.avg(F.col("kept").cast("int"))).collect())


def test_metrics_match_brute_force(spark):
    text_at_threshold = " ".join(["a b c d e", *map(str, range(40)), "a b c d e"])
    documents = [
        *make_edge_case_documents(),
        (30, text_at_threshold),
        (31, text_at_threshold.replace(" 7 ", " ")),
    ]
    result_df = apply_quality_rules(
        create_documents_df(spark, documents), create_ids_df(spark, [1, 1, 2, 13, None])
    )
    expected = Counter(
        (doc_id, *compute_quality_metrics(text or "")) for doc_id, text in documents
    )
    assert to_multiset(result_df, "doc_id", *METRIC_COLUMNS, "base_failed") == expected
    assert (True, True) not in to_multiset(result_df, "base_failed", "kept")


def test_only_base_rules_apply_without_trusted_documents(spark):
    result_df = apply_quality_rules(
        create_documents_df(spark, make_edge_case_documents()), create_ids_df(spark, [])
    )
    assert set(to_multiset(result_df, "log_ratio", "base_failed", "kept")) == {
        (0, True, False),
        (0, False, True),
    }


def test_log_ratio_rejects_held_out_low_quality_documents_that_pass_base_rules(
    split_sample,
):
    docs_df, train_df, held_out_df = split_sample
    scored_df = apply_quality_rules(docs_df, train_df.where("quality = 1"))
    retention = compute_retention_rates(scored_df.where("NOT base_failed"), held_out_df)
    assert retention["clean"] > 0.995 and retention["poor"] < 0.05


def test_log_ratios_are_independent_of_partitioning(spark):
    docs_df = create_documents_df(spark, make_edge_case_documents())
    trusted_ids_df = create_ids_df(spark, range(8))
    single_partition_df, multi_partition_df = (
        apply_quality_rules(docs_df.repartition(n), trusted_ids_df) for n in (1, 7)
    )
    assert to_multiset(single_partition_df, "doc_id", "log_ratio") == to_multiset(
        multi_partition_df, "doc_id", "log_ratio"
    )


def test_classifier_is_accurate_on_held_out_labels(split_sample):
    docs_df, train_df, held_out_df = split_sample
    retention = compute_retention_rates(
        classify_quality(docs_df, train_df, "source", "lang"), held_out_df
    )
    assert (
        retention["clean"] > 0.99
        and retention["poor"] < 0.03
        and retention["toxic"] < 0.03
    )


def test_near_duplicate_examples_do_not_dominate_feature_selection(spark):
    texts = [f"{generate_text(n, 60)} {'nasty' * (n % 4 == 0)}" for n in range(300)]
    texts += [
        f"{generate_text(1000, 400, ['zu', 'ox', 'ber', 'qua'])} nasty {n}"
        for n in range(300)
    ]
    labels = [(n, 1, int("nasty" in text)) for n, text in enumerate(texts) if n >= 40]
    docs_df = create_documents_df(spark, enumerate(texts))
    labels_df = spark.createDataFrame(labels, LABEL_SCHEMA)
    scored_df = classify_quality(
        docs_df, labels_df, F.lit("host"), F.lit("path"), max_cues=20
    )
    assert set(to_multiset(scored_df.where("doc_id < 40"), "doc_id", "kept")) == {
        (n, n % 4 > 0) for n in range(40)
    }


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 1, 0)], [(1, 1, None), (2, None, 1), (21, 0, 0), (21, 0, 0), (13, 0, 1)]],
)
def test_classifier_handles_edge_case_rows_and_labels(spread_spark, labels):
    documents = make_edge_case_documents()
    labels_df = spread_spark.createDataFrame(labels, LABEL_SCHEMA)
    rows = classify_quality(
        create_documents_df(spread_spark, documents), labels_df, "source", "lang"
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in documents
    )
    assert all(0 <= row.p_poor <= 1 and 0 <= row.p_toxic <= 1 for row in rows)
    assert len(labels) > 1 or all(row.kept for row in rows)


def test_site_priors_shift_ambiguous_documents_and_shrink_for_sparse_sites(spark):
    # Counts of clearly low-quality and clearly high-quality documents per site. Each site also
    # gets one ambiguous document.
    site_counts = {
        ("farm", "a"): (180, 20),
        ("farm", "b"): (170, 30),
        ("farm", "new"): (0, 0),
        ("paper", "news"): (10, 390),
        ("paper", "sport"): (10, 390),
        ("paper", "comments"): (80, 20),
        ("tiny", "a"): (1, 0),
        ("unseen", "a"): (0, 0),
    }
    rows = [
        (*site, log_odds)
        for site, (n_poor, n_good) in site_counts.items()
        for log_odds in [0.0] + [20.0] * n_poor + [-20.0] * n_good
    ]
    log_odds_df = spark.createDataFrame(rows, "host string, path string, poor double")
    scored_rows = with_site_posteriors(log_odds_df, {"poor": 0.5}).collect()
    ambiguous_p_poor = {
        (row.host, row.path): row.p_poor for row in scored_rows if row.poor == 0
    }
    global_poor_rate = sum(n_poor + 0.5 for n_poor, _ in site_counts.values()) / len(
        rows
    )

    assert ambiguous_p_poor["unseen", "a"] == pytest.approx(global_poor_rate, abs=1e-4)
    assert global_poor_rate < ambiguous_p_poor["tiny", "a"] < 0.65
    assert (
        ambiguous_p_poor["farm", "new"] > 0.8
        and ambiguous_p_poor["paper", "comments"]
        > 0.7
        > 0.05
        > ambiguous_p_poor["paper", "news"]
    )
    assert all((row.p_poor > 0.5) == (row.poor > 0) for row in scored_rows if row.poor)


def test_parses_host_and_path_from_url(spark):
    urls = [
        "https://WWW.Example.org/en/7?x=1",
        "http://a.example.net/page.html",
        "no url",
        None,
    ]
    sites_df = spark.createDataFrame([(url,) for url in urls], "url string").select(
        *parse_host_and_path("url")
    )
    assert sites_df.collect() == [
        ("example.org", "en"),
        ("a.example.net", ""),
        *[(None, None)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    labels_df = spark.createDataFrame([(1, 1, 0)], LABEL_SCHEMA)
    assert apply_quality_rules(docs_df, labels_df).collect() == []
    assert classify_quality(docs_df, labels_df, "source", "lang").collect() == []
