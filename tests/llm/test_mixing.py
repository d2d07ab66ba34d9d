"""Test that data mixing meets its targets and domain posteriors generalize to unlabelled text."""

from collections import Counter

import pytest

from reachmark.llm import mixing
from reachmark.llm.corpus import replicate_rows
from reachmark.llm.mixing import mix_documents, temperature_weights
from reachmark.llm.stages import sample_balanced_mix
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)

DOMAIN_SYLLABLES = {
    "news": ["ka", "lo", "mi"],
    "code": ["if", "fi", "do"],
    "law": ["ex", "us", "um"],
}
LABEL_SCHEMA = "doc_id long, domain string"


def get_domain(doc_id: int) -> str:
    return (["news"] * 7 + ["code"] * 3 + ["law"])[doc_id % 11]


@pytest.fixture(scope="module")
def corpus(spark):
    single_domain = [
        (n, generate_text(n, 20 + n % 90, DOMAIN_SYLLABLES[get_domain(n)]))
        for n in range(1500)
    ]
    mixed_domain = [
        (
            n,
            " ".join(
                generate_text(n, 30, DOMAIN_SYLLABLES[x]) for x in ("code", "law")
            ),
        )
        for n in (2001, 2002)
    ]
    labels_df = spark.createDataFrame(
        [(n, get_domain(n)) for n in range(200)], LABEL_SCHEMA
    )
    return create_documents_df(spark, single_domain + mixed_domain), labels_df


def expected_shares(rows) -> dict[str, float]:
    total_tokens = sum(row.n_tokens for row in rows)
    return {
        domain: sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rows)
        / total_tokens
        for domain in DOMAIN_SYLLABLES
    }


def test_expected_token_counts_meet_domain_and_source_targets(corpus):
    docs_df, labels_df = corpus
    mix_df = mix_documents(
        docs_df, labels_df, {"news": 2, "code": 3, "law": 5}, {"site0": 3, "site1": 1}
    )
    rows = mix_df.join(docs_df.select("doc_id", "source"), "doc_id").collect()
    assert expected_shares(rows) == pytest.approx(
        {"news": 0.2, "code": 0.3, "law": 0.5}, abs=0.002
    )

    input_tokens, mixed_tokens = Counter(), Counter()
    for row in rows:
        input_tokens[row.source] += row.n_tokens
        mixed_tokens[row.source] += row.n_tokens * row.rate
    assert mixed_tokens["site0"] == pytest.approx(3 * mixed_tokens["site1"], rel=0.01)
    assert mixed_tokens[None] == pytest.approx(input_tokens[None], rel=0.01)

    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in rows)
    assert sum(row.copies * row.n_tokens for row in rows) == pytest.approx(
        input_tokens.total(), rel=0.03
    )
    assert all(
        row.posteriors[get_domain(row.doc_id)] > 0.99
        for row in rows
        if row.doc_id < 2000
    )
    assert to_multiset(replicate_rows(docs_df, mix_df), "doc_id") == +Counter(
        {(r.doc_id,): r.copies for r in rows}
    )


def test_zero_weight_excludes_domain_and_epochs_scale_remaining_shares(corpus):
    weights = {"news": 0, "code": 1, "law": 1, "unlabelled": 5}
    rows = mix_documents(*corpus, weights, epochs=0.5).collect()
    assert expected_shares(rows) == pytest.approx(
        {"news": 0, "code": 0.25, "law": 0.25}, abs=0.002
    )
    assert min(row.rate for row in rows) >= 0


def test_conflicting_targets_are_balanced_and_logged(spark, caplog):
    documents = [
        (n, generate_text(n, 50, DOMAIN_SYLLABLES["news" if n % 2 else "law"]))
        for n in range(60)
        if n % 6
    ]
    labels_df = spark.createDataFrame(
        [(n, "news" if n % 2 else "law") for n in range(60)], LABEL_SCHEMA
    )
    mix_df = mix_documents(
        create_documents_df(spark, documents),
        labels_df,
        {"news": 9, "law": 1},
        {"site0": 9, "site1": 1},
    )
    rows = mix_df.collect()
    news_share = sum(row.rate for row in rows if row.doc_id % 2) / len(rows)
    assert (
        news_share == pytest.approx(0.5, abs=0.02) and "misses a target" in caplog.text
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, "xx"), (1, "xx"), (21, "yy"), (2, None), (None, "xx")]]
)
def test_assigns_sampling_rates_to_edge_case_rows(spread_spark, labels):
    documents = make_edge_case_documents()
    labels_df = spread_spark.createDataFrame(labels, LABEL_SCHEMA)
    mix_df = mix_documents(
        create_documents_df(spread_spark, documents), labels_df, {"xx": 1, "yy": 1}
    )
    expected = Counter((doc_id, len(split_words(text))) for doc_id, text in documents)
    assert to_multiset(mix_df, "doc_id", "n_tokens") == expected
    assert all(
        rate >= 0 if labels else rate == 1 for (rate,) in to_multiset(mix_df, "rate")
    )


def test_empty_input_returns_no_samples(spark):
    labels_df = spark.createDataFrame([(1, "xx")], LABEL_SCHEMA)
    assert (
        mix_documents(
            create_documents_df(spark, []), labels_df, {"xx": 1}, {"site0": 1}
        ).collect()
        == []
    )


def test_temperature_weights(spark):
    rows = [("a", 300), ("a", 100), ("b", 9), ("c", 4), ("d", None), (None, 50)]
    sizes_df = spark.createDataFrame(rows, "source string, n_chars long")
    weights_df = temperature_weights(sizes_df, "source", "n_chars", 0.5)
    assert dict(weights_df.collect()) == {"a": 20, "b": 3, "c": 2}


def run_mixing_stage(spark, data_dir, rows) -> list:
    """Run the mixing stage on fully labelled (doc_id, text, lang, source) rows and collect it."""
    docs_df = spark.createDataFrame(
        [(*row, len(row[1])) for row in rows],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs_df.coalesce(2).write.parquet(str(data_dir / "labels.parquet"))
    docs_df = spark.read.parquet(str(data_dir / "labels.parquet"))
    return (
        sample_balanced_mix(spark, docs_df, str(data_dir))
        .join(docs_df, "doc_id")
        .collect()
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_upsamples_every_long_tail_source(
    spread_spark, tmp_path, monkeypatch, shuffled
):
    if shuffled:
        monkeypatch.setattr(mixing, "_BROADCAST_SOURCES", 0)
    rows = [
        (n, "ka lo mi", "xx", f"site{n}" if n < 1000 else "hot") for n in range(1500)
    ]
    mixed_counts = Counter()
    for row in run_mixing_stage(spread_spark, tmp_path, rows):
        mixed_counts[row.source] += row.rate
    small_source_rate = 1500 / (1000 + 500**0.7)
    expected = {f"site{n}": small_source_rate for n in range(1000)} | {
        "hot": small_source_rate * 500**0.7
    }
    assert mixed_counts["hot"] / 1500 == pytest.approx(0.072, abs=0.001)
    assert mixed_counts == pytest.approx(expected, rel=0.005)


def test_treats_many_languages_as_separate_domains(spark, tmp_path):
    rows = [
        (n, f"w{n} " * (400 if n < 60 else 100), f"lang{n}", None) for n in range(120)
    ]
    mixed_tokens = Counter()
    for row in run_mixing_stage(spark, tmp_path, rows):
        mixed_tokens.update(
            {
                domain: row.rate * row.n_tokens * p
                for domain, p in row.posteriors.items()
            }
        )
    weights = {lang: len(text) ** 0.7 for _, text, lang, _ in rows}
    expected = {
        lang: 30_000 * weight / sum(weights.values())
        for lang, weight in weights.items()
    }
    assert mixed_tokens == pytest.approx(expected, rel=0.005)
