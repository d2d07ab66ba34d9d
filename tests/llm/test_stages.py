"""Test the pipeline stages and named queries on edge-case, empty and sample tables."""

import subprocess
import sys
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from corpus_pipeline import STAGES
from reachmark.llm import corpus
from reachmark.llm.pii_patterns import find_pattern_spans
from reachmark.llm.queries import QUERIES
from reachmark.llm.stages import DOCUMENT_COLUMNS, read_dataset
from tests.llm.corpora import to_multiset, create_documents_df, make_edge_case_documents


def capture_stage_data(spark, data_dir: str) -> list:
    """Run the pipeline and return each stage's input DataFrame, followed by the final output."""
    stage_inputs = []

    def record_input(stage):
        return lambda spark, docs_df, data_dir: stage_inputs.append(docs_df) or stage(
            spark, docs_df, data_dir
        )

    with patch(
        "corpus_pipeline.STAGES",
        [(name, record_input(stage)) for name, stage in STAGES],
    ):
        result_df = corpus_pipeline.run(spark, data_dir)
    assert all(docs_df.columns == DOCUMENT_COLUMNS for docs_df in stage_inputs[1:])
    assert to_multiset(result_df, "doc_id") == to_multiset(stage_inputs[-1], "doc_id")
    return [*stage_inputs, result_df]


@pytest.fixture
def labelled_dir(spark, tmp_path) -> str:
    labels = [(n, 1, 0) for n in range(10)] + [
        (21, 0, None),
        (13, None, 1),
        (None, 1, 0),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, large_sample_dir):
    raw_df, filtered_df, deduplicated_df, redacted_df, mixed_df, _ = capture_stage_data(
        spark, large_sample_dir
    )
    labels_df = read_dataset(spark, large_sample_dir, "labels")
    before, after = (
        to_multiset(docs_df.join(labels_df, "doc_id"), "quality", "toxic")
        for docs_df in (raw_df, filtered_df)
    )
    assert after[1, 0] >= 0.99 * before[1, 0] and after[1, 0] >= 0.99 * after.total()
    assert (
        max(to_multiset(filtered_df, "text").values())
        > 1
        == max(to_multiset(deduplicated_df, "text").values())
    )
    assert to_multiset(deduplicated_df, *DOCUMENT_COLUMNS) <= to_multiset(
        filtered_df, *DOCUMENT_COLUMNS
    )

    text_by_id = dict(deduplicated_df.select("doc_id", "text").collect())
    changed_rows = [
        row for row in redacted_df.collect() if row.text != text_by_id[row.doc_id]
    ]
    assert redacted_df.count() == len(text_by_id) > 10 * len(changed_rows) > 0
    assert not any(
        find_pattern_spans(row.text) or row.n_chars != len(row.text)
        for row in redacted_df.collect()
    )
    assert set(to_multiset(mixed_df, *DOCUMENT_COLUMNS)) < set(
        to_multiset(redacted_df, *DOCUMENT_COLUMNS)
    )
    assert (
        to_multiset(mixed_df, "lang")["en",] < to_multiset(redacted_df, "lang")["en",]
    )


@pytest.mark.parametrize("stage", dict(STAGES).values())
def test_each_stage_handles_edge_case_rows(spread_spark, labelled_dir, stage):
    docs_df = create_documents_df(spread_spark, make_edge_case_documents())
    result_df = stage(spread_spark, docs_df, labelled_dir)
    assert (
        set()
        < set(to_multiset(result_df, "doc_id"))
        <= set(to_multiset(docs_df, "doc_id"))
    )
    assert stage is STAGES[-1][1] or result_df.columns == DOCUMENT_COLUMNS


def test_empty_input_passes_through_all_stages(spark, labelled_dir):
    create_documents_df(spark, []).write.parquet(f"{labelled_dir}/documents.parquet")
    assert capture_stage_data(spark, labelled_dir)[-1].collect() == []


@pytest.mark.parametrize("query", QUERIES.values())
def test_query_returns_one_row_per_input_row(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    key_column = result_df.columns[0]
    input_df = read_dataset(
        spark, sample_dir, {"doc_id": "documents", "vec_id": "embeddings"}[key_column]
    )
    assert to_multiset(result_df, key_column) == to_multiset(input_df, key_column)


def test_query_runs_from_command_line(sample_dir, tmp_path):
    command = [
        sys.executable,
        "-m",
        "reachmark.llm",
        "repeated_passages",
        sample_dir,
        tmp_path / "out",
    ]
    subprocess.run(
        command, check=True, cwd=Path(corpus_pipeline.__file__).parent, timeout=300
    )
    documents = pq.read_table(Path(sample_dir, "documents.parquet"))
    assert pq.read_table(tmp_path / "out").num_rows == documents.num_rows


def test_bloom_filter_split_preserves_rows_with_few_false_positives(spark):
    docs_df = spark.range(50_000).selectExpr("nullif(id, 7) AS doc_id")
    candidates_df, unmatched_df = corpus.split_by_bloom_filter(
        docs_df, docs_df.where("doc_id % 10 = 0 OR doc_id IS NULL")
    )
    assert unmatched_df.where("doc_id % 10 = 0 OR doc_id IS NULL").isEmpty()
    assert (
        candidates_df.count() + unmatched_df.count() == 50_000
        and candidates_df.count() < 5100
    )


@pytest.mark.parametrize("most_pages", [1, 16, 2**19])
def test_filter_by_ids_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, most_pages
):
    monkeypatch.setattr(corpus, "_MOST_PAGES", most_pages)
    docs_df = spark.range(20_000).selectExpr("nullif(id % 15000, 3) AS doc_id")
    expected_df = docs_df.where("doc_id % 3 = 0")
    ids_df = expected_df.union(docs_df.where("doc_id IS NULL"))
    assert to_multiset(corpus.filter_by_ids(docs_df, ids_df), "doc_id") == to_multiset(
        expected_df, "doc_id"
    )
