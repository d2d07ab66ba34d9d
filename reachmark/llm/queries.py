"""The corpus operators as named queries over a folder of ``NAME.parquet`` tables.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels``
(``doc_id``, ``quality``, ``toxic``) and ``embeddings`` (``vec_id``, ``embedding``). Queries return
digests in place of large output values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmark.llm import stages
from reachmark.llm.cross_entropy import cross_entropy_difference
from reachmark.llm.embedding_dedup import find_embedding_duplicates
from reachmark.llm.pii import detect_pii, fit_tagger
from reachmark.llm.pii_patterns import PATTERN_KINDS
from reachmark.llm.quality_rules import METRIC_COLUMNS, apply_quality_rules
from reachmark.llm.simhash import find_simhash_duplicates
from reachmark.llm.stages import read_dataset, tokenizer_path
from reachmark.llm.suffix_dedup import remove_duplicate_substrings
from reachmark.llm.token_files import read_token_files, write_token_files
from reachmark.sources.scratch import new_scratch_folder

_END_OF_DOCUMENT_ID = 2


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "documents")


def _read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of good-quality documents that are not marked as toxic."""
    return read_dataset(spark, data_dir, "labels").where(
        "quality = 1 AND NOT toxic <=> 1"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-BPE token count and digests of its token ids and decoded text."""
    return stages.encode_tokens(spark, _read_documents(spark, data_dir), data_dir).drop(
        "token_ids"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the rules and likelihood-ratio test."""
    scored_df = apply_quality_rules(
        _read_documents(spark, data_dir), _read_trusted_documents(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "log_ratio"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write byte-BPE token files to scratch space and read back a summary of each document."""
    folder = new_scratch_folder(spark, "token-files")
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    write_token_files(
        _read_documents(spark, data_dir), folder, tokenizer_file, _END_OF_DOCUMENT_ID
    )
    return read_token_files(folder).drop("token_ids")


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by the cross-entropy difference between trusted and full-corpus models."""
    return cross_entropy_difference(
        _read_documents(spark, data_dir), _read_trusted_documents(spark, data_dir)
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    groups_df = find_simhash_duplicates(_read_documents(spark, data_dir))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's low-quality and toxicity probabilities and whether it is kept."""
    return stages.predict_quality(
        spark, _read_documents(spark, data_dir), data_dir
    ).drop("text_hash")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and summarise the result for each document."""
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document language posteriors, sampling rate and copy count for a balanced mix."""
    return stages.sample_balanced_mix(
        spark, _read_documents(spark, data_dir), data_dir
    ).drop("text_hash")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9 and its near-duplicate group."""
    return find_embedding_duplicates(read_dataset(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched ones."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = _read_documents(spark, data_dir)
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return detect_pii(docs, fit_tagger(docs)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


QUERIES = {
    query.__name__: query
    for query in (
        quality_rules,
        quality_classifier,
        lm_scores,
        simhash_duplicates,
        repeated_passages,
        embedding_duplicates,
        personal_data,
        source_mix,
        bpe_round_trip,
        token_files,
    )
}
