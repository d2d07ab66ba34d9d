"""Corpus pipeline stages that apply the operators to documents with production settings.

Each stage takes the session, the documents and the folder containing the other tables. All but the
last return ``DOCUMENT_COLUMNS`` and drop any extra columns. Edge-case rows are handled as
documented by the underlying operator.
"""

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmark.llm.bpe import encode_documents
from reachmark.llm.corpus import drop_rejected, replicate_rows
from reachmark.llm.mixing import mix_documents, temperature_weights
from reachmark.llm.pii import fit_tagger, mask_pii
from reachmark.llm.quality_classifier import classify_quality
from reachmark.llm.simhash import drop_near_duplicates
from reachmark.sources.scratch import new_scratch_folder
from reachmark.sources.warehouse import dataset_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(dataset_path(data_dir, name))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to scratch space for the next."""
    docs = read_dataset(spark, data_dir, "documents")
    folder = new_scratch_folder(spark, "corpus")
    for name, stage in stages:
        result_df = stage(spark, docs, data_dir)
        path = (folder / name).path
        result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


def predict_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Predict quality. Documents have no URL, so ``source`` is the host and ``lang`` the path."""
    return classify_quality(
        docs, read_dataset(spark, data_dir, "labels"), "source", "lang"
    )


def sample_balanced_mix(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Sample a mix of the same size that upweights underrepresented languages and sources.

    Each document's language is predicted by a model trained on the documents listed in ``labels``.
    """
    reviewed_ids_df = read_dataset(spark, data_dir, "labels").select("doc_id")
    labelled_df = docs.select("doc_id", F.col("lang").alias("domain")).join(
        reviewed_ids_df, "doc_id", "semi"
    )
    lang_weights_df, source_weights_df = (
        temperature_weights(docs, column, "n_chars") for column in ("lang", "source")
    )
    return mix_documents(
        docs, labelled_df, dict(lang_weights_df.collect()), source_weights_df
    )


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as low quality or toxic."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return drop_rejected(docs, predict_quality(spark, docs, data_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``."""
    masked_df = mask_pii(docs.select(DOCUMENT_COLUMNS), fit_tagger(docs))
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents to meet the target weights. Copies keep the original id."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return replicate_rows(docs, sample_balanced_mix(spark, docs, data_dir))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document as word-BPE ``token_ids``, with digests of the ids and decoded text."""
    return encode_documents(
        docs, tokenizer_path("word_bpe_49k.json"), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_chunks",
        "n_reused",
        "token_ids",
    )
