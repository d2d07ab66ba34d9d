"""Convert raw documents to training tokens: filter, deduplicate, redact, mix and encode."""

from pyspark.sql import DataFrame, SparkSession

from reachmark.llm import stages

STAGES = [
    ("quality_classifier", stages.filter_quality),
    ("simhash_near_dedup", stages.remove_near_duplicates),
    ("personal_data", stages.redact),
    ("source_mix", stages.mix_sources),
    ("bpe_encoding", stages.encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``data_dir`` and return the token IDs.

    Each stage writes Parquet to the shared scratch directory for the next stage to read.
    """
    return stages.run_stages(spark, STAGES, data_dir)
