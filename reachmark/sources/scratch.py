"""Working space that outlives any executor: the shared folder named in ``spark.checkpoint.dir``."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from reachmark.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root, setting Spark's checkpoint directory if it is unset.

    Only local mode falls back to a temporary directory when none is configured.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="reachmark-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique folder path under the scratch root."""
    return Folder(spark, _get_scratch_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` eagerly and return a DataFrame backed by a reliable checkpoint."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()
