"""Publish data to fixed paths for external consumers, such as dashboards.

New data is written to a pending folder and swapped in only once complete, so a failed write leaves
the target unchanged. The previous contents are archived under ``_replaced``, next to the target.
"""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from reachmark.functions.times import utc_now
from reachmark.sources.folders import Folder

PENDING, REPLACED = "_pending", "_replaced"

_MARKER = "_PUBLISHED"


def generate_unique_name() -> str:
    """Generate a unique name that sorts chronologically."""
    return f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec, or Zstandard. Spark's default, Snappy, compresses IDs poorly."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def make_parquet_writer(df: DataFrame) -> Callable[[str], None]:
    """Return a function that writes ``df`` to a new path, compressed per ``get_parquet_codec``."""
    return df.write.option("compression", get_parquet_codec(df.sparkSession)).parquet


def publish_folders(writers: Mapping[Folder, Callable[[str], None]]) -> None:
    """Call each writer with a pending path, then swap in the outputs once all have succeeded.

    Raises ``ValueError`` if a target folder is non-empty and was not published by this library.
    """
    for folder in writers:
        if not folder.is_empty() and not (folder / _MARKER).exists():
            raise ValueError(
                f"{folder.path} holds files that were not published by this library"
            )
    publish_id = generate_unique_name()
    pending_folders = {
        folder: folder.parent / PENDING / folder.name / publish_id for folder in writers
    }
    for folder, write in writers.items():
        write(pending_folders[folder].path)
        pending_folders[folder].touch(_MARKER)
    for folder, pending_folder in pending_folders.items():
        if folder.exists():
            folder.move_to(folder.parent / REPLACED / folder.name / publish_id)
        pending_folder.move_to(folder)


def publish_parquet(df: DataFrame, folder: Folder) -> DataFrame:
    """Replace the folder's contents with ``df`` and return the data read back from storage."""
    publish_folders({folder: make_parquet_writer(df)})
    return folder.spark.read.schema(df.schema).parquet(folder.path)
