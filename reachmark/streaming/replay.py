"""Replay a stored table through streaming jobs to simulate live input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmark.functions.times import epoch_minute
from reachmark.schemas import DATE, TIME
from reachmark.sources.scratch import new_scratch_folder
from reachmark.streaming.job import StreamJob, process_available


def replay(
    df: DataFrame, arrival_col: str, *jobs: StreamJob, num_batches: int = 3
) -> None:
    """Write the rows to a landing folder in batches ordered by ``arrival_col`` and stream them.

    Files from one write are unordered, so each write is processed as exactly one micro-batch. The
    jobs stop after each batch and resume from their checkpoints, as they would under a scheduler.
    """
    spark = df.sparkSession
    landing_path = new_scratch_folder(spark, "landing").path
    for batch in split_into_batches(df, arrival_col, num_batches):
        batch.write.mode("append").parquet(landing_path)
        process_available(
            spark.readStream.schema(df.schema).parquet(landing_path), *jobs
        )


def split_into_batches(
    df: DataFrame, arrival_col: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split by ``arrival_col`` into consecutive batches of similar size, keeping ties together."""
    sort_key = F.col(arrival_col)
    if df.schema[arrival_col].dataType in (DATE, TIME):
        sort_key = epoch_minute(sort_key.cast("timestamp_ntz"))
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = (
        df.agg(F.percentile_approx(sort_key, fractions, accuracy=100)).first()[0] or []
    )
    batch_index = sum(
        ((sort_key > bound).cast("int") for bound in quantiles[:-1]), F.lit(0)
    )
    return [df.where(batch_index == i) for i in range(num_batches)]
