"""Build alert records. Delivery to a pager or chat is left to consumers of the alert table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmark.functions.values import ColumnOrName, column
from reachmark.operators.quality import FAIL, THRESHOLD

CRASH = "PIPELINE_CRASH"
BREACH = "DQ_BREACH"


def crash_alerts(runs: DataFrame) -> DataFrame:
    """Return one alert per failed pipeline run, with its error message."""
    return runs.where("status = 'FAILED'").select(
        F.lit(CRASH).alias("alert_type"),
        "run_id",
        F.col("error_msg").alias("details"),
        F.coalesce("end_time", "start_time").alias("alert_time"),
        F.lit(None).cast("double").alias("score"),
    )


def breach_alert_columns(
    run_id: ColumnOrName, alert_time: ColumnOrName
) -> list[Column]:
    """Return the alert columns for a failing row of data quality scores."""
    return [
        F.lit(BREACH).alias("alert_type"),
        column(run_id).alias("run_id"),
        F.lit(f"Score below {THRESHOLD:g}").alias("details"),
        column(alert_time).alias("alert_time"),
        F.col("composite_score").alias("score"),
    ]


def breach_alerts(
    scores: DataFrame,
    run_id: ColumnOrName = "dq_run_id",
    alert_time: ColumnOrName = "run_timestamp",
) -> DataFrame:
    """Return one alert per failing row of data quality scores, with its composite score."""
    return scores.where(F.col("status") == FAIL).select(
        breach_alert_columns(run_id, alert_time)
    )
