"""End-to-end refresh queries, from the raw feed to the published risk table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmark.plans import refresh
from reachmark.plans.dashboard import (
    publish_dashboard,
    read_dashboard,
    refresh_dashboard,
)
from reachmark.queries import shared_sql as sql
from reachmark.queries.loads import INGEST_CSV_FILES_SQL, INGEST_INCREMENTAL_SQL
from reachmark.schemas import DOUBLE, LONG, TEXT, TIME, schema
from reachmark.sources.feeds import ParquetFeed, land_lines
from reachmark.sources.literals import create_literal_df
from reachmark.sources.scratch import materialize, new_scratch_folder
from reachmark.sources.warehouse import (
    Warehouse,
    dataset_path,
    create_empty_warehouse,
    read_table,
    create_sandbox_warehouse,
)

REFRESH_TIMES = (datetime(2024, 3, 20, 2), datetime(2024, 6, 7, 2))

_REFRESH_REPORT = schema(
    as_of=TIME,
    rows_inserted=LONG,
    total_records=LONG,
    composite_score=DOUBLE,
    status=TEXT,
    alerts_raised=LONG,
    published_days=LONG,
    published_invites=LONG,
)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, model and score the feed in an empty warehouse and return the risk table."""
    feed = ParquetFeed(dataset_path(data_dir, "event_feed"))
    return refresh.full_refresh(create_empty_warehouse(spark), feed).select(
        "date_sk",
        "total_invites",
        "total_messages",
        "acceptance_rate",
        "z_score_acceptance",
        "composite_risk_score",
        "recommended_invite_limit",
        "recommended_message_limit",
    )


FULL_REFRESH_SQL = f"""
WITH {sql.LOADED_FEED}, {sql.scored_days("loaded")}
SELECT day AS date_sk, invites AS total_invites, messages AS total_messages,
    coalesce(acceptance_rate, 0) AS acceptance_rate, z AS z_score_acceptance, composite_risk_score,
    recommended_invite_limit, recommended_message_limit
FROM scored
"""


def full_refresh_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from landed CSV files and return all columns of the risk table."""
    feed = land_lines(read_table(spark, data_dir, "landing_lines"))
    return refresh.full_refresh(create_empty_warehouse(spark), feed)


FULL_REFRESH_CSV_SQL = f"""
WITH loaded AS (SELECT *, {sql.DATE_KEY} AS date_sk FROM ({INGEST_CSV_FILES_SQL})),
{sql.scored_days("loaded")}
SELECT {sql.RISK_COLUMNS} FROM scored
"""


def gated_refresh(
    spark: SparkSession, data_dir: str, times: Sequence[datetime] = REFRESH_TIMES
) -> DataFrame:
    """Refresh one warehouse at each of ``times`` and report quality status and published totals.

    At the first default time most events are future-dated, so the gate should block publishing.
    """
    warehouse = create_empty_warehouse(spark)
    feed = ParquetFeed(dataset_path(data_dir, "event_feed"))
    results = (refresh.gated_refresh(warehouse, feed, as_of) for as_of in times)
    report_rows = [
        _refresh_report(warehouse, result)
        for result in results
        if result.quality is not None
    ]
    return create_literal_df(spark, _REFRESH_REPORT, *report_rows)


def _refresh_report(warehouse: Warehouse, result: refresh.RefreshResult) -> dict:
    alerts = warehouse.alerts.read().where(F.col("run_id") == result.quality.dq_run_id)
    published_totals = warehouse.daily_risk.read().agg(
        F.count("*").alias("published_days"),
        F.zeroifnull(F.sum("total_invites")).alias("published_invites"),
    )
    summary_row = published_totals.withColumn(
        "alerts_raised", alerts.agg(F.count("*")).scalar()
    ).first()
    return {
        "as_of": result.quality.run_timestamp,
        "rows_inserted": result.load.rows_inserted,
        **result.quality.asDict(),
        **summary_row.asDict(),
    }


GATED_REFRESH_SQL = f"""
WITH {sql.LOADED_FEED},
checked AS (
    SELECT *, unnest([TIMESTAMP '{REFRESH_TIMES[0]}', TIMESTAMP '{REFRESH_TIMES[1]}']) AS as_of
    FROM loaded
),
runs AS (
    SELECT as_of, count(*) AS total_records, count(DISTINCT date_sk) AS days,
        count(*) FILTER (event_type = 'INVITE_SENT') AS invites,
        100 - (20 * count(*) FILTER (campaign_id IS NULL)
            + 20 * count(*) FILTER (event_type NOT IN {sql.VALID_TYPES})
            + 10 * count(*) FILTER (event_timestamp > as_of)) / count(*) AS composite_score
    FROM checked GROUP BY as_of
)
SELECT as_of, IF(row_number() OVER so_far = 1, total_records, 0) AS rows_inserted, total_records,
    composite_score, IF(composite_score >= 95, 'PASS', 'FAIL') AS status,
    (composite_score < 95)::BIGINT AS alerts_raised,
    IF(max(composite_score) OVER so_far >= 95, days, 0) AS published_days,
    IF(max(composite_score) OVER so_far >= 95, invites, 0) AS published_invites
FROM runs WINDOW so_far AS (ORDER BY as_of)
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics read from the dashboard's fixed paths before and after a refresh."""
    star_tables = ("fct_agent_events", "dim_lead", "dim_campaign", "dim_agent")
    warehouse = create_sandbox_warehouse(
        spark, data_dir, "load_cursors", "stg_events", *star_tables
    )
    dashboard_dir = new_scratch_folder(spark, "dashboard")

    def snapshot_dashboard(publication_number: int) -> DataFrame:
        extract, risk = read_dashboard(dashboard_dir)
        row_counts = extract.groupBy("date_sk").count()
        daily_metrics = risk.join(row_counts, "date_sk").select(
            F.lit(publication_number).alias("publication"),
            "date_sk",
            F.col("count").alias("extract_rows"),
            *("total_invites", "z_score_acceptance", "composite_risk_score"),
        )
        return materialize(daily_metrics)

    publish_dashboard(warehouse, dashboard_dir)
    before = snapshot_dashboard(1)
    refresh_dashboard(
        warehouse, ParquetFeed(dataset_path(data_dir, "event_feed")), dashboard_dir
    )
    return before.union(snapshot_dashboard(2))


def _publication_sql(publication_number: int, events_table: str) -> str:
    return f"""(
    WITH {sql.scored_days(events_table)}
    SELECT {publication_number} AS publication, day AS date_sk,
        (SELECT count(*) FROM {events_table} WHERE date_sk = day) AS extract_rows,
        invites AS total_invites, z AS z_score_acceptance, composite_risk_score
    FROM scored
)"""


DASHBOARD_REFRESH_SQL = f"""
WITH staged AS (SELECT {sql.FIELDS} FROM stg_events UNION ALL FROM ({INGEST_INCREMENTAL_SQL})),
refreshed AS (
    SELECT date_sk, event_type FROM fct_agent_events
    UNION ALL
    SELECT {sql.DATE_KEY}, event_type FROM staged ANTI JOIN fct_agent_events USING (event_id)
)
{_publication_sql(1, "fct_agent_events")} UNION ALL {_publication_sql(2, "refreshed")}
"""
