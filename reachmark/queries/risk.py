"""Risk scoring queries: acceptance rate drops, activity spikes and recommended limits."""

from pyspark.sql import DataFrame, SparkSession

from reachmark.operators import risk
from reachmark.plans.risk import (
    publish_agent_risk_scores,
    publish_risk_scores,
    rescore_with_staged,
    throttle_agents,
)
from reachmark.queries import shared_sql as sql
from reachmark.reports.accounts import risk_summary, score_backtest
from reachmark.schemas import AGENT
from reachmark.sources.warehouse import (
    read_table,
    read_tables,
    create_sandbox_warehouse,
)

_FACT = "fct_agent_events"

_WEEK_BEFORE = """
    PARTITION BY agent_sk ORDER BY event_date
    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING"""

_AGENT_DAYS = f"""
days AS (
    SELECT agent_sk, event_timestamp::DATE AS event_date, {sql.COUNTS}, {sql.RATES},
        invites + messages AS throughput
    FROM fct_agent_events GROUP BY 1, 2
)"""


def risk_scores_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the main daily risk table, which flags acceptance drops and recommends limits."""
    return publish_risk_scores(create_sandbox_warehouse(spark, data_dir, _FACT))


RISK_SCORES_DAILY_SQL = (
    f"WITH {sql.scored_days()} SELECT {sql.RISK_COLUMNS} FROM scored"
)


def risk_scores_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily risk scores per account, using each account's own history as its baseline."""
    return publish_agent_risk_scores(create_sandbox_warehouse(spark, data_dir, _FACT))


RISK_SCORES_BY_AGENT_SQL = f"""
WITH {sql.scored_days(series="agent_sk")}
SELECT series AS agent_sk, {sql.RISK_COLUMNS} FROM scored
"""


def risk_scores_replace_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily risk scores before and after including new and late-arriving staged events."""
    warehouse = create_sandbox_warehouse(spark, data_dir, _FACT, "stg_events")
    comparison_cols = (
        "date_sk",
        "total_invites",
        "z_score_acceptance",
        "composite_risk_score",
    )
    before = publish_risk_scores(warehouse).select(*comparison_cols)
    after = rescore_with_staged(warehouse).select(*comparison_cols)
    previous_scores = before.toDF(
        "date_sk", "previous_invites", "previous_z", "previous_score"
    )
    return after.join(previous_scores, "date_sk", "left")


RISK_SCORES_REPLACE_DAYS_SQL = f"""
WITH all_events AS (
    SELECT date_sk, event_type FROM fct_agent_events
    UNION ALL
    SELECT {sql.DATE_KEY}, event_type FROM stg_events ANTI JOIN fct_agent_events USING (event_id)
),
earlier AS (WITH {sql.scored_days()} FROM scored),
later AS (WITH {sql.scored_days("all_events")} FROM scored)
SELECT day AS date_sk, later.invites AS total_invites, later.z AS z_score_acceptance,
    later.composite_risk_score, earlier.invites AS previous_invites, earlier.z AS previous_z,
    earlier.composite_risk_score AS previous_score
FROM later LEFT JOIN earlier USING (day)
"""


def risk_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise day counts and date ranges by risk status for the dashboard's risk panel."""
    return risk_summary(risk.risk_scores(read_table(spark, data_dir, _FACT)))


RISK_STATUS_SUMMARY_SQL = f"""
WITH {sql.scored_days()}
SELECT risk_status, count(*) AS days, count(*) / (SELECT count(*) FROM scored) AS day_share,
    min(z) AS lowest_z, min(day) AS first_date_sk, max(day) AS last_date_sk
FROM scored GROUP BY risk_status
"""


def campaign_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's daily counts and rates, plus its mean daily acceptance rate."""
    counts = risk.daily_counts(read_table(spark, data_dir, _FACT), ["campaign_sk"])
    return risk.global_mean_rate(risk.daily_rates(counts), ["campaign_sk"])


CAMPAIGN_DAILY_RATES_SQL = f"""
SELECT *, avg(acceptance_rate) OVER (PARTITION BY campaign_sk) AS mean_acceptance_rate
FROM (SELECT campaign_sk, date_sk, {sql.COUNTS}, {sql.RATES} FROM fct_agent_events GROUP BY 1, 2)
"""


def acceptance_zscore_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's daily acceptance rate z-score against its previous seven days."""
    rates = risk.daily_rates(
        risk.calendar_counts(read_table(spark, data_dir, _FACT), AGENT)
    )
    acceptance_rates = rates.select("agent_sk", "event_date", "acceptance_rate")
    return risk.zscore_trailing(acceptance_rates, "acceptance_rate", AGENT)


ACCEPTANCE_ZSCORE_TRAILING_SQL = f"""
WITH {_AGENT_DAYS},
measured AS (
    SELECT agent_sk, event_date, acceptance_rate, count(acceptance_rate) OVER w AS baseline_days,
        avg(acceptance_rate) OVER w AS baseline_mean, stddev_samp(acceptance_rate) OVER w AS spread
    FROM days WINDOW w AS ({_WEEK_BEFORE})
)
SELECT * EXCLUDE (spread), round(spread, 9) AS baseline_std,
    IF(baseline_days >= 3 AND baseline_std > 0,
        round((acceptance_rate - baseline_mean) / spread, 9) + 0, NULL) AS z_score
FROM measured
"""


def agent_activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each agent-day a risk tier by how far its volume exceeds the agent's trailing mean."""
    counts = risk.calendar_counts(read_table(spark, data_dir, _FACT), AGENT)
    return risk.throughput_spike(counts, AGENT)


AGENT_ACTIVITY_SPIKES_SQL = f"""
WITH {_AGENT_DAYS},
measured AS (
    SELECT agent_sk, event_date, throughput, avg(throughput) OVER w AS baseline_mean,
        IF(count(*) OVER w >= 3 AND min(throughput) OVER w < max(throughput) OVER w,
            stddev_samp(throughput) OVER w, NULL) AS spread
    FROM days WINDOW w AS ({_WEEK_BEFORE})
)
SELECT * EXCLUDE (spread), round((throughput - baseline_mean) / spread, 9) + 0 AS z_score,
    CASE WHEN z_score > 2 THEN 85 WHEN z_score > 1 THEN 50 ELSE 15 END AS risk_score,
    CASE WHEN z_score > 2 THEN 15 WHEN z_score > 1 THEN 25 ELSE 30 END AS recommended_invite_limit,
    CASE WHEN z_score > 2 THEN 25 WHEN z_score > 1 THEN 40 ELSE 60 END AS recommended_message_limit,
    CASE WHEN z_score > 2 THEN 'CRITICAL: Activity Spike'
         WHEN z_score > 1 THEN 'WARNING: Elevated Risk' ELSE 'HEALTHY' END AS risk_status
FROM measured
"""


def risk_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest acceptance drops and activity spikes as predictors of platform sanctions."""
    return score_backtest(*read_tables(spark, data_dir, _FACT, "agent_restrictions"))


RISK_SCORE_BACKTEST_SQL = f"""
WITH {sql.scored_days(series="agent_sk", day="event_timestamp::DATE")}, {sql.SANCTION_DAYS},
signals AS (
    SELECT 'ACCEPTANCE' AS signal, series AS agent_sk, day, composite_risk_score AS risk_score
    FROM scored
    UNION ALL SELECT 'ACTIVITY', agent_sk, event_date, risk_score FROM ({AGENT_ACTIVITY_SPIKES_SQL})
)
SELECT signal, risk_score, count(*) AS agent_days, count(struck) AS struck_days,
    struck_days / agent_days AS struck_rate,
    struck_days / nullif(sum(count(struck)) OVER (PARTITION BY signal), 0) AS struck_share
FROM signals LEFT JOIN strikes USING (agent_sk, day) GROUP BY 1, 2
"""


def agent_limits_upsert(
    spark: SparkSession, data_dir: str, through_date_sk: int = 20240229
) -> DataFrame:
    """Upsert the agent dimension, capping each account's limits at its latest recommendation."""
    return throttle_agents(
        create_sandbox_warehouse(spark, data_dir, _FACT, "dim_agent"), through_date_sk
    )


AGENT_LIMITS_UPSERT_SQL = f"""
WITH {sql.scored_days(series="agent_sk")},
advice AS (
    SELECT series AS agent_sk, recommended_invite_limit AS invites_advised,
        recommended_message_limit AS messages_advised
    FROM scored WHERE invites > 0 AND day <= 20240229
    QUALIFY row_number() OVER (PARTITION BY series ORDER BY day DESC) = 1
),
merged AS (
    SELECT *, dim_agent.agent_sk IS NULL AS missing,
        least(daily_invite_limit, invites_advised) AS invite_limit,
        least(daily_message_limit, messages_advised) AS message_limit
    FROM dim_agent FULL JOIN advice USING (agent_sk)
)
SELECT agent_sk, agent_name, account_age_tier, invite_limit AS daily_invite_limit,
    message_limit AS daily_message_limit,
    CASE WHEN missing THEN 'INSERTED'
         WHEN invite_limit IS DISTINCT FROM merged.daily_invite_limit
           OR message_limit IS DISTINCT FROM merged.daily_message_limit THEN 'UPDATED'
         ELSE 'UNCHANGED' END AS outcome
FROM merged
"""
