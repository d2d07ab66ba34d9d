"""Model queries: response prediction, account activity baselines and safe sending limits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reachmark.functions.times import to_day
from reachmark.models import baselines, conversion, outliers
from reachmark.models.clusters import cluster_agents
from reachmark.models.effects import fit_acceptance_effects
from reachmark.models.forecast import forecast_acceptances
from reachmark.models.limits import estimate_safe_limits
from reachmark.models.reply_chance import estimate_reply_probabilities
from reachmark.queries import shared_sql as sql
from reachmark.sources.scratch import materialize, new_scratch_folder
from reachmark.sources.warehouse import create_empty_warehouse, read_table, read_tables

# Leave a one-week gap after training so every training label is known before scoring starts.
TRAIN_BEFORE = date(2024, 2, 1)
SCORED_DAYS = (date(2024, 2, 8), date(2024, 2, 21))
FORECAST_START = date(2024, 2, 22)

_FACT = "fct_agent_events"


def _train_and_score(examples: DataFrame) -> DataFrame:
    examples = materialize(examples)
    touch_date = to_day("touched_at")
    model_dir = new_scratch_folder(examples.sparkSession, "model")
    conversion.train(examples.where(touch_date < TRAIN_BEFORE), model_dir)
    return conversion.predict(
        examples.where(touch_date.between(*SCORED_DAYS)), model_dir
    )


def _labels_sql(touch_state: str, response_state: str) -> str:
    touch_time_col = f"{touch_state.lower()}_at"
    label_col = response_state.lower()
    return f"""
WITH {sql.LEAD_EVENTS},
touches AS (
    SELECT lead_id, min(event_timestamp) AS {touch_time_col} FROM lead_events
    WHERE state = '{touch_state}' GROUP BY lead_id
)
SELECT lead_id, {touch_time_col}, bool_or(state = '{response_state}') AS {label_col}
FROM touches JOIN lead_events USING (lead_id)
WHERE {touch_time_col}::DATE BETWEEN '{SCORED_DAYS[0]}' AND '{SCORED_DAYS[1]}'
    AND event_timestamp BETWEEN {touch_time_col} AND {touch_time_col} + INTERVAL 168 HOUR
GROUP BY 1, 2
"""


def acceptance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict acceptance probability for held-out invites to prioritise leads within the limit."""
    examples = conversion.invite_examples(
        *read_tables(spark, data_dir, _FACT, "dim_lead")
    )
    return _train_and_score(examples).toDF(
        "lead_id", "invited_at", "accepted", "probability"
    )


ACCEPTANCE_MODEL_SQL = _labels_sql("INVITED", "ACCEPTED")


def reply_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict reply probability for held-out first messages to flag likely ghosting early."""
    examples = conversion.message_examples(
        *read_tables(spark, data_dir, _FACT, "dim_lead")
    )
    return _train_and_score(examples).toDF(
        "lead_id", "messaged_at", "replied", "probability"
    )


REPLY_MODEL_SQL = _labels_sql("MESSAGED", "REPLIED")


def acceptance_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast one week of acceptances per campaign for message capacity planning."""
    return forecast_acceptances(read_table(spark, data_dir, _FACT), start)


ACCEPTANCE_FORECAST_SQL = f"""
WITH accepted AS (
    SELECT campaign_sk, event_timestamp::DATE AS day,
        DATE '{FORECAST_START}' + unnest([0, 1, 2, 3, 4, 5, 6]) AS forecast_date
    FROM fct_agent_events WHERE event_type = 'INVITE_ACCEPTED' AND campaign_sk IS NOT NULL
)
SELECT campaign_sk, forecast_date, count(*) FILTER (day = forecast_date) AS actual,
    count(*) FILTER (day = forecast_date - 7) AS last_week
FROM accepted GROUP BY 1, 2 HAVING min(day) < DATE '{FORECAST_START}'
"""


def lifecycle_reply_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of an eventual reply for each campaign and lead state."""
    return estimate_reply_probabilities(
        *read_tables(spark, data_dir, _FACT, "dim_lead")
    )


LIFECYCLE_REPLY_CHANCE_SQL = f"""
WITH {sql.LEAD_EVENTS}
SELECT campaign_sk, state AS lead_state, count(*) AS visits
FROM lead_events WHERE state IS NOT NULL GROUP BY 1, 2
"""


def agent_campaign_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit account and campaign effects on acceptance rate, each controlling for the other."""
    return fit_acceptance_effects(read_table(spark, data_dir, _FACT))


AGENT_CAMPAIGN_EFFECTS_SQL = f"""
WITH RECURSIVE pairs AS (
    SELECT agent_sk, campaign_sk, {sql.COUNTS} FROM fct_agent_events
    WHERE campaign_sk IS NOT NULL GROUP BY 1, 2 HAVING invites > 0
),
steps AS (
    SELECT 0 AS step, agent_sk, campaign_sk, invites, accepts,
        sum(accepts) OVER () / sum(invites) OVER () AS rate, 1::DOUBLE AS factor
    FROM pairs
    UNION ALL
    SELECT step + 1, agent_sk, campaign_sk, invites, accepts, rate,
        (sum(accepts) OVER own + 1) / (1 + rate * sum(invites * factor) OVER own)
    FROM steps WHERE step < 20 WINDOW own AS (PARTITION BY IF(step % 2 = 0, agent_sk, campaign_sk))
)
SELECT IF(step = 19, 'AGENT', 'CAMPAIGN') AS kind,
    IF(step = 19, agent_sk, campaign_sk) AS entity_sk,
    sum(invites)::BIGINT AS invites, sum(accepts)::BIGINT AS accepts, any_value(factor) AS factor
FROM steps WHERE step >= 19 GROUP BY 1, 2
"""


def robust_activity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each agent's baseline daily volume, sigma-clipping to avoid outlier masking."""
    return baselines.robust_baseline(read_table(spark, data_dir, _FACT))


ROBUST_ACTIVITY_BASELINE_SQL = """
WITH RECURSIVE days AS (
    SELECT agent_sk, count(*) AS sent FROM fct_agent_events
    WHERE event_type IN ('INVITE_SENT', 'MESSAGE_SENT') GROUP BY agent_sk, date_sk
),
clipping AS (
    SELECT agent_sk, count(*) AS active_days, 0 AS cuts, list(sent) AS kept FROM days GROUP BY 1
    UNION ALL
    SELECT agent_sk, active_days, cuts + 1, clipped FROM (
        SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS spread,
            [x FOR x IN kept IF round((x - mean) / spread, 9) <= 2] AS clipped
        FROM clipping WHERE len(kept) >= 3 AND list_min(kept) < list_max(kept)
    ) WHERE len(clipped) < len(kept)
)
SELECT agent_sk, active_days, active_days - len(kept) AS removed_days, cuts AS rounds,
    list_avg(kept) AS baseline_mean, list_max(kept) AS baseline_max,
    list_stddev_samp(kept) AS baseline_std
FROM clipping QUALIFY cuts = max(cuts) OVER (PARTITION BY agent_sk)
"""


def risk_deviation_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agent's critical-day counts under fitted and fixed (0.15) standard deviation."""
    return baselines.fit_deviations(read_table(spark, data_dir, _FACT))


RISK_DEVIATION_FIT_SQL = f"""
WITH {sql.scored_days(series="agent_sk")},
residuals AS (
    SELECT series AS agent_sk, z, acceptance_rate - mean AS residual FROM scored WHERE invites > 0
),
agents AS (
    SELECT agent_sk, count(*) AS rated_days, rated_days < 7 AS pooled, round(sqrt(
        IF(pooled, (SELECT avg(residual * residual) FROM residuals), avg(residual * residual))
    ), 9) AS fitted_std
    FROM residuals GROUP BY agent_sk
)
SELECT agent_sk, rated_days, pooled, fitted_std, count(*) FILTER (z < -2) AS critical_fixed,
    count(*) FILTER (round(residual / nullif(fitted_std, 0), 9) < -2) AS critical_fitted
FROM agents JOIN residuals USING (agent_sk) GROUP BY ALL
"""


def agent_day_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and persist a fleet-wide activity model, then score each agent-day against it."""
    vectors = outliers.activity_vectors(read_table(spark, data_dir, _FACT))
    model = create_empty_warehouse(spark).publish(
        "activity_model", outliers.fit_activity(vectors)
    )
    return outliers.score_activity(vectors, model)


def agent_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into four behaviour profiles, used as peer groups for account health."""
    return cluster_agents(read_table(spark, data_dir, _FACT))


AGENT_BEHAVIOR_CLUSTERS_SQL = f"""
WITH agents AS (
    SELECT agent_sk, {sql.COUNTS},
        count(DISTINCT date_sk) FILTER (event_type = 'INVITE_SENT') AS inviting_days
    FROM fct_agent_events GROUP BY agent_sk
)
SELECT agent_sk, ln(invites / inviting_days) AS log_pace,
    least(accepts / invites, 1) AS accept_ratio, least(replies / invites, 1) AS reply_ratio
FROM agents WHERE invites > 0
"""


def safe_limit_tuning(
    spark: SparkSession, data_dir: str, tolerance: float = 0.1
) -> DataFrame:
    """Estimate each account's highest safe daily limits from volumes it has sent repeatedly."""
    tables = read_tables(spark, data_dir, _FACT, "dim_agent", "agent_restrictions")
    return estimate_safe_limits(*tables, tolerance)


def _limit_sql(action: str, fallback_limit: int) -> str:
    """Build the subquery for each agent's safe ``action`` limit, testing every observed volume."""
    return f"""(
    WITH trials AS (
        SELECT agent_sk, volume::INT AS volume, count(*) AS days,
            (count(*) FILTER (harm) + 0.5::DOUBLE) / (days + 1) AS risk
        FROM (SELECT DISTINCT agent_sk, {action}s AS volume FROM followed WHERE volume > 0)
        JOIN followed USING (agent_sk) WHERE {action}s BETWEEN volume AND 1.5 * volume
        GROUP BY 1, 2
    ),
    harmful AS (SELECT agent_sk, max({action}s) AS harmed FROM followed WHERE harm GROUP BY 1),
    proven AS (
        SELECT * FROM trials WHERE round(risk, 9) <= 0.1
        QUALIFY volume = max(volume) OVER (PARTITION BY agent_sk)
    )
    SELECT agent_sk, daily_{action}_limit,
        CASE basis WHEN 'PAUSED' THEN 0 WHEN 'LEARNED' THEN volume
            WHEN 'CAUTIOUS' THEN least(present, {fallback_limit}) ELSE present END AS safe_{action}_limit,
        basis AS {action}_basis, days AS {action}_evidence_days, risk AS {action}_harm_risk
    FROM (
        SELECT *, coalesce(daily_{action}_limit, {fallback_limit}) AS present,
            CASE WHEN present <= 0 THEN 'PAUSED'
                WHEN volume >= present OR harmed > volume THEN 'LEARNED'
                WHEN volume IS NULL AND harmed > 0 THEN 'CAUTIOUS' ELSE 'STORED' END AS basis
        FROM agents LEFT JOIN proven USING (agent_sk) LEFT JOIN harmful USING (agent_sk)
    )
)"""


SAFE_LIMIT_TUNING_SQL = f"""
WITH sent AS (
    SELECT agent_sk, event_timestamp::DATE AS day, {sql.COUNTS} FROM fct_agent_events GROUP BY 1, 2
),
usual AS (SELECT agent_sk, sum(accepts) / nullif(sum(invites), 0) AS rate FROM sent GROUP BY 1),
agents AS (SELECT * FROM usual FULL JOIN dim_agent USING (agent_sk)),
slumps AS (
    SELECT sent.agent_sk, sent.day, sent.invites, sent.messages, sum(later.invites) * rate AS due,
        round((due - sum(later.accepts)) / nullif(sqrt(due), 0), 9) > 2 AS slump
    FROM sent JOIN usual USING (agent_sk)
    LEFT JOIN sent later ON later.agent_sk = sent.agent_sk AND later.day - sent.day BETWEEN 1 AND 3
    GROUP BY sent.agent_sk, sent.day, sent.invites, sent.messages, rate
), {sql.SANCTION_DAYS},
followed AS (SELECT *, slump OR struck AS harm FROM slumps LEFT JOIN strikes USING (agent_sk, day))
SELECT * FROM (SELECT agent_sk, account_age_tier FROM agents)
JOIN {_limit_sql("invite", 15)} USING (agent_sk)
JOIN {_limit_sql("message", 25)} USING (agent_sk)
"""
