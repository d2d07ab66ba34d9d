"""Streaming account monitoring: risk scores and alerts for exceeded daily limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmark.functions.events import COUNT_COLUMNS, INVITE, MESSAGE, is_event_type
from reachmark.operators.ordered import with_row_number
from reachmark.operators.risk import daily_counts, recent_days_window, score_days
from reachmark.operators.skew import find_hot_keys
from reachmark.schemas import AGENT, DOUBLE, INT, LONG, TEXT, TIME, schema
from reachmark.sources.folders import Folder
from reachmark.sources.tables import Table
from reachmark.streaming.job import StreamJob, collect_distinct_days
from reachmark.streaming.sinks import AppendSink, UpsertSink

AGENT_DAY = schema(agent_sk=LONG, date_sk=INT)


class RiskStream(StreamJob):
    """Maintain each agent's daily risk score from a stream of facts.

    A late-arriving fact affects its own day and the rolling mean of the next six days. Only those
    days are upserted.
    """

    output_mode = "update"

    _SCORES = schema(
        AGENT_DAY,
        total_invites=LONG,
        total_accepts=LONG,
        z_score_acceptance=DOUBLE,
        composite_risk_score=INT,
        recommended_invite_limit=INT,
        recommended_message_limit=INT,
    )

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        counts_schema = schema(AGENT_DAY, **dict.fromkeys(COUNT_COLUMNS, LONG))
        self.counts = UpsertSink(folder / "counts", counts_schema, AGENT_DAY.names)
        self.scores = UpsertSink(folder / "scores", self._SCORES, AGENT_DAY.names)

    def plan(self, source_df: DataFrame) -> DataFrame:
        return daily_counts(source_df, AGENT)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.write(batch_df, batch_id)
        updated_agents_df = self.counts.written_by(batch_id).select(*AGENT)
        scored_df = score_days(self.counts.versions(among=updated_agents_df), AGENT)
        is_changed = F.max("batch_id").over(recent_days_window(AGENT)) == batch_id
        affected_df = scored_df.withColumn("changed", is_changed).where("changed")
        column_renames = {"invites": "total_invites", "accepts": "total_accepts"}
        self.scores.write(affected_df.withColumnsRenamed(column_renames), batch_id)

    def result(self) -> DataFrame:
        return self.scores.read()


class CapAlertStream(StreamJob):
    """Emit one alert per agent, day and event type for the fact that exceeded the daily limit.

    Facts are counted in ``event_sk`` order. Limits are reloaded from ``agents`` for every batch; if
    a limit is lowered below the number already sent, the next fact triggers the alert.
    """

    _TALLY = schema(AGENT_DAY, event_type=TEXT)

    def __init__(self, folder: Folder, agents: Table) -> None:
        super().__init__(folder)
        self.agents = agents
        key_cols = self._TALLY.names
        # ``breach_no`` is the position, within its day, of the fact that triggered the alert.
        tally_schema = schema(
            self._TALLY, sent_before=LONG, sent=LONG, daily_limit=INT, breach_no=LONG
        )
        alert_schema = schema(
            self._TALLY, daily_limit=INT, event_id=TEXT, event_timestamp=TIME
        )
        self.tallies = UpsertSink(folder / "tallies", tally_schema, key_cols)
        self.alerts = AppendSink(folder / "alerts", alert_schema, key_cols)

    def plan(self, source_df: DataFrame) -> DataFrame:
        return source_df.where(is_event_type(INVITE, MESSAGE)).drop(
            "lead_sk", "campaign_sk"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        key_cols = self._TALLY.names
        self.tallies.write(self._tallied(batch_df, batch_id), batch_id)

        breaches_df = self.tallies.written_by(batch_id).where("breach_no > sent_before")
        hot_keys = find_hot_keys(batch_df, "agent_sk")
        candidates_df = hot_keys.lookup(
            batch_df, breaches_df, "event_sk", "inner", ["date_sk", "event_type"]
        )
        numbered_df = with_row_number(candidates_df, "place", key_cols, ["event_sk"])
        self.alerts.write(
            numbered_df.where("sent_before + place = breach_no"), batch_id
        )

    def _tallied(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        key_cols = self._TALLY.names
        prior_filter = (F.col("batch_id") < batch_id) & F.col("date_sk").isin(
            collect_distinct_days(batch_df, "date_sk")
        )
        stored_df = self.tallies.versions(prior_filter)
        prior_counts_df = stored_df.selectExpr(
            *key_cols, "sent AS sent_before", "breach_no"
        )
        daily_limit = F.when(
            is_event_type(INVITE), F.col("daily_invite_limit")
        ).otherwise(F.col("daily_message_limit"))
        exceeds_limit = F.expr("0 <= daily_limit AND daily_limit < sent")
        breach_no = F.when(exceeds_limit, F.greatest("daily_limit", "sent_before") + 1)
        return (
            batch_df.groupBy(*key_cols)
            .count()
            .join(prior_counts_df, key_cols, "left")
            .join(self.agents.read(), AGENT, "left")
            .fillna(0, ["sent_before"])
            .withColumns(
                {
                    "sent": F.col("sent_before") + F.col("count"),
                    "daily_limit": daily_limit,
                }
            )
            .withColumn("breach_no", F.coalesce("breach_no", breach_no))
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
