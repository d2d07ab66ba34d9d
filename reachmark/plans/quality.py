"""Record data quality scores, quarantine failing facts and write alerts."""

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from reachmark.functions.times import timestamp_literal
from reachmark.operators.alerts import breach_alerts, crash_alerts
from reachmark.operators.quality import (
    FAIL,
    dq_composite,
    find_failing_facts,
    count_violations,
    run_quality,
)
from reachmark.schemas import INT, QUALITY_HISTORY, QUALITY_SCORES, schema
from reachmark.sources.literals import create_literal_df
from reachmark.sources.tables import SnapshotTable
from reachmark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def check_quality(
    warehouse: Warehouse, as_of: datetime, rounded: bool = False
) -> Row | None:
    """Score the full fact table, append the result to the quality history and return it.

    A FAIL status also writes an alert. Returns ``None`` if the fact table is empty. See
    ``dq_composite`` for ``rounded``.
    """
    warehouse.quality_history.create()
    fact = warehouse.fact.read()
    leads = warehouse.dim_lead.read()
    scores = run_quality(fact, leads, as_of, rounded=rounded).first()
    if scores is None:
        log.warning("The fact table is empty, so there is no quality to score")
        return None

    result = Row(dq_run_id=str(uuid.uuid4()), run_timestamp=as_of, **scores.asDict())
    history_row = create_literal_df(warehouse.spark, QUALITY_HISTORY, result.asDict())
    warehouse.quality_history.append(history_row)
    if result.status == FAIL:
        warehouse.alerts.append(breach_alerts(history_row))
    level = logging.ERROR if result.status == FAIL else logging.INFO
    context = {"correlation_id": result.dq_run_id}
    log.log(
        level,
        "Quality %s at %.2f",
        result.status,
        result.composite_score,
        extra=context,
    )
    return result


def record_daily_quality(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Upsert each event date's quality scores into the daily history.

    Returns the history with the previous day's composite score. That column is derived at read
    time so that late-arriving data cannot leave a stale value on the following day.
    """
    history_schema = schema(schema(date_sk=INT), QUALITY_SCORES)
    history_table = SnapshotTable(
        warehouse.root / "dq_daily_history", history_schema, ["date_sk"]
    )
    scores = run_quality(
        warehouse.fact.read(), warehouse.dim_lead.read(), as_of, by=["date_sk"]
    )
    history = history_table.replace_by_key(scores)
    previous_composite = F.lag("composite_score").over(Window.orderBy("date_sk"))
    return history.withColumn("previous_composite", previous_composite)


def quarantine_facts(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Overwrite the quarantine table with the facts that currently fail a check and return it."""
    failing_facts = find_failing_facts(
        warehouse.fact.read(), warehouse.dim_lead.read(), as_of
    )
    return warehouse.publish("dq_quarantine", failing_facts)


def collect_alerts(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Insert missing alerts for failed loads and daily quality breaches, and return all alerts.

    Daily scores use row-level checks only. Duplicate IDs are covered by the scorecard.
    """
    fact = warehouse.fact.read()
    leads = warehouse.dim_lead.read()
    group_cols = ["date_sk"]
    daily_scores = dq_composite(
        count_violations(fact, leads, as_of, group_cols, uniqueness=False), group_cols
    )
    breaches = breach_alerts(
        daily_scores, F.concat(F.lit("dq-"), F.col("date_sk")), timestamp_literal(as_of)
    )
    warehouse.alerts.insert_if_absent(
        crash_alerts(warehouse.runs.read()).unionByName(breaches)
    )
    return warehouse.alerts.read()
