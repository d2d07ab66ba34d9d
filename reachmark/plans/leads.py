"""Maintain the lead dimension and the lead journey table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmark.operators.journeys import (
    MILESTONES,
    summarize_journeys,
    lead_events,
    merge_journey_summaries,
)
from reachmark.operators.keyed import anti_join_stored, union_by_name
from reachmark.operators.versions import repair_versions, scd2_apply
from reachmark.plans.changes import logged_change, get_star_state
from reachmark.schemas import EVENT, LONG, TEXT, TIME, schema
from reachmark.sources.scratch import materialize
from reachmark.sources.tables import SnapshotTable, Table
from reachmark.sources.warehouse import Warehouse


def merge_lead_changes(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Apply segment changes to the stored lead dimension and return the updated dimension."""
    dim_lead = warehouse.dim_lead
    state = get_star_state(warehouse)
    with logged_change(warehouse, state, days=[]):
        merged = dim_lead.replace(scd2_apply(dim_lead.read(), changes, state.lead_sk))
        (state.lead_sk,) = merged.agg(
            F.greatest(F.max("lead_sk"), F.lit(state.lead_sk))
        ).first()
    return merged


def repair_lead_versions(warehouse: Warehouse) -> DataFrame:
    """Rewrite the lead dimension with contiguous histories and return the repaired versions."""
    repaired = materialize(repair_versions(warehouse.dim_lead.read()))
    warehouse.dim_lead.replace(repaired)
    return repaired.where("fault IS NOT NULL")


class JourneyTable:
    """Accumulating snapshot of each lead's milestone times, merged incrementally between rebuilds.

    A merge first writes its events to a ledger under a merge number, then applies the entries newer
    than the snapshot. No event is double-counted, even if a merge is retried or interrupted.
    The table also tracks the last processed fact key, so a merge picks up events that were loaded
    from the feed into the fact table with no merge in between.
    """

    _ROWS = schema(
        lead_id=TEXT,
        **dict.fromkeys(MILESTONES.values(), TIME),
        event_count=LONG,
        last_event_at=TIME,
        merge_no=LONG,
        last_fact=LONG,
    )
    _LEDGER = schema(EVENT, merge_no=LONG)

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.rows = SnapshotTable(
            warehouse.root / "lead_journeys", self._ROWS, ["lead_id"]
        )
        self.ledger = Table(
            warehouse.root / "lead_journey_ledger", self._LEDGER, ["event_id"]
        )

    def read(self) -> DataFrame:
        """Return the stored journeys without the watermark columns."""
        return self.rows.read().drop("merge_no", "last_fact")

    def rebuild(self) -> None:
        """Rebuild from the fact table plus any ledger events not yet loaded into it."""
        fact = self.warehouse.fact.read()
        ledger = self.ledger.read()
        journeys = self._summaries(fact, anti_join_stored(fact, ledger, ["event_id"]))
        self._store(
            journeys, _max_value(ledger, "merge_no") or 0, _max_value(fact, "event_sk")
        )

    def merge(self, staged_events: DataFrame) -> None:
        """Merge the staged events and new facts that have not been processed yet."""
        fact = self.warehouse.fact.read()
        merge_no = _max_value(self.ledger.read(), "merge_no") or 0
        entries = anti_join_stored(fact, staged_events, ["event_id"])
        if self.ledger.insert_if_absent(
            entries.withColumn("merge_no", F.lit(merge_no + 1))
        ):
            merge_no += 1

        watermarks = self.rows.read().agg(
            F.zeroifnull(F.max("merge_no")), F.max("last_fact")
        )
        applied_merge_no, last_event_sk = watermarks.first()
        new_facts = (
            fact
            if last_event_sk is None
            else fact.where(F.col("event_sk") > last_event_sk)
        )
        max_event_sk = _max_value(new_facts, "event_sk")
        ledger = self.ledger.read()
        if merge_no > applied_merge_no or max_event_sk is not None:
            unmerged_facts = anti_join_stored(ledger, new_facts, ["event_id"])
            new_summaries = self._summaries(
                unmerged_facts, ledger.where(F.col("merge_no") > applied_merge_no)
            )
            fact_watermark = last_event_sk if max_event_sk is None else max_event_sk
            self._store(
                merge_journey_summaries(self.read(), new_summaries),
                merge_no,
                fact_watermark,
            )

    def _summaries(self, facts: DataFrame, events: DataFrame) -> DataFrame:
        return summarize_journeys(
            union_by_name(lead_events(facts, self.warehouse.dim_lead.read()), events)
        )

    def _store(
        self, journeys: DataFrame, merge_no: int, last_event_sk: int | None
    ) -> None:
        watermark_cols = {
            "merge_no": F.lit(merge_no),
            "last_fact": F.lit(last_event_sk),
        }
        self.rows.replace(journeys.withColumns(watermark_cols))


def _max_value(df: DataFrame, col_name: str) -> int | None:
    return df.agg(F.max(col_name)).first()[0]
