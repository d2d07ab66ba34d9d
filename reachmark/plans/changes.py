"""Change log for the star schema, which lets downstream jobs avoid full table scans.

Each change is logged on start, with the days whose facts it may affect, and on completion, with the
maximum surrogate keys and the fact row count. Those values are recomputed from the tables only if
the log is empty or its last change did not complete.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import Row
from pyspark.sql import functions as F

from reachmark.operators.keyed import union_by_name
from reachmark.schemas import STAR_CHANGES
from reachmark.sources.literals import create_literal_df
from reachmark.sources.warehouse import Warehouse


@dataclass
class StarState:
    """Latest change number, maximum surrogate keys and fact row count of the star schema.

    ``all_staged`` indicates that every fact row was built from this warehouse's staging table.
    """

    change_no: int
    event_sk: int
    lead_sk: int
    campaign_sk: int
    facts: int
    all_staged: bool


def get_star_state(warehouse: Warehouse, measure: bool = False) -> StarState:
    """Return the logged state, or recompute it if it is unknown or ``measure`` is set.

    The maximum keys include the fact table's foreign keys, so that a new dimension row never reuses
    a key referenced by an orphaned fact.
    """
    last_entry = (
        warehouse.star_changes.changes()
        .orderBy(F.desc("change_no"), F.desc("finished"))
        .first()
    )
    if last_entry is not None and last_entry.finished and not measure:
        return StarState(
            **{name: last_entry[name] for name in StarState.__annotations__}
        )
    tables = warehouse.fact, warehouse.dim_lead, warehouse.dim_campaign
    max_key_exprs = [
        f"greatest(max({key}), 0)" for key in ("event_sk", "lead_sk", "campaign_sk")
    ]
    combined = union_by_name(*(table.read() for table in tables))
    *max_keys, fact_count = combined.selectExpr(
        *max_key_exprs, "count(event_sk)"
    ).first()
    return StarState(
        0 if last_entry is None else last_entry.change_no,
        *max_keys,
        fact_count,
        all_staged=not fact_count,
    )


@contextmanager
def logged_change(
    warehouse: Warehouse, state: StarState, days: Sequence[int]
) -> Iterator[None]:
    """Log the start and completion of a star schema write. The caller must update ``state``."""

    def append_entry(finished: bool) -> None:
        entry = {**asdict(state), "finished": finished, "days": list(days)}
        warehouse.star_changes.append(
            create_literal_df(warehouse.spark, STAR_CHANGES, entry)
        )

    state.change_no += 1
    append_entry(finished=False)
    yield
    append_entry(finished=True)


def get_changes_since(warehouse: Warehouse, change_no: int) -> Row:
    """Return the latest change number and the ``days`` affected by changes after ``change_no``."""
    new_changes = warehouse.star_changes.changes().where(F.col("change_no") > change_no)
    last_change_no = F.coalesce(F.max("change_no"), F.lit(change_no)).alias("change_no")
    days = new_changes.select("change_no", F.explode_outer("days").alias("day"))
    return days.agg(last_change_no, F.collect_set("day").alias("days")).first()
