"""Helpers for building small test tables."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachmark import schemas
from reachmark.functions.csv_lines import HEADER
from reachmark.functions.times import MAX_TIMESTAMP
from reachmark.sources.feeds import CsvFeed

TABLE_SCHEMAS = {
    "event_feed": schemas.EVENT_FEED,
    "landing_lines": schemas.LANDING_LINES,
    "lead_changes": schemas.LEAD_CHANGES,
    "campaign_costs": schemas.CAMPAIGN_COSTS,
    "agent_restrictions": schemas.AGENT_RESTRICTIONS,
    "stg_events": schemas.STAGING,
    "dead_letters": schemas.DEAD_LETTERS,
    "load_runs": schemas.LOAD_RUNS,
    "load_cursors": schemas.LOAD_CURSORS,
    "fct_agent_events": schemas.FACT,
    "dim_lead": schemas.DIM_LEAD,
    "dim_campaign": schemas.DIM_CAMPAIGN,
    "dim_agent": schemas.DIM_AGENT,
}

# Seven synthetic lines: two have no lead, one has a duplicate id, and two have no valid type.
EXAMPLE_FEED = (
    "a,2024-01-01 09:00:00,L1,C1,INVITE_SENT",
    "b,2024-01-01 10:00:00,,C1,INVITE_SENT",
    "b,2024-01-01 11:00:00,L2,,INVITE_SENT",
    "c,2024-01-02 09:00:00,L1,C1,BOGUS",
    "d,2024-01-02 10:00:00,L1,C1,",
    "a,2024-01-03 09:00:00,L3,C2,MESSAGE_SENT",
    "e,2024-01-04 09:00:00,,C1,GHOSTED",
)

Rows = Iterable[Sequence | Mapping]


def ts(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


def _to_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: StructType | str, rows: Rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling omitted columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_parquet(path: Path, schema: StructType, rows: Rows) -> str:
    """Write the rows to one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)
    return str(path)


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write every table to the data folder and return its path. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def facts(*events: Mapping) -> list[dict]:
    """Build fact rows with sequential event keys; lead, campaign and agent keys default to 1."""
    return [
        {
            "event_sk": event_sk,
            "event_id": f"e{event_sk:06d}",
            "date_sk": int(event["event_timestamp"].strftime("%Y%m%d")),
            "lead_sk": 1,
            "campaign_sk": 1,
            "agent_sk": 1,
            **event,
        }
        for event_sk, event in enumerate(events, start=1)
    ]


def event(event_type: str | None, timestamp: str | datetime, **columns: object) -> dict:
    """Build an event record to pass to ``facts``."""
    timestamp = ts(timestamp) if isinstance(timestamp, str) else timestamp
    return {"event_type": event_type, "event_timestamp": timestamp, **columns}


def make_current_leads(*keys: int) -> list[tuple]:
    """Build one current ``dim_lead`` row per key, with lead id ``L<key>``."""
    return [
        (key, f"L{key}", "Unknown", ts("2020-01-01"), MAX_TIMESTAMP, True)
        for key in keys
    ]


def write_csv_feed(path: Path, *lines: str) -> CsvFeed:
    """Write the header and lines to a CSV file and return it as a feed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([HEADER, *lines, ""]), encoding="utf-8")
    return CsvFeed(str(path))
