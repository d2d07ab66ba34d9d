"""Load cursor table storing each feed's watermark, the latest accepted event timestamp."""

from datetime import datetime

from pyspark.sql import functions as F

from reachmark.functions.times import EPOCH, utc_now
from reachmark.schemas import LOAD_CURSORS
from reachmark.sources.folders import Folder
from reachmark.sources.literals import create_literal_df
from reachmark.sources.tables import UpsertTable


class CursorTable(UpsertTable):
    """Upsert table that keeps the highest watermark per feed, so watermarks never decrease."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder, LOAD_CURSORS, ["feed_name"], rank="last_watermark")

    def watermark(self, feed_name: str) -> datetime:
        """Return the feed's current watermark, or the epoch if none has been recorded."""
        feed_changes = self.changes().where(F.col("feed_name") == feed_name)
        latest = feed_changes.orderBy(F.desc("last_watermark")).first()
        return EPOCH if latest is None else latest.last_watermark

    def advance_watermark(
        self, feed_name: str, watermark: datetime, latest: datetime | None
    ) -> None:
        """Store a load's ``latest`` accepted timestamp if it is after the current ``watermark``."""
        if latest is not None and latest > watermark:
            row = {
                "feed_name": feed_name,
                "last_watermark": latest,
                "updated_at": utc_now(),
            }
            self.append(create_literal_df(self.folder.spark, self.schema, row))
