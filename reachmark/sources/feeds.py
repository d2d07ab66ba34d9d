"""Batch and streaming readers for CSV and Parquet event feeds.

``read`` returns the five event fields plus ``reason`` and ``payload`` from ``classify``.
``stream`` returns raw rows, and ``arrived`` classifies a micro-batch of them and adds the
``arrival`` sort key. Each micro-batch includes all pending files, so the staged rows do not depend
on how a backlog is split.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reachmark.functions import csv_lines
from reachmark.functions.csv_lines import HEADER, MISSING_TOKENS
from reachmark.operators.keyed import lookup
from reachmark.operators.ordered import with_surrogate_keys
from reachmark.operators.validation import after_watermark, classify, classify_lines
from reachmark.schemas import EVENT_FEED, TEXT, schema
from reachmark.sources.scratch import materialize, new_scratch_folder

_LINE_SCHEMA = schema(line_text=TEXT)
# Broadcast the layouts of up to this many files; above that, fall back to a shuffle join.
_FILE_COUNT_THRESHOLD = 200_000


@dataclass(frozen=True)
class ParquetFeed:
    """A Parquet event feed whose row order is defined by ``feed_seq``.

    If ``delivered_until`` is set, deliveries after that date are excluded.
    """

    path: str
    delivered_until: date | None = None

    # Deduplication order: the first accepted row for each event ID is staged.
    precedence: ClassVar[tuple[str, ...]] = ("feed_seq",)

    def read(
        self,
        spark: SparkSession,
        watermark: datetime,
        lookback: timedelta = timedelta(0),
    ) -> DataFrame:
        """Read rows after the watermark. The scan skips row groups entirely before it."""
        df = spark.read.schema(EVENT_FEED).parquet(self.path)
        return self._classified(after_watermark(df, watermark, lookback))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream rows from incoming files."""
        return spark.readStream.schema(EVENT_FEED).parquet(self.path)

    def arrived(self, batch: DataFrame) -> DataFrame:
        """Classify a micro-batch, using ``feed_seq`` as the arrival order."""
        return self._classified(batch).withColumn("arrival", F.col("feed_seq"))

    def delivery_month_ends(self, spark: SparkSession) -> list[date]:
        """Return the last day of each month with deliveries, in ascending order."""
        month_ends = (
            spark.read.schema(EVENT_FEED)
            .parquet(self.path)
            .select(F.last_day("delivery_date"))
        )
        return sorted(month_end for (month_end,) in month_ends.distinct().collect())

    def _classified(self, df: DataFrame) -> DataFrame:
        if self.delivered_until is not None:
            df = df.where(F.col("delivery_date") <= self.delivered_until)
        return classify(df)


@dataclass(frozen=True)
class CsvFeed:
    """A CSV feed with one event per line, read from a file or recursively from a folder.

    Columns are mapped by each file's header, and extra columns are ignored. If a file has no header
    or ``by_header`` is false, the five columns are read in the default order. ``quoted_breaks``
    allows multiline fields; each file must then fit in a task's memory, and an unterminated quote
    corrupts the records after it.
    """

    path: str
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    by_header: bool = True
    quoted_breaks: bool = False

    # Batch loads read files in arbitrary order, so deduplication orders rows by their values.
    precedence: ClassVar[tuple[str, ...]] = (
        "event_timestamp",
        "lead_id",
        "campaign_id",
        "event_type",
    )

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read all records and parse them into the five event columns."""
        return self._parsed(self._lines(spark.read)).drop("arrival")

    def read(
        self,
        spark: SparkSession,
        watermark: datetime,
        lookback: timedelta = timedelta(0),
    ) -> DataFrame:
        """Read rows after the watermark, materializing them so a load parses the text only once."""
        return materialize(after_watermark(self.scan(spark), watermark, lookback))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream raw lines from incoming files."""
        return self._lines(spark.readStream)

    def arrived(self, batch: DataFrame) -> DataFrame:
        """Parse and classify a micro-batch, using file path order as the arrival order."""
        return materialize(self._parsed(batch))

    def _lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        raw_text = reader.schema(_LINE_SCHEMA).text(
            self.path, self.quoted_breaks, recursiveFileLookup=True
        )
        line = F.col("line_text")
        record = (
            F.explode(csv_lines.split_records(line)) if self.quoted_breaks else line
        )
        return raw_text.select(
            record.alias("line_text"),
            F.url_decode(
                F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
            ).alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
        )

    def _parsed(self, lines: DataFrame) -> DataFrame:
        # Each block is read sequentially by one task, so its generated IDs follow line order.
        arrival_order = F.struct("file", "block", F.monotonically_increasing_id())
        lines = lines.withColumn("arrival", arrival_order)
        line = F.col("line_text")
        parse_expr = None
        if self.by_header and (layouts := _find_nonstandard_layouts(lines)) is not None:
            lines = lookup(lines, layouts, ["file"]).where(
                ~line.eqNullSafe(F.col("header"))
            )
            layout = F.coalesce("layout", csv_lines.parse_header_layout(F.lit(HEADER)))
            parse_expr = csv_lines.split_by_layout(line, layout)
        classified = classify_lines(
            lines.where(csv_lines.is_record(line)), self.missing_tokens, parse_expr
        )
        return classified.drop("line_text", "file", "block", "header", "layout")


def _find_nonstandard_layouts(lines: DataFrame) -> DataFrame | None:
    """Return ``header`` and ``layout`` per nonstandard ``file``, or ``None`` if there are none."""
    headers = (
        lines.where(csv_lines.is_header(F.col("line_text")))
        .groupBy("file")
        .agg(F.min_by("line_text", "arrival").alias("header"))
        .where(F.col("header") != HEADER)
    )
    layouts = materialize(
        headers.withColumn("layout", csv_lines.parse_header_layout(F.col("header")))
    )
    if not (file_count := layouts.count()):
        return None
    return F.broadcast(layouts) if file_count <= _FILE_COUNT_THRESHOLD else layouts


Feed = CsvFeed | ParquetFeed


def land_lines(lines: DataFrame) -> CsvFeed:
    """Write a DataFrame of ``file_name`` and ``line_text`` to scratch storage as a CSV feed.

    Each file becomes a folder of part files, so large files are written and read in parallel.
    """
    landing_path = new_scratch_folder(lines.sparkSession, "landing").path
    rebalanced = lines.select("file_name", "line_text").hint("rebalance", "file_name")
    rebalanced.write.partitionBy("file_name").text(landing_path)
    return CsvFeed(landing_path, by_header=False)


def with_file_numbers(lines: DataFrame) -> DataFrame:
    """Add ``file_no``, a sequence number for each distinct ``file_name`` in sorted order."""
    file_numbers = with_surrogate_keys(
        lines.select("file_name").distinct(), "file_no", ["file_name"], 0
    )
    return lookup(lines, file_numbers, ["file_name"])


def land_in_order(lines: DataFrame, landing_path: str) -> None:
    """Append lines to ``landing_path`` as part files whose paths sort by file, then ``line_id``."""
    padded = lines.withColumn("file_no", F.format_string("%012d", "file_no"))
    sorted_lines = padded.repartitionByRange("file_no", "line_id").sortWithinPartitions(
        "file_no", "line_id"
    )
    sorted_lines.select("file_no", "line_text").write.partitionBy("file_no").mode(
        "append"
    ).text(landing_path)
