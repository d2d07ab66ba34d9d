"""Export events as time-ordered CSV files in the ingestion format."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmark.functions.csv_lines import CSV_DIALECT
from reachmark.functions.values import null_if_empty
from reachmark.operators.ordered import with_input_row_number
from reachmark.schemas import EVENT, EVENT_FIELDS, TEXT
from reachmark.sources.folders import Folder
from reachmark.sources.publishing import publish_folders

CSV_FORMAT = {
    **CSV_DIALECT,
    "header": "true",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Part file names use a five-digit task number, so larger exports write multiple files per task.
_MAX_TASKS = 100_000


def export_sorted_csv(
    events: DataFrame,
    folder: Folder,
    tie_breakers: Sequence[str] = ("event_id",),
    records_per_file: int = 400_000,
) -> None:
    """Overwrite the export in ``folder`` with events sorted by timestamp, nulls last.

    Each file has a header and about ``records_per_file`` records. Reading the files in name order
    preserves the global sort order.
    """
    num_partitions = min(
        max(math.ceil(events.count() / records_per_file), 1), _MAX_TASKS
    )
    order_cols = [F.asc_nulls_last("event_timestamp"), *tie_breakers]
    string_cols = {
        field.name: null_if_empty(field.name)
        for field in EVENT
        if field.dataType == TEXT
    }
    sorted_events = events.repartitionByRange(
        num_partitions, *order_cols
    ).sortWithinPartitions(*order_cols)
    writer = (
        sorted_events.withColumns(string_cols)
        .select(*EVENT_FIELDS)
        .write.options(**CSV_FORMAT)
    )
    publish_folders(
        {folder: writer.option("maxRecordsPerFile", 2 * records_per_file).csv}
    )


def read_export(folder: Folder) -> DataFrame:
    """Read the export in ``folder``, adding ``record_no`` as the row number across all files."""
    reader = folder.spark.read.schema(EVENT).options(**CSV_FORMAT, multiLine="true")
    records = reader.csv(folder.path)
    return with_input_row_number(
        records, "record_no", part=F.col("_metadata.file_name")
    )
