"""Tests for tables, snapshots, exports and scratch storage."""

import csv
import random
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reachmark.schemas import EVENT, EVENT_FIELDS, INT, TEXT, schema
from reachmark.sources.exports import export_sorted_csv, read_export
from reachmark.sources.feeds import CsvFeed
from reachmark.sources.folders import Folder
from reachmark.sources.publishing import publish_parquet
from reachmark.sources.scratch import new_scratch_folder
from reachmark.sources.tables import BucketableTable, SnapshotTable, Table, UpsertTable
from reachmark.sources.warehouse import read_table, create_sandbox_warehouse
from tests.building import ts, create_df, write_parquet
from tests.comparing import collect_sorted_rows

KEY_VALUE_SCHEMA = schema(key=INT, value=TEXT)


def get_file_mtimes(path):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(path).rglob("*")
        if file.is_file()
    }


def test_create_tables_is_idempotent(spark, warehouse):
    warehouse.create_tables()
    assert warehouse.root.names() == sorted(warehouse.tables)
    warehouse.dim_agent.append(create_df(spark, warehouse.dim_agent.schema, [(1,)]))
    mtimes_before = get_file_mtimes(warehouse.root.path)
    warehouse.create_tables()
    assert get_file_mtimes(warehouse.root.path) == mtimes_before
    for name, table in warehouse.tables.items():
        table_df = read_table(spark, warehouse.root.path, name)
        assert table_df.schema == table.schema
        assert table_df.count() == (name == "dim_agent")


@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_insert_if_absent_preserves_existing_rows(spark, folder, partition_by):
    table = Table(folder, KEY_VALUE_SCHEMA, ["key"], partition_by)
    assert (
        table.insert_if_absent(create_df(spark, KEY_VALUE_SCHEMA, [(1, "first")])) == 1
    )
    assert (
        table.insert_if_absent(
            create_df(spark, KEY_VALUE_SCHEMA, [(1, "again"), (2, "new")])
        )
        == 1
    )
    assert (
        table.insert_if_absent(create_df(spark, KEY_VALUE_SCHEMA, [(2, "again")])) == 0
    )
    assert collect_sorted_rows(table.read()) == [(1, "first"), (2, "new")]


@pytest.mark.parametrize("buckets", [None, 4])
def test_uncommitted_files_from_killed_write_are_ignored(spark, folder, buckets):
    table = BucketableTable(folder, KEY_VALUE_SCHEMA, ["key"])
    if buckets:
        table.use_buckets(buckets)
    for key in (1, 2):
        task_output_dir = Path(
            folder.path, "_temporary", "0", f"task_202401010000_000{key}_m_000000"
        )
        write_parquet(
            task_output_dir / f"part-{key}_00000.c000.parquet",
            KEY_VALUE_SCHEMA,
            [(key, "killed")],
        )
        table.insert_if_absent(create_df(spark, KEY_VALUE_SCHEMA, [(key, "retried")]))
    assert collect_sorted_rows(table.read()) == [(1, "retried"), (2, "retried")]


def test_append_rejects_rows_with_missing_column(spark, folder):
    with pytest.raises(AnalysisException):
        Table(folder, KEY_VALUE_SCHEMA, ["key"]).append(
            create_df(spark, "key int", [(1,)])
        )


@pytest.mark.parametrize("partition_by", [[], ["value"]])
def test_bucketing_persists_after_catalog_entry_is_dropped(
    spark, tmp_path, partition_by
):
    def open_table():
        return BucketableTable(
            Folder(spark, tmp_path / "o'dd name"),
            KEY_VALUE_SCHEMA,
            ["key"],
            partition_by,
        )

    open_table().use_buckets(4)
    assert (
        open_table().insert_if_absent(
            create_df(spark, KEY_VALUE_SCHEMA, [(key, "a") for key in range(20)])
        )
        == 20
    )
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")
    assert (
        open_table().insert_if_absent(
            create_df(spark, KEY_VALUE_SCHEMA, [(key, "b") for key in range(30)])
        )
        == 10
    )
    assert collect_sorted_rows(open_table().read()) == [
        (key, "a" if key < 20 else "b") for key in range(30)
    ]
    open_table().use_buckets(4)
    with pytest.raises(ValueError, match="another layout"):
        open_table().use_buckets(8)


def test_failed_replace_preserves_existing_rows(spark, folder):
    table = SnapshotTable(folder, KEY_VALUE_SCHEMA, ["key"])
    table.append(create_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")]))
    failing_expr = F.when(F.col("key") == 2, F.raise_error("lost machine")).otherwise(
        "changed"
    )
    with pytest.raises(Exception, match="lost machine"):
        table.replace(table.read().withColumn("value", failing_expr))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]

    table.replace_by_key(create_df(spark, KEY_VALUE_SCHEMA, [(2, "B"), (3, "C")]))
    table.append(create_df(spark, KEY_VALUE_SCHEMA, [(4, "d")]))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "B"), (3, "C"), (4, "d")]


def test_upsert_table_keeps_highest_rank_before_and_after_compaction(spark, folder):
    table = UpsertTable(folder, KEY_VALUE_SCHEMA, ["key"], rank="value")
    for rows in ([(1, "b"), (2, "a")], [(1, "a"), (2, "c")], [(2, "c")]):
        table.append(create_df(spark, KEY_VALUE_SCHEMA, rows))
    assert collect_sorted_rows(table.read()) == [(1, "b"), (2, "c")]
    assert collect_sorted_rows(
        table.read(among=create_df(spark, "key int", [(2,)]))
    ) == [(2, "c")]
    table.compact()
    assert collect_sorted_rows(table.changes()) == [(1, "b"), (2, "c")]


def test_sandbox_warehouse_does_not_modify_source(spark, awkward_dir):
    mtimes_before = get_file_mtimes(awkward_dir)
    agents = create_sandbox_warehouse(spark, awkward_dir, "dim_agent").dim_agent
    assert agents.insert_if_absent(create_df(spark, agents.schema, [(1,), (2,)])) == 1
    assert agents.read().count() == 6
    assert agents.replace(agents.read().where("agent_sk < 3")).count() == 2
    assert get_file_mtimes(awkward_dir) == mtimes_before


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_folder(spark, "test")
    second = new_scratch_folder(spark, "test")
    assert (
        first.path.startswith(spark.conf.get("spark.checkpoint.dir"))
        and first.path != second.path
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(mock_spark, "test")


def test_csv_export_round_trips_special_characters_in_sort_order(spark, folder):
    rng = random.Random(7)

    def generate_text():
        text = "".join(rng.choices('a ,"\\#\r\n\té\0', k=rng.randrange(5)))
        return rng.choice([None, *[text] * 5])

    timestamps = [
        None,
        ts("2024-03-10 02:30:00.000001"),
        ts("1969-12-31 23:59:59"),
        ts("2024-01-01"),
    ]
    events = [
        (
            generate_text(),
            rng.choice(timestamps),
            generate_text(),
            generate_text(),
            generate_text(),
            seq,
        )
        for seq in range(2000)
    ]
    events.append((*EVENT_FIELDS[:1], None, *EVENT_FIELDS[2:], 2000))
    export_sorted_csv(create_df(spark, EVENT, [("from an earlier export",)]), folder)
    export_sorted_csv(
        create_df(spark, schema(EVENT, seq=INT), events), folder, ["seq"], 200
    )

    events.sort(key=lambda event: (event[1] or ts("9999-01-01"), event[5]))
    expected = [tuple(value or None for value in event[:5]) for event in events]
    assert collect_sorted_rows(read_export(folder)) == [
        (i, *event) for i, event in enumerate(expected, 1)
    ]

    records, files = [], sorted(Path(folder.path).rglob("*.csv"))
    for file in files:
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file, strict=True)
        assert tuple(header) == EVENT_FIELDS
        records += data_rows
    assert len(files) == 11
    assert records[0][1] == "1969-12-31 23:59:59.000000"
    assert [record[3] or None for record in records] == [event[3] for event in expected]


def test_csv_feed_reads_only_latest_export(spark, folder):
    for ids in (["removed", "kept"], ["kept", "new"]):
        export_sorted_csv(create_df(spark, EVENT, zip(ids)), folder)
    assert collect_sorted_rows(CsvFeed(folder.path).scan(spark), "event_id") == [
        ("kept",),
        ("new",),
    ]


def test_parquet_readers_see_only_last_successful_publish(spark, folder):
    for value in ("first", "second"):
        publish_parquet(
            create_df(spark, KEY_VALUE_SCHEMA, [(1, value), (2, value)]), folder
        )
    with pytest.raises(Exception, match="lost machine"):
        publish_parquet(
            spark.range(1).select(F.raise_error("lost machine").cast("int")), folder
        )
    assert collect_sorted_rows(spark.read.parquet(folder.path)) == [
        (1, "second"),
        (2, "second"),
    ]
    assert pq.read_table(folder.path)["value"].to_pylist() == ["second"] * 2
    (backup_dir,) = Path(folder.path).parent.glob("_replaced/folder/*")
    assert pq.read_table(backup_dir)["value"].to_pylist() == ["first"] * 2


def test_publish_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's")
    with pytest.raises(ValueError, match="not published"):
        publish_parquet(spark.range(1), Folder(spark, tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_only_optional_tables_may_be_missing(spark, tmp_path):
    assert read_table(spark, str(tmp_path), "campaign_costs").isEmpty()
    with pytest.raises(AnalysisException):
        read_table(spark, str(tmp_path), "dim_lead")
