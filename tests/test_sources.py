"""Tests for table storage, the shared directory and external data readers."""

import os
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from pennant.plans.ingest.job import ingest
from pennant.plans.quality.discovery import list_snapshots
from pennant.plans.quality.verdicts import validate_snapshot_rows
from pennant.sources.files import create_code_mapping, read_document_files
from pennant.sources.namespace import read_namespace
from pennant.sources.scratch import CHECKPOINT_DIR, get_shared_folder
from pennant.sources.tables import Table, partition_by_bucket, partition_by_date
from tests.builders import TWO_TEAM_SPEC, list_parquet_files, july, make_payload
from tests.compare import collect_sorted_rows

SCHEMA = "day date, key bigint, value string"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(
        spark,
        str(tmp_path / "table"),
        SCHEMA,
        (partition_by_date("day"), partition_by_bucket("key", 4)),
    )


def create_keyed_df(spark, day: int, num_keys: int, value: str):
    return (
        spark.range(num_keys)
        .select(lit(july(day)), "id", lit(value))
        .toDF("day", "key", "value")
    )


def test_unwritten_table_reads_as_empty(table):
    assert table.read().dtypes == [
        ("day", "date"),
        ("key", "bigint"),
        ("value", "string"),
    ]
    assert table.read().isEmpty()


def test_replacing_one_key_rewrites_one_partition_and_preserves_other_rows(
    spark, table
):
    null_date_df = create_keyed_df(spark, 1, 1, "old").withColumn("day", lit(None))
    table.append(
        create_keyed_df(spark, 1, 20, "old")
        .union(create_keyed_df(spark, 2, 20, "old"))
        .union(null_date_df)
    )
    files_before = list_parquet_files(table.path)
    for _ in range(2):
        table.replace(create_keyed_df(spark, 1, 1, "new"), on=["day", "key"])
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        ("new", 1),
        ("old", 40),
    ]
    assert len(files_before - list_parquet_files(table.path)) == 1


def test_read_partitions_of_prunes_unmatched_partitions(spark, table):
    null_date_df = create_keyed_df(spark, 1, 1, "undated").withColumn(
        "day", lit(None).cast("date")
    )
    table.append(
        create_keyed_df(spark, 1, 20, "a")
        .union(create_keyed_df(spark, 2, 20, "b"))
        .union(null_date_df)
    )
    assert set(
        collect_sorted_rows(
            table.read_partitions_of(create_keyed_df(spark, 2, 1, "")), "value"
        )
    ) == {("b",)}
    assert collect_sorted_rows(table.read_partitions_of(null_date_df), "value") == [
        ("undated",)
    ]


def test_rejects_mismatched_bucket_count(spark, table):
    table.append(create_keyed_df(spark, 1, 5, "old"))
    rebucketed = Table(
        spark,
        table.path,
        SCHEMA,
        (partition_by_date("day"), partition_by_bucket("key", 8)),
    )
    with pytest.raises(ValueError, match="bucket_of_4"):
        rebucketed.replace(create_keyed_df(spark, 1, 5, "new"), on=["day", "key"])


def test_archive_is_read_only(spark, tmp_path):
    archive_path = str(tmp_path / "archive")
    create_keyed_df(spark, 1, 2, "old").write.parquet(archive_path)
    files_before = list_parquet_files(archive_path)
    table = Table(
        spark,
        str(tmp_path / "table"),
        SCHEMA,
        (partition_by_date("day"),),
        archive_path,
    )
    table.append(create_keyed_df(spark, 2, 1, "new"))
    assert collect_sorted_rows(table.read(), "value") == [("new",), ("old",), ("old",)]
    assert list_parquet_files(archive_path) == files_before
    with pytest.raises(ValueError, match="read-only"):
        table.replace(create_keyed_df(spark, 1, 1, "new"), on=["day", "key"])


def test_task_retry_does_not_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    table = Table(spark, str(tmp_path / "table"), SCHEMA)
    table.append(
        create_keyed_df(spark, 1, 100, "a").mapInArrow(fail_first_attempt, SCHEMA)
    )
    assert collect_sorted_rows(table.read(), "key") == [(key,) for key in range(100)]


def test_failed_replace_leaves_table_unchanged(spark, table):
    table.append(create_keyed_df(spark, 1, 20, "old"))
    failing_expr = when(col("key") == 19, raise_error("made-up failure")).otherwise(
        "new"
    )
    with pytest.raises(PySparkException):
        table.replace(
            create_keyed_df(spark, 1, 20, "").withColumn("value", failing_expr),
            on=["day", "key"],
        )
    assert collect_sorted_rows(table.read(), "value") == [("old",)] * 20


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    """Return a stub SparkSession, since a JVM can have only one active SparkContext."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, chosen=[])
    context.setCheckpointDir = context.chosen.append
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {CHECKPOINT_DIR: "hdfs:///shared"})
    assert (
        [get_shared_folder(session)]
        == session.sparkContext.chosen
        == ["hdfs:///shared"]
    )


def test_shared_folder_falls_back_to_local_dir_only_in_local_mode():
    assert os.path.isdir(get_shared_folder(make_stub_session("local[2]", {})))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
            get_shared_folder(make_stub_session(master, {}))


def test_json_files_are_ingested_in_modification_time_order(spark, warehouse, tmp_path):
    partition_dir = Path(
        tmp_path, "landed", "league_id=7", "feed_id=3", "snapshot_date=2026-07-02"
    )
    partition_dir.mkdir(parents=True)
    for name, wins, modified_hour in [("a.json", 9, 8), ("b.json", 5, 7)]:
        payload_json = make_payload(1, [("Ants", wins, 1), ("Bees", 1, 1)])[
            "payload"
        ].replace(", ", ",\n")
        (partition_dir / name).write_text(payload_json)
        os.utime(
            partition_dir / name,
            (0, datetime(2026, 7, 2, modified_hour, tzinfo=UTC).timestamp()),
        )
    ingest(warehouse, read_document_files(spark, str(tmp_path / "landed")))
    ants_df = warehouse.raw.read().filter("team = 'Ants'")
    assert collect_sorted_rows(
        ants_df, "league_id", "feed_id", "snapshot_date", "wins", "landed_at"
    ) == [(7, 3, july(2), 9.0, datetime(2026, 7, 2, 8))]


def test_empty_file_is_quarantined(spark, warehouse, tmp_path):
    partition_dir = Path(
        tmp_path, "landed files", "league_id=7", "feed_id=3", "snapshot_date=2026-07-02"
    )
    partition_dir.mkdir(parents=True)
    (partition_dir / "sound.json").write_text(make_payload(1)["payload"])
    (partition_dir / "empty.json").touch()
    os.utime(
        partition_dir / "empty.json",
        (0, datetime(2026, 7, 2, 8, tzinfo=UTC).timestamp()),
    )
    assert (
        ingest(
            warehouse, read_document_files(spark, str(tmp_path / "landed files"))
        ).stored_snapshots
        == 1
    )
    rejected = collect_sorted_rows(
        warehouse.rejected_payloads.read(),
        "feed_id",
        "landed_at",
        "payload",
        "violations.rule",
    )
    assert rejected == [(3, datetime(2026, 7, 2, 8), "", ["unreadable"])]


def test_empty_files_are_listed_on_executors_for_any_filesystem(
    spark, tmp_path, monkeypatch
):
    for feed_id in range(3):
        partition_dir = Path(
            tmp_path,
            "landed 100%",
            "league_id=7",
            f"feed_id={feed_id}",
            "snapshot_date=2026-07-02",
        )
        partition_dir.mkdir(parents=True)
        for name in ("empty.json", "_SUCCESS", ".hidden", "next.json._COPYING_"):
            (partition_dir / name).touch()
            os.utime(
                partition_dir / name,
                (0, datetime(2026, 7, 2, feed_id, tzinfo=UTC).timestamp()),
            )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.landing.link./store", tmp_path.as_uri()
    )
    with monkeypatch.context() as patch:
        for name in ("inputFiles", "collect"):
            patch.setattr(
                type(spark.range(0)),
                name,
                lambda _: pytest.fail("The paths left the executors."),
            )
        payloads_df = read_document_files(spark, "viewfs://landing/store/landed 100%")
    assert collect_sorted_rows(
        payloads_df, "league_id", "feed_id", "snapshot_date", "landed_at", "payload"
    ) == [
        (7, feed_id, july(2), datetime(2026, 7, 2, feed_id), "") for feed_id in range(3)
    ]


def test_daily_tables_are_read_as_snapshots(spark):
    spark.sql("CREATE DATABASE saved_days")
    schema = "Team string, Wins int, Losses int, WinPct double"
    snapshot_df = spark.createDataFrame(
        [("Ants", 3, 1, 0.75), ("Bees", 1, 3, 0.25)], schema
    )
    tables = {
        "raw_snapshot_20260701": snapshot_df,
        "raw_snapshot_20260702": snapshot_df.select(
            snapshot_df.columns[::-1]
        ).withColumn("Note", lit("rain")),
        "raw_snapshot_20260703": snapshot_df.drop("WinPct"),
        "raw_snapshot_20260704": snapshot_df.limit(0),
        "notes": snapshot_df,
    }
    for name, df in tables.items():
        df.write.saveAsTable(f"saved_days.{name}")
    catalog_df, raw_df = read_namespace(spark, "saved_days", feed_id=1, league_id=1)
    validation_results_df = validate_snapshot_rows(
        list_snapshots(catalog_df), raw_df, TWO_TEAM_SPEC
    )
    assert collect_sorted_rows(
        validation_results_df, "snapshot_name", "total_rows", "null_issues", "status"
    ) == [
        ("raw_snapshot_20260701", 2, 0, "PASS"),
        ("raw_snapshot_20260702", 2, 0, "PASS"),
        ("raw_snapshot_20260703", 2, 2, "FAIL"),
        ("raw_snapshot_20260704", 0, 0, "FAIL"),
    ]


def test_creates_team_code_mapping_from_dict(spark):
    assert collect_sorted_rows(create_code_mapping(spark, 4, {"Ants": "ant"})) == [
        (4, "Ants", "ant")
    ]
