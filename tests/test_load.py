"""Test load jobs across multiple runs: idempotency, validation failures, corrections and crash recovery."""

import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pennant.plans.ingest.job import ingest
from pennant.plans.load import daily, jobs
from pennant.plans.load.corrections import get_change_log_table, merge_corrections
from pennant.plans.load.deduplicate import deduplicate
from pennant.plans.load.jobs import load_full, load_incremental, load_pending_snapshots
from pennant.plans.load.publish import read_published
from pennant.plans.quality import verdicts
from pennant.plans.quality.log import append_to_log
from pennant.schemas import HISTORY_SCHEMA, PAYLOADS_SCHEMA
from pennant.session import BUCKET_FEEDS, GROUP_ROWS, session_settings
from pennant.sources.warehouse import Warehouse
from tests.builders import (
    NEXT_RUN_TIME,
    REVISED_RECORDS,
    RUN_TIME,
    INCOMPLETE_RECORDS,
    VALID_RECORDS,
    TWO_TEAM_SPEC,
    list_parquet_files,
    make_df,
    make_history_row,
    july_hour,
    july,
    make_snapshot_name,
    make_payload,
    write_raw_snapshots,
    build_raw_rows,
)
from tests.compare import collect_sorted_rows

MIXED_SNAPSHOTS = {
    (1, make_snapshot_name(1)): VALID_RECORDS,
    (1, make_snapshot_name(2)): INCOMPLETE_RECORDS,
    (1, make_snapshot_name(3)): [],
    (2, make_snapshot_name(1)): VALID_RECORDS,
}


def count_rows_by_feed_and_day(warehouse: Warehouse) -> dict[tuple[int, int], int]:
    """Return history row counts keyed by (feed ID, day of July)."""
    rows = collect_sorted_rows(warehouse.history.read(), "feed_id", "snapshot_date")
    return Counter((feed, snapshot_date.day) for feed, snapshot_date in rows)


@pytest.mark.parametrize("load", [load_full, load_incremental])
def test_load_without_snapshots_succeeds_and_writes_no_history(warehouse, load):
    assert load(warehouse, RUN_TIME).inserted_rows == 0
    assert not os.path.exists(warehouse.history.path)


@pytest.mark.parametrize("load", [load_full, load_incremental])
def test_validation_failure_is_logged_and_blocks_only_affected_feed(warehouse, load):
    write_raw_snapshots(warehouse, MIXED_SNAPSHOTS)
    report = load(warehouse, RUN_TIME)
    assert (report.inserted_rows, collect_sorted_rows(report.failed_feeds)) == (
        2,
        [(1, 2)],
    )
    assert collect_sorted_rows(warehouse.failures.read()) == [(RUN_TIME, "load", 1, 2)]
    assert collect_sorted_rows(warehouse.log.read(), "status") == [
        ("FAIL",),
        ("FAIL",),
        ("PASS",),
        ("PASS",),
    ]
    assert count_rows_by_feed_and_day(warehouse) == {(2, 1): 2}


def test_incremental_load_is_idempotent_and_loads_late_arriving_snapshots(warehouse):
    write_raw_snapshots(warehouse, {(1, make_snapshot_name(5)): VALID_RECORDS})
    load_incremental(warehouse, RUN_TIME)
    files_before = list_parquet_files(warehouse.root)
    assert load_incremental(warehouse, RUN_TIME).inserted_rows == 0
    assert list_parquet_files(warehouse.root) == files_before

    history_files_before = list_parquet_files(warehouse.history.path)
    write_raw_snapshots(
        warehouse,
        {
            (1, make_snapshot_name(2)): VALID_RECORDS,
            (1, make_snapshot_name(5)): REVISED_RECORDS,
        },
    )
    load_incremental(warehouse, NEXT_RUN_TIME)
    assert count_rows_by_feed_and_day(warehouse) == {(1, 2): 2, (1, 5): 2}
    assert history_files_before < list_parquet_files(warehouse.history.path)
    assert collect_sorted_rows(warehouse.log.read(), "validated_at") == [
        (RUN_TIME,),
        (NEXT_RUN_TIME,),
    ]


def test_only_full_load_revalidates_repaired_snapshots(warehouse):
    write_raw_snapshots(
        warehouse,
        {
            (1, make_snapshot_name(1)): VALID_RECORDS,
            (1, make_snapshot_name(2)): INCOMPLETE_RECORDS,
        },
    )
    load_incremental(warehouse, RUN_TIME, skip_failures=True)
    write_raw_snapshots(warehouse, {(1, make_snapshot_name(2)): VALID_RECORDS})
    assert load_incremental(warehouse, NEXT_RUN_TIME).inserted_rows == 0
    assert load_full(warehouse, NEXT_RUN_TIME).inserted_rows == 2
    assert load_full(warehouse, NEXT_RUN_TIME).inserted_rows == 0
    assert count_rows_by_feed_and_day(warehouse) == {(1, 1): 2, (1, 2): 2}
    assert (
        collect_sorted_rows(warehouse.log.read(), "status", "validated_at")
        == [("PASS", NEXT_RUN_TIME)] * 2
    )


def test_restart_loads_logged_snapshot_once_even_if_it_has_grown(
    warehouse, at_any_scale
):
    write_raw_snapshots(warehouse, MIXED_SNAPSHOTS)
    append_to_log(warehouse, RUN_TIME)
    write_raw_snapshots(warehouse, {(2, make_snapshot_name(1)): VALID_RECORDS * 10})
    assert [load_pending_snapshots(warehouse, NEXT_RUN_TIME) for _ in range(2)] == [
        22,
        0,
    ]
    assert count_rows_by_feed_and_day(warehouse) == {(1, 1): 2, (2, 1): 20}
    assert warehouse.log.read().count() == 4


def test_large_snapshot_is_written_by_multiple_tasks_without_rewriting_files(
    spark, warehouse
):
    write_raw_snapshots(
        warehouse,
        {(feed, make_snapshot_name(1)): VALID_RECORDS for feed in range(1, 9)},
    )
    load_incremental(warehouse, RUN_TIME)
    files_before = list_parquet_files(warehouse.history.path)
    write_raw_snapshots(warehouse, {(9, make_snapshot_name(1)): VALID_RECORDS})
    append_to_log(warehouse, RUN_TIME)
    warehouse.raw.append(
        make_df(
            spark,
            warehouse.raw.schema,
            build_raw_rows(make_snapshot_name(1), VALID_RECORDS * 99, feed_id=9),
        )
    )
    small_task_settings = {
        GROUP_ROWS: "8",
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    with session_settings(spark, small_task_settings):
        assert load_pending_snapshots(warehouse, NEXT_RUN_TIME) == 200
    new_files = list_parquet_files(warehouse.history.path) - files_before
    assert files_before < list_parquet_files(warehouse.history.path)
    assert len(new_files) > 1 == len({file.parent for file in new_files})


def test_partitions_hold_complete_snapshots_so_partial_commit_is_recoverable(
    spark, warehouse
):
    snapshots = {
        (feed, make_snapshot_name(day)): VALID_RECORDS
        for feed in range(10)
        for day in (1, 2)
    }
    write_raw_snapshots(warehouse, snapshots)
    small_file_settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "1",
    }
    with session_settings(spark, small_file_settings):
        load_incremental(warehouse, RUN_TIME)
    partition_dirs = sorted(
        {file.parent for file in list_parquet_files(warehouse.history.path)}
    )
    assert len(partition_dirs) > 2
    for partition_dir in partition_dirs:
        assert set(
            Counter(pq.read_table(partition_dir)["feed_id"].to_pylist()).values()
        ) == {2}

    # Simulate a commit interrupted before this partition was moved out of the staging directory.
    staged_dir = Path(
        warehouse.history.path,
        ".spark-staging-1",
        partition_dirs[0].relative_to(warehouse.history.path),
    )
    staged_dir.parent.mkdir(parents=True)
    partition_dirs[0].rename(staged_dir)
    assert load_pending_snapshots(warehouse, NEXT_RUN_TIME) > 0
    assert count_rows_by_feed_and_day(warehouse) == {
        (feed, day): 2 for feed in range(10) for day in (1, 2)
    }


@pytest.mark.parametrize("feeds", [20, 100])
def test_snapshot_correction_rewrites_one_bucket_regardless_of_feed_count(
    spark, tmp_path, feeds
):
    with session_settings(spark, {BUCKET_FEEDS: "10"}):
        warehouse = Warehouse.open(
            spark, str(tmp_path), spark.range(feeds).toDF("feed_id"), spec=TWO_TEAM_SPEC
        )
    write_raw_snapshots(
        warehouse,
        {(feed, make_snapshot_name(1)): VALID_RECORDS for feed in range(feeds)},
    )
    load_incremental(warehouse, RUN_TIME)
    rows_per_file = {
        file: pq.ParquetFile(file).metadata.num_rows
        for file in list_parquet_files(warehouse.root)
    }

    warehouse = Warehouse.open(spark, str(tmp_path), spec=TWO_TEAM_SPEC)
    ingest(
        warehouse, make_df(spark, PAYLOADS_SCHEMA, [make_payload(1, REVISED_RECORDS)])
    )
    assert merge_corrections(warehouse, NEXT_RUN_TIME).count() == 3
    rewritten_row_counts = [
        row_count for file, row_count in rows_per_file.items() if not file.exists()
    ]
    assert len(rewritten_row_counts) == 2 and max(rewritten_row_counts) <= 2 * 16


def test_logged_snapshots_are_not_profiled_again(warehouse, monkeypatch):
    write_raw_snapshots(
        warehouse, {(feed, make_snapshot_name(1)): VALID_RECORDS for feed in range(8)}
    )
    append_to_log(warehouse, RUN_TIME)
    write_raw_snapshots(warehouse, {(8, make_snapshot_name(1)): VALID_RECORDS})
    profiled_rows = []
    original_team_counts = verdicts.team_counts
    monkeypatch.setattr(
        verdicts,
        "team_counts",
        lambda raw: profiled_rows.extend(collect_sorted_rows(raw, "feed_id"))
        or original_team_counts(raw),
    )
    append_to_log(warehouse, NEXT_RUN_TIME)
    assert profiled_rows == [(8,), (8,)]


@pytest.mark.parametrize(
    ("module", "step"),
    [(daily, "load_incremental"), (jobs, "_load_days"), (daily, "publish")],
)
def test_failed_daily_run_publishes_nothing_until_retry_succeeds(
    spark, warehouse, monkeypatch, module, step
):
    def crash(*_):
        raise OSError("made-up crash")

    write_raw_snapshots(warehouse, {(3, "raw_snapshot_backup"): VALID_RECORDS})
    payloads_df = make_df(
        spark,
        PAYLOADS_SCHEMA,
        [
            make_payload(1),
            make_payload(2, INCOMPLETE_RECORDS, feed_id=2),
            make_payload(3, feed_id=3),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(module, step, crash)
        daily.run_daily(warehouse, payloads_df, RUN_TIME)
    after_crash = read_published(warehouse)
    assert (after_crash.log.count(), after_crash.history.count()) == (0, 0)

    report = daily.run_daily(warehouse, payloads_df, RUN_TIME)
    after_retry = read_published(warehouse)
    assert (
        after_retry.log.count(),
        collect_sorted_rows(after_retry.history, "feed_id"),
    ) == (3, [(1,), (1,)])
    expected_failures = [("ingest", 2, 1), ("load", 3, 1)]
    assert (
        collect_sorted_rows(report.failed_feeds, "step", "feed_id", "failures")
        == expected_failures
    )
    assert (
        collect_sorted_rows(warehouse.failures.read(), "step", "feed_id", "failures")
        == expected_failures
    )


def test_merge_applies_corrections_from_valid_snapshots_and_preserves_other_rows(
    spark, warehouse
):
    unchanged = make_history_row("Ants", 4, 1)
    other_feed = make_history_row("Ants", 1, 1, feed_id=9)
    failing_day = make_history_row("Ants", 9, 9, day=3)
    undated = make_history_row("Ants", 9, 9, day=None)
    duplicates = [make_history_row("Ants", 3, 1, day=2)] * 2
    rows = [
        unchanged,
        make_history_row("Bees", 1, 3),
        *duplicates,
        make_history_row("Bees", 2, 3, day=2),
    ]
    rows += [other_feed, failing_day, undated]
    warehouse.history.append(make_df(spark, warehouse.history.schema, rows))
    records_by_day = {
        1: REVISED_RECORDS,
        2: VALID_RECORDS,
        3: INCOMPLETE_RECORDS,
        4: VALID_RECORDS,
    }
    write_raw_snapshots(
        warehouse,
        {
            (1, make_snapshot_name(day)): records
            for day, records in records_by_day.items()
        },
    )

    changes_df = merge_corrections(warehouse, RUN_TIME)
    assert collect_sorted_rows(
        changes_df, "snapshot_date", "team", "change_type", "old_rows"
    ) == [
        (july(1), "Bees", "delete", 1),
        (july(1), "Cats", "insert", 0),
        (july(2), "Ants", "update", 2),
        (july(2), "Bees", "update", 1),
        (july(4), "Ants", "insert", 0),
        (july(4), "Bees", "insert", 0),
    ]
    assert collect_sorted_rows(
        warehouse.history.read(),
        "feed_id",
        "snapshot_date",
        "team",
        "wins",
        "ingested_at",
    ) == [
        (1, None, "Ants", 9.0, july_hour(24)),
        (1, july(1), "Ants", 4.0, july_hour(24)),
        (1, july(1), "Cats", 1.0, RUN_TIME),
        (1, july(2), "Ants", 3.0, RUN_TIME),
        (1, july(2), "Bees", 1.0, RUN_TIME),
        (1, july(3), "Ants", 9.0, july_hour(72)),
        (1, july(4), "Ants", 3.0, RUN_TIME),
        (1, july(4), "Bees", 1.0, RUN_TIME),
        (9, july(1), "Ants", 1.0, july_hour(24)),
    ]
    files_before = list_parquet_files(warehouse.root)
    assert merge_corrections(warehouse, NEXT_RUN_TIME).isEmpty()
    assert list_parquet_files(warehouse.root) == files_before
    assert get_change_log_table(warehouse).read().count() == 6


def test_deduplication_accounts_for_every_row(spark, tmp_path):
    original = make_history_row("Ants", 1, 1)
    reloaded = make_history_row("Ants", 2, 1, ingested_at=july_hour(99))
    undated = make_history_row("Ants", 5, 1, day=None)
    rows = [
        original,
        original,
        reloaded,
        make_history_row("Bees", 1, 1, day=2),
        undated,
        undated,
    ]
    deduplicated_df = deduplicate(make_df(spark, HISTORY_SCHEMA, rows), str(tmp_path))
    assert collect_sorted_rows(deduplicated_df, "team", "wins", "copies") == [
        ("Ants", 1.0, 3),
        ("Bees", 1.0, 1),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/history_quarantine.parquet")
    assert collect_sorted_rows(quarantine_df, "reason", "wins", "copies") == [
        ("duplicate", 1.0, 1),
        ("duplicate", 2.0, 1),
        ("undated", 5.0, 2),
    ]
    partition_df = spark.read.parquet(
        f"{tmp_path}/standings_history.parquet/snapshot_date=2026-07-02"
    )
    assert collect_sorted_rows(partition_df, "team") == [("Bees",)]
    with pytest.raises(ValueError, match="in place"):
        deduplicate(deduplicated_df, str(tmp_path))
