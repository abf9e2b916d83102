"""Tests for streaming jobs with out-of-order files, restarts and replayed batches."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from pennant import Warehouse
from pennant.sources.dataset import read_table
from pennant.streaming import sql
from pennant.streaming.job import StreamJob
from pennant.streaming.monitoring import feed_health_stream, feed_silences_stream
from pennant.streaming.snapshots import snapshot_stream
from pennant.streaming.standings import latest_standings_stream, leader_cards_stream
from pennant.streaming.verdicts import verdict_stream
from tests.builders import (
    REVISED_RECORDS,
    INCOMPLETE_RECORDS,
    VALID_RECORDS,
    list_parquet_files,
    make_df,
    make_history_row,
    july_hour,
    make_snapshot_name,
    make_payload,
    build_raw_rows,
)
from tests.compare import assert_matches_sql, collect_sorted_rows

STREAMS = {
    snapshot_stream: ("standings_payloads", sql.FIRST_ACCEPTED_DAYS),
    verdict_stream: ("raw_snapshots", sql.LIVE_VALIDATION_RESULTS),
    latest_standings_stream: ("standings_history", sql.LATEST_STANDINGS),
    leader_cards_stream: ("standings_history", sql.LEADER_CARDS),
    feed_health_stream: ("standings_payloads", sql.FEED_HEALTH),
    feed_silences_stream: ("standings_payloads", sql.FEED_SILENCES),
}


def land_and_process_rows(job: StreamJob, base_dir, rows: list[dict]):
    make_df(job.result.spark, job.schema, rows).write.mode("append").parquet(
        f"{base_dir}/landing"
    )
    return job.catch_up(f"{base_dir}/landing", f"{base_dir}/checkpoint")


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_out_of_order_arrival_and_batch_replay_do_not_affect_result(
    spark, awkward_data, tmp_path, stream
):
    source_table, reference_sql = STREAMS[stream]
    job = stream(Warehouse(spark, f"{tmp_path}/warehouse"))
    stored_batch_ids = []

    def store_then_crash_once(batch_df, batch_id: int) -> None:
        job.store_batch(batch_df, batch_id)
        stored_batch_ids.append(batch_id)
        if stored_batch_ids == [0, 1]:
            raise OSError("made-up crash before the batch is marked as done")

    landing_dir = f"{tmp_path}/landing"
    checkpoint_dir = f"{tmp_path}/checkpoint"
    read_table(spark, awkward_data, source_table).repartition(2).write.parquet(
        landing_dir
    )
    failing_job = replace(job, store_batch=store_then_crash_once)
    with pytest.raises(StreamingQueryException):
        failing_job.catch_up(landing_dir, checkpoint_dir, files_per_batch=1)
    result_df = failing_job.catch_up(landing_dir, checkpoint_dir, files_per_batch=1)
    assert stored_batch_ids == [0, 1, 1]
    assert_matches_sql(result_df, reference_sql, awkward_data)


def test_history_keeps_first_valid_payload_per_day_and_raw_keeps_latest(
    warehouse, tmp_path
):
    job = snapshot_stream(warehouse)
    land_and_process_rows(
        job,
        tmp_path,
        [make_payload(5, REVISED_RECORDS), make_payload(1, INCOMPLETE_RECORDS)],
    )
    history_df = land_and_process_rows(
        job,
        tmp_path,
        [
            make_payload(2, VALID_RECORDS),
            make_payload(4, VALID_RECORDS),
            make_payload(9, "not JSON"),
        ],
    )
    assert collect_sorted_rows(history_df, "team", "ingested_at") == [
        ("Ants", july_hour(2)),
        ("Bees", july_hour(2)),
    ]
    assert collect_sorted_rows(warehouse.raw.read(), "team", "payload_id") == [
        ("Ants", 5),
        ("Cats", 5),
    ]
    assert collect_sorted_rows(warehouse.log.read(), "snapshot_name", "status") == [
        (make_snapshot_name(1), "PASS")
    ]
    assert collect_sorted_rows(warehouse.rejected_payloads.read(), "payload_id") == [
        (1,),
        (9,),
    ]


def test_preserves_snapshot_loaded_before_stream_start(spark, warehouse, tmp_path):
    warehouse.history.append(
        make_df(spark, warehouse.history.schema, [make_history_row("Cats", 1, 1)])
    )
    assert collect_sorted_rows(
        land_and_process_rows(snapshot_stream(warehouse), tmp_path, [make_payload(1)]),
        "team",
    ) == [("Cats",)]


def test_late_invalid_row_changes_status_from_pass_to_fail(warehouse, tmp_path):
    job = verdict_stream(warehouse)
    assert collect_sorted_rows(
        land_and_process_rows(
            job, tmp_path, build_raw_rows(make_snapshot_name(1), VALID_RECORDS)
        ),
        "status",
    ) == [("PASS",)]
    assert collect_sorted_rows(
        land_and_process_rows(
            job, tmp_path, build_raw_rows(make_snapshot_name(1), INCOMPLETE_RECORDS)
        )
    ) == [(1, make_snapshot_name(1), 3, 2, 0, "FAIL")]


def test_late_payload_shortens_or_retracts_alert(warehouse, tmp_path):
    job = feed_silences_stream(warehouse)
    alerts_df = land_and_process_rows(
        job,
        tmp_path,
        [
            make_payload(0),
            make_payload(72),
            make_payload(200, feed_id=2, http_status=503),
        ],
    )
    assert collect_sorted_rows(alerts_df) == [
        (1, july_hour(0), july_hour(72)),
        (1, july_hour(72), None),
    ]
    assert collect_sorted_rows(
        land_and_process_rows(job, tmp_path, [make_payload(36), make_payload(164)])
    ) == [(1, july_hour(72), july_hour(164))]


@pytest.mark.parametrize(
    ("stream", "rows_of_feed"),
    [
        (
            latest_standings_stream,
            lambda feed, day: [make_history_row("Ants", day, 1, day, feed_id=feed)],
        ),
        (
            verdict_stream,
            lambda feed, day: build_raw_rows(
                make_snapshot_name(day), VALID_RECORDS, feed
            ),
        ),
        (
            feed_silences_stream,
            lambda feed, day: [make_payload(hour, feed_id=feed) for hour in (day, 100)],
        ),
    ],
    ids=["standings", "verdicts", "silences"],
)
def test_single_feed_batch_rewrites_one_bucket(
    warehouse, tmp_path, stream, rows_of_feed
):
    job = stream(warehouse)
    land_and_process_rows(
        job, tmp_path, [row for feed in range(8) for row in rows_of_feed(feed, 1)]
    )
    files_before = list_parquet_files(job.result.path)
    land_and_process_rows(job, tmp_path, rows_of_feed(1, 2))
    assert (
        len(files_before),
        len(files_before - list_parquet_files(job.result.path)),
    ) == (2, 1)


def test_no_op_backfill_writes_no_files(warehouse, tmp_path):
    job = latest_standings_stream(warehouse)
    land_and_process_rows(job, tmp_path, [make_history_row("Ants", 2, 1, day=2)])
    files_before = list_parquet_files(job.result.path)
    land_and_process_rows(job, tmp_path, [make_history_row("Ants", 1, 1, day=1)])
    assert list_parquet_files(job.result.path) == files_before


def test_replay_runs_multiple_micro_batches(spark, warehouse):
    job = feed_silences_stream(warehouse)
    batch_sizes = []
    counting_job = replace(
        job, store_batch=lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    counting_job.replay(
        make_df(spark, job.schema, [make_payload(n, feed_id=n) for n in range(30)]),
        col("payload_id"),
    )
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 30


def test_state_partition_count_is_applied_without_changing_session_config(
    spark, warehouse, tmp_path
):
    original_shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    land_and_process_rows(
        replace(feed_health_stream(warehouse), state_partitions=2),
        tmp_path,
        [make_payload(1)],
    )
    assert {
        partition_dir.name
        for partition_dir in tmp_path.glob("checkpoint/state/0/[0-9]*")
    } == {"0", "1"}
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_shuffle_partitions
