"""Queries that run the streaming jobs on a dataset directory.

Each replays a whole table through its job, in several batches and across a restart, into a new warehouse
in the shared scratch directory, and returns the job's target table.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from pennant.functions.times import epoch_hours
from pennant.sources.dataset import read_history, read_table
from pennant.sources.scratch import scratch_folder
from pennant.sources.warehouse import Warehouse
from pennant.streaming import monitoring, snapshots, standings, verdicts
from pennant.streaming.job import StreamJob


def stream_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, validate and load payloads as they land, and return the resulting history."""
    payloads = read_table(spark, data_dir, "standings_payloads")
    return _replay(snapshots.snapshot_stream, payloads, epoch_hours(col("landed_at")))


def stream_snapshot_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation results for snapshots whose team rows arrive in different batches."""
    return _replay(
        verdicts.verdict_stream,
        read_table(spark, data_dir, "raw_snapshots"),
        xxhash64("team"),
    )


def stream_latest_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's latest record, updated as history rows are loaded."""
    history = read_history(spark, data_dir)
    return _replay(
        standings.latest_standings_stream, history, epoch_hours(col("ingested_at"))
    )


def stream_leader_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's most-wins and freshness cards, updated as history rows are loaded."""
    return _replay(
        standings.leader_cards_stream,
        read_history(spark, data_dir),
        xxhash64("snapshot_date"),
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's hourly metrics: volume, failed fetches, and unreadable and late payloads."""
    payloads = read_table(spark, data_dir, "standings_payloads")
    return _replay(
        monitoring.feed_health_stream, payloads, epoch_hours(col("landed_at"))
    )


def stream_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for feeds that had no deliveries for more than 36 hours."""
    payloads = read_table(spark, data_dir, "standings_payloads")
    return _replay(
        monitoring.feed_silences_stream, payloads, epoch_hours(col("landed_at"))
    )


def _replay(
    job_factory: Callable[[Warehouse], StreamJob], df: DataFrame, arrival_order: Column
) -> DataFrame:
    spark = df.sparkSession
    return job_factory(
        Warehouse.open(spark, scratch_folder(spark, "warehouse"), df)
    ).replay(df, arrival_order)
