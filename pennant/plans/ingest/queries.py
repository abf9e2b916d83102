"""Ingest queries over a dataset directory. All writes go to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, isnull

from pennant.plans.ingest import documents, fetch, job, revisions
from pennant.schemas import (
    FEED_DAY_KEY,
    MEASURE_COLUMNS,
    REQUIRED_COLUMNS,
    SNAPSHOT_KEY,
)
from pennant.sources.dataset import read_payloads, read_table, table_path
from pennant.sources.scratch import pin, scratch_folder
from pennant.sources.tables import overwrite_table
from pennant.sources.warehouse import Warehouse, create_scratch_warehouse
from pennant.sources.web import ReplayHttpSource
from pennant.spec import FIXED_RUN_TIME


def fetch_live_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and land each feed's payload by replaying recorded responses, and return the per-feed results."""
    feeds = fetch.with_endpoints(
        *(read_table(spark, data_dir, name) for name in ("feeds", "feed_endpoints"))
    )
    replay_source = ReplayHttpSource(
        read_table(spark, data_dir, "standings_responses"), FIXED_RUN_TIME
    )
    return fetch.fetch_standings(
        feeds, replay_source, scratch_folder(spark, "landing"), FIXED_RUN_TIME
    )


def flatten_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed team rows for parseable payloads, and record the other payloads in `unreadable_payloads`."""
    parsed = pin(
        documents.with_team_rows(read_payloads(spark, data_dir)).drop("payload")
    )
    overwrite_table(
        parsed.filter(isnull("rows")).drop("rows"),
        scratch_folder(spark, "ingest"),
        "unreadable_payloads",
    )
    return documents.flatten(parsed)


def payload_stats_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stats in long format, with one row per team entry and stat name."""
    return documents.explode_stats(read_payloads(spark, data_dir))


def ingest_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per landed payload and violated ingest rule."""
    validated = documents.validate_payloads(read_payloads(spark, data_dir))
    return validated.select("payload_id", inline("violations"))


def payload_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams whose measures changed when a feed redelivered the same day."""
    return revisions.find_revised_teams(
        documents.validate_payloads(read_payloads(spark, data_dir))
    )


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed payloads into an empty raw table and return its rows."""
    target = scratch_folder(spark, "warehouse")
    job.ingest_folder(spark, table_path(data_dir, "standings_payloads"), target)
    rows = Warehouse.open(spark, target).raw.read()
    return rows.select(
        *FEED_DAY_KEY,
        "team",
        "league_id",
        "payload_id",
        "snapshot_name",
        *MEASURE_COLUMNS,
        "season"
    )


def replace_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed payloads into a copy of the raw table and return all of its rows."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, feeds=read_table(spark, data_dir, "raw_snapshots")
    )
    warehouse.raw.import_files(table_path(data_dir, "raw_snapshots"))
    job.ingest(warehouse, read_payloads(spark, data_dir))
    rows = warehouse.raw.read()
    return rows.select(
        *SNAPSHOT_KEY,
        "league_id",
        *REQUIRED_COLUMNS,
        "snapshot_date",
        "season",
        "payload_id"
    )
