"""Load job entry points that run against a dataset directory.

Each job uses a new warehouse in the shared directory. Read-only and append-only tables use the dataset's
files as their archive; tables that the job rewrites are copied in. The dataset is never modified.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from pennant.plans.ingest.fetch import with_endpoints
from pennant.plans.load import (
    archive,
    corrections,
    daily,
    deduplicate,
    jobs,
    preview,
    publish,
)
from pennant.plans.quality.log import append_to_log, replace_log
from pennant.schemas import FEED_DAY_KEY
from pennant.session import run_concurrently
from pennant.sources.dataset import (
    read_history,
    read_payloads,
    read_snapshots,
    read_table,
    table_path,
)
from pennant.sources.scratch import pin, scratch_folder
from pennant.sources.tables import Table
from pennant.sources.warehouse import Warehouse, create_scratch_warehouse
from pennant.sources.web import ReplayHttpSource
from pennant.spec import FIXED_RUN_TIME

ARCHIVE_BEFORE = date(2026, 7, 13)
LIVE_RUN_TIMES = [datetime(2026, 8, 9, 6), datetime(2026, 8, 9, 18), FIXED_RUN_TIME]

_SNAPSHOT_TABLES = ("snapshot_catalog", "raw_snapshots")


def load_history_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate all snapshots, load the feeds with no failures, and return the appended rows."""
    warehouse = _create_warehouse(
        spark, data_dir, *_SNAPSHOT_TABLES, "standings_history"
    )
    jobs.load_full(warehouse, FIXED_RUN_TIME)
    return _read_appended_rows(warehouse)


def load_history_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate new snapshots, load the feeds with no new failures, and return the appended rows."""
    warehouse = _create_warehouse(
        spark, data_dir, *_SNAPSHOT_TABLES, "validation_log", "standings_history"
    )
    jobs.load_incremental(warehouse, FIXED_RUN_TIME)
    return _read_appended_rows(warehouse)


def load_history_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the validation log and history, skipping failed snapshots, and return the history."""
    warehouse = _create_warehouse(spark, data_dir, *_SNAPSHOT_TABLES)
    jobs.load_incremental(warehouse, FIXED_RUN_TIME, skip_failures=True)
    return _read_appended_rows(warehouse)


def load_history_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a run interrupted after validation, load the pending snapshots, and return the appended rows."""
    warehouse = _create_warehouse(
        spark, data_dir, *_SNAPSHOT_TABLES, "validation_log", "standings_history"
    )
    append_to_log(warehouse, FIXED_RUN_TIME)
    jobs.load_pending_snapshots(warehouse, FIXED_RUN_TIME)
    return _read_appended_rows(warehouse)


def load_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-feed counts of what an incremental load would discover, validate and insert."""
    log = read_table(spark, data_dir, "validation_log")
    return preview.run_summary(
        *read_snapshots(spark, data_dir), log, read_history(spark, data_dir)
    )


def merge_history_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the valid snapshots into a copy of the history and return the changes."""
    warehouse = _create_warehouse(spark, data_dir, *_SNAPSHOT_TABLES)
    warehouse.history.import_files(table_path(data_dir, "standings_history"))
    return corrections.merge_corrections(warehouse, FIXED_RUN_TIME)


def deduplicate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history deduplicated by feed, date and team, keeping the earliest ingested row."""
    return deduplicate.deduplicate(
        read_history(spark, data_dir), scratch_folder(spark, "clean-history")
    )


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, load and publish, and return a per-feed overview of the published data."""
    warehouse = _create_warehouse(
        spark, data_dir, "validation_log", "standings_history"
    )
    _import_tables(
        data_dir, raw_snapshots=warehouse.raw, snapshot_catalog=warehouse.catalog
    )
    daily.run_daily(warehouse, read_payloads(spark, data_dir), FIXED_RUN_TIME)
    return publish.build_feed_overview(publish.read_published(warehouse))


def live_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch, ingest, load and publish three times; return the appended rows joined to their final raw values."""
    feeds = with_endpoints(
        *(read_table(spark, data_dir, name) for name in ("feeds", "feed_endpoints"))
    )
    responses = read_table(spark, data_dir, "standings_responses")
    warehouse = create_scratch_warehouse(spark, data_dir, feeds=feeds, named=True)
    _import_tables(
        data_dir, validation_log=warehouse.log, standings_history=warehouse.history
    )
    for run_time in LIVE_RUN_TIMES:
        daily.fetch_and_run_daily(
            warehouse, feeds, ReplayHttpSource(responses, run_time), run_time
        )

    history, raw = (
        spark.table(f"{warehouse.namespace}.{name}")
        for name in ("standings_history", "raw_snapshots")
    )
    join_keys = [*FEED_DAY_KEY, "team"]
    raw_totals = raw.select(
        *join_keys, col("wins").alias("raw_wins"), col("losses").alias("raw_losses")
    )
    return (
        history.filter(isnotnull("payload_id"))
        .drop("payload_id")
        .join(raw_totals, join_keys, "left")
    )


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's league overview after each stage of a full load: logged, loaded and published."""
    warehouse = _create_warehouse(spark, data_dir, *_SNAPSHOT_TABLES)
    feeds = read_table(spark, data_dir, "feeds")

    def capture_report(stage: str) -> DataFrame:
        overview = publish.build_league_overview(
            publish.read_published(warehouse), feeds
        )
        return pin(overview.select(lit(stage).alias("stage"), "*"))

    _import_tables(
        data_dir, validation_log=warehouse.log, standings_history=warehouse.history
    )
    publish.publish(warehouse, FIXED_RUN_TIME)
    replace_log(warehouse, FIXED_RUN_TIME)
    after_validation = capture_report("logged")
    jobs.resume_unpublished_loads(warehouse)
    after_load = capture_report("loaded")
    publish.publish(warehouse, FIXED_RUN_TIME)
    return after_validation.union(after_load).union(capture_report("published"))


def archive_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive fully loaded snapshots dated before 13 July from a copy of the raw table; return each one's outcome."""
    warehouse = _create_warehouse(spark, data_dir, "standings_history")
    _import_tables(
        data_dir, raw_snapshots=warehouse.raw, snapshot_catalog=warehouse.catalog
    )
    return archive.with_row_counts(
        warehouse, archive.archive_snapshots(warehouse, ARCHIVE_BEFORE)
    )


def _create_warehouse(spark: SparkSession, data_dir: str, *archived: str) -> Warehouse:
    return create_scratch_warehouse(
        spark,
        data_dir,
        *archived,
        feeds=read_table(spark, data_dir, "snapshot_catalog"),
    )


def _import_tables(data_dir: str, **tables: Table) -> None:
    import_tasks = [
        partial(table.import_files, table_path(data_dir, name))
        for name, table in tables.items()
    ]
    run_concurrently(next(iter(tables.values())).spark, *import_tasks)


def _read_appended_rows(warehouse: Warehouse) -> DataFrame:
    return warehouse.history.own().read().drop("payload_id")
