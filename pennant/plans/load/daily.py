"""Daily pipeline: fetch, ingest, load and publish."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pennant.functions.times import timestamp_ntz_lit
from pennant.plans.ingest.fetch import fetch_standings
from pennant.plans.ingest.job import IngestResult, ingest
from pennant.plans.load.jobs import (
    LoadResult,
    resume_unpublished_loads,
    load_incremental,
)
from pennant.plans.load.publish import get_last_published_run, publish
from pennant.session import run_concurrently
from pennant.sources.dataset import repartition_small_scan
from pennant.sources.warehouse import Warehouse
from pennant.sources.web import ResponseSource


@dataclass(frozen=True)
class DailyRunResult:
    """Per-step results of a daily run, plus the number of rows loaded by resuming interrupted runs."""

    ingest: IngestResult
    load: LoadResult
    resumed_rows: int

    @property
    def failed_feeds(self) -> DataFrame:
        """One row per `step` and `feed_id` that had `failures`."""
        ingest_failures = self.ingest.failed_feeds.withColumn("step", lit("ingest"))
        return ingest_failures.unionByName(
            self.load.failed_feeds.withColumn("step", lit("load"))
        )


def run_daily(
    warehouse: Warehouse, payloads: DataFrame, run_time: datetime
) -> DailyRunResult:
    """Ingest the landed `payloads`, load new snapshots, and publish the log and history atomically.

    Invalid data is reported and blocks only its own feed. Any other error aborts the pipeline before anything
    is published. The next run, regardless of its run time, first resumes the interrupted one without
    duplicating validation results or rows.
    """
    resumed_rows = resume_unpublished_loads(warehouse)
    ingest_result = ingest(warehouse, payloads)
    _, load_result = run_concurrently(
        warehouse.spark,
        lambda: warehouse.record_failures(
            ingest_result.failed_feeds, "ingest", run_time
        ),
        lambda: load_incremental(warehouse, run_time),
    )
    publish(warehouse, run_time)
    return DailyRunResult(ingest_result, load_result, resumed_rows)


def fetch_and_run_daily(
    warehouse: Warehouse, feeds: DataFrame, source: ResponseSource, run_time: datetime
) -> DailyRunResult:
    """Fetch each feed's standings from `source` and pass the responses to `run_daily`.

    Responses that an earlier run fetched but never published are also ingested.
    """
    fetch_standings(feeds, source, warehouse.landing, run_time)
    watermark = min(
        get_last_published_run(warehouse) or datetime(1970, 1, 1),
        run_time - timedelta.resolution,
    )
    is_pending = (col("snapshot_date") >= watermark.date()) & (
        col("landed_at") > timestamp_ntz_lit(watermark)
    )
    return run_daily(
        warehouse,
        repartition_small_scan(
            warehouse.landing.read().filter(is_pending), "payload_id"
        ),
        run_time,
    )
