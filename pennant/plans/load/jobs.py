"""Load jobs: validate snapshots, log the results, block failing feeds, and append new days to the history.

The log is written before the quality gate, so the reason a feed was blocked is always recorded. Days already
in the history are skipped, which makes every load safe to rerun.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from pennant.functions.names import snapshot_name
from pennant.functions.times import timestamp_ntz_lit
from pennant.operators.joins import Lookup, find_missing_keys, join_lookup
from pennant.plans.quality.discovery import list_snapshots, with_name_date
from pennant.plans.quality.log import append_to_log, replace_log
from pennant.plans.quality.verdicts import failed, passed
from pennant.schemas import FEED_DAY_KEY, SNAPSHOT_KEY
from pennant.session import run_concurrently
from pennant.sources.tables import LocatedRows, locate_partitions
from pennant.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Summary of a load run.

    Attributes:
        inserted_rows: Number of rows appended to the history.
        failed_feeds: Number of snapshots that failed validation in this run (`failures`) per `feed_id`.
    """

    inserted_rows: int
    failed_feeds: DataFrame


def load_full(
    warehouse: Warehouse, run_time: datetime, *, skip_failures: bool = False
) -> LoadResult:
    """Revalidate all snapshots, replace the log and load missing days. Use this to pick up repaired snapshots.

    Any failure, however old, blocks its own feed unless `skip_failures` is set. Other feeds are unaffected.
    """
    return _gate_and_load(
        warehouse, replace_log(warehouse, run_time), run_time, skip_failures
    )


def load_incremental(
    warehouse: Warehouse, run_time: datetime, *, skip_failures: bool = False
) -> LoadResult:
    """Validate, log and load only the snapshots that are not yet in the validation log.

    A new failure blocks its own feed unless `skip_failures` is set. Other feeds are unaffected. To resume an
    interrupted run, rerun it with the same `run_time`; it finishes loading the snapshots it had logged.
    """
    return _gate_and_load(
        warehouse, append_to_log(warehouse, run_time), run_time, skip_failures
    )


def load_pending_snapshots(warehouse: Warehouse, run_time: datetime) -> int:
    """Load every snapshot that has a logged PASS but isn't in the history; return the number of rows.

    This backfills runs interrupted after logging, as well as valid days of blocked feeds.
    Snapshots are not revalidated, and logged failures do not block the load.
    """
    catalog_snapshots = list_snapshots(warehouse.catalog.read(), warehouse.spec).select(
        SNAPSHOT_KEY
    )
    valid_snapshots = warehouse.log.read().filter(passed()).select(SNAPSHOT_KEY)
    return _load_days(
        warehouse,
        join_lookup(valid_snapshots, catalog_snapshots, SNAPSHOT_KEY, "left_semi"),
        run_time,
    )


def resume_unpublished_loads(warehouse: Warehouse) -> int:
    """Resume loads that logged validation results but were never published; return the number of rows added.

    Each load is gated on its own results and uses its original run time, as if it had not been interrupted.
    """
    if not warehouse.log.has_pending():
        return 0
    verdicts = warehouse.log.read_pending()
    inserted_rows = 0
    for (run_time,) in sorted(
        verdicts.select("validated_at").dropna().distinct().collect()
    ):
        run_verdicts = verdicts.filter(
            col("validated_at") == timestamp_ntz_lit(run_time)
        )
        inserted_rows += _gate_and_load(
            warehouse, run_verdicts, run_time, skip_failures=False
        ).inserted_rows
    return inserted_rows


def history_rows(
    warehouse: Warehouse, days: LocatedRows, run_time: datetime
) -> DataFrame:
    """Return the raw rows for `days`, with `snapshot_date` from the snapshot name and `run_time` as `ingested_at`."""
    raw = warehouse.raw.read_partitions_of(days).drop("snapshot_date")
    return join_lookup(raw, days, SNAPSHOT_KEY).withColumn(
        "ingested_at", timestamp_ntz_lit(run_time)
    )


def _gate_and_load(
    warehouse: Warehouse, verdicts: DataFrame, run_time: datetime, skip_failures: bool
) -> LoadResult:
    failed_feeds = Lookup.of(
        verdicts.filter(failed()).groupBy("feed_id").agg(count("*").alias("failures"))
    )
    to_load = verdicts.filter(passed())
    if not skip_failures:
        to_load = join_lookup(to_load, failed_feeds, ["feed_id"], "left_anti")

    def report_failures() -> None:
        if failed_feeds.size:
            warehouse.record_failures(failed_feeds.rows, "load", run_time)
            logger.warning(
                "Snapshots failed validation; their feeds are in %s",
                warehouse.failures.path,
            )

    _, inserted_rows = run_concurrently(
        warehouse.spark,
        report_failures,
        lambda: _load_days(warehouse, to_load, run_time),
    )
    return LoadResult(inserted_rows, failed_feeds.rows)


def _load_days(warehouse: Warehouse, snapshots: DataFrame, run_time: datetime) -> int:
    """Append the `snapshots` whose day is missing from the history, without modifying existing files.

    A crash cannot leave a day partially loaded: all tasks write it to one new directory, which is committed
    with a single rename.
    """
    history = warehouse.history
    days = locate_partitions(
        with_name_date(snapshots.select(SNAPSHOT_KEY), warehouse.spec), history
    )
    missing_days = find_missing_keys(
        days.rows.select(FEED_DAY_KEY), history.read_partitions_of(days)
    )
    name = snapshot_name(col("snapshot_date"), warehouse.spec.prefix)
    pending = locate_partitions(
        missing_days.withColumn("snapshot_name", name), warehouse.raw
    )
    expected_rows = pending.row_count * warehouse.spec.expected_teams
    inserted_rows = (
        history.append(history_rows(warehouse, pending, run_time), expected_rows)
        if pending.size
        else 0
    )
    logger.info("Inserted %d rows into %s", inserted_rows, history.path)
    return inserted_rows
