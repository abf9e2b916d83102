"""Reconcile the history with snapshots that were replaced after being loaded."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when

from pennant.functions.times import timestamp_ntz_lit
from pennant.operators.joins import join_lookup
from pennant.plans.load.jobs import history_rows
from pennant.plans.quality.discovery import list_snapshots, with_name_date
from pennant.plans.quality.verdicts import validate_snapshot_rows, passed
from pennant.schemas import FEED_DAY_KEY, MEASURE_COLUMNS, SNAPSHOT_KEY
from pennant.sources.scratch import scratch_folder
from pennant.sources.tables import (
    Table,
    partition_by_date,
    locate_partitions,
    overwrite_table,
)
from pennant.sources.warehouse import Warehouse

_KEY = [*FEED_DAY_KEY, "team"]


def get_change_log_table(warehouse: Warehouse) -> Table:
    """Return the change log table, which records each merge's inserts, updates and deletes."""
    schema = """
        merged_at timestamp_ntz, feed_id bigint, snapshot_date date, team string, change_type string,
        wins double, losses double, win_pct double, old_rows bigint"""
    return warehouse.table(
        "history_changes",
        schema,
        partition_by_date("merged_on", col("merged_at").cast("date")),
    )


def merge_corrections(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Update the history to match every valid snapshot exactly, and return the changes.

    Days without a valid snapshot are left untouched, and unchanged rows keep their `ingested_at`.
    Changes are logged before they are applied, so none goes unrecorded. The merge is idempotent.
    """
    snapshots = list_snapshots(warehouse.catalog.read(), warehouse.spec)
    verdicts = validate_snapshot_rows(snapshots, warehouse.raw.read(), warehouse.spec)
    valid_snapshots = with_name_date(
        verdicts.filter(passed()).select(SNAPSHOT_KEY), warehouse.spec
    )
    days = locate_partitions(valid_snapshots, warehouse.raw, warehouse.history)
    source_rows = history_rows(warehouse, days, run_time).select(
        warehouse.history.columns
    )
    target_rows = join_lookup(
        warehouse.history.read_partitions_of(days), days, FEED_DAY_KEY, "left_semi"
    )
    # Materialize the diff so it no longer depends on the history files that are about to be replaced.
    diff = overwrite_table(
        _compute_changes(source_rows, target_rows),
        scratch_folder(warehouse.spark, "merge"),
        "compared",
    )

    change_log = get_change_log_table(warehouse)
    changed = diff.dropna(subset="change_type")
    if not changed.isEmpty():
        change_log.replace(
            changed.withColumn("merged_at", timestamp_ntz_lit(run_time)),
            on=["merged_at", *_KEY],
        )
        _apply_changes(warehouse.history, diff)
    return (
        change_log.read()
        .filter(col("merged_at") == timestamp_ntz_lit(run_time))
        .drop("merged_at")
    )


def _apply_changes(history: Table, diff: DataFrame) -> None:
    """Rewrite existing days that have changes, and append new days."""
    changed_days = locate_partitions(
        diff.dropna(subset="change_type").select(FEED_DAY_KEY).distinct(), history
    )
    # Changed rows always belong to a changed day, so only unchanged rows need the semi join.
    unchanged = join_lookup(
        diff.filter(isnull("change_type")), changed_days, FEED_DAY_KEY, "left_semi"
    )
    history.replace(
        diff.filter(col("change_type") != "delete").unionByName(unchanged),
        FEED_DAY_KEY,
        keys=changed_days,
    )


def _compute_changes(source_rows: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Return the merged row and its `change_type` (null if unchanged) for each feed, day and team."""
    row = struct(*(name for name in source_rows.columns if name not in _KEY))
    existing = target_rows.groupBy(_KEY).agg(
        F.max(row).alias("old"), count("*").alias("old_rows")
    )
    joined = (
        source_rows.select(*_KEY, row.alias("new"))
        .join(existing, _KEY, "full")
        .fillna(0, "old_rows")
    )
    new_values, old_values = (
        struct(*(f"{side}.{name}" for name in MEASURE_COLUMNS))
        for side in ("new", "old")
    )
    change_type = (
        when(isnull("old"), "insert")
        .when(isnull("new"), "delete")
        .when((col("old_rows") > 1) | (new_values != old_values), "update")
    )
    merged_row = when(change_type.isNull(), col("old")).otherwise(col("new"))
    diff = joined.withColumns({"change_type": change_type, "outcome": merged_row})
    return diff.select(*_KEY, "change_type", "old_rows", "outcome.*")
