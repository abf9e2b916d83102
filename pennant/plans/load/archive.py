"""Archive old, fully loaded snapshots to limit the size of the raw table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from pennant.functions.names import parse_name_date
from pennant.operators.joins import join_lookup
from pennant.plans.quality.discovery import list_snapshots
from pennant.schemas import (
    FEED_DAY_KEY,
    MEASURE_COLUMNS,
    REQUIRED_COLUMNS,
    SNAPSHOT_KEY,
)
from pennant.sources.scratch import pin
from pennant.sources.tables import locate_partitions
from pennant.sources.warehouse import Warehouse


def archive_snapshots(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Archive snapshots dated before `cutoff` whose rows are all in the history.

    Rows are archived before they are deleted from the raw table, and catalog entries are deleted last, so
    the next run completes an interrupted one without losing or duplicating rows. A re-ingested snapshot
    replaces its archived version once it becomes eligible again.

    Returns each snapshot's `outcome`: undated, recent, unloaded or archived.
    """
    snapshot_date = parse_name_date(col("snapshot_name"), warehouse.spec.prefix)
    snapshots = list_snapshots(warehouse.catalog.read(), warehouse.spec).select(
        SNAPSHOT_KEY
    )
    unloaded = _filter_snapshots_with_unloaded_rows(
        warehouse,
        snapshots.withColumn("snapshot_date", snapshot_date).filter(
            snapshot_date < cutoff
        ),
    )
    outcome = (
        when(snapshot_date.isNull(), "undated")
        .when(snapshot_date >= cutoff, "recent")
        .when(col("unloaded"), "unloaded")
    )
    outcomes = snapshots.join(
        unloaded.withColumn("unloaded", lit(True)), SNAPSHOT_KEY, "left"
    )
    outcomes = pin(
        outcomes.select(*SNAPSHOT_KEY, outcome.otherwise("archived").alias("outcome"))
    )

    raw, catalog = warehouse.raw, warehouse.catalog
    to_archive = locate_partitions(
        outcomes.filter(col("outcome") == "archived").select(SNAPSHOT_KEY), raw
    )
    if to_archive.size:
        rows = join_lookup(
            raw.read_partitions_of(to_archive), to_archive, SNAPSHOT_KEY, "left_semi"
        )
        warehouse.raw_archive.replace(rows, SNAPSHOT_KEY)
        raw.replace(rows.limit(0), SNAPSHOT_KEY, keys=to_archive)
        catalog_key = ["feed_id", "table_name"]
        catalog.replace(
            catalog.read().limit(0),
            catalog_key,
            keys=to_archive.rows.toDF(*catalog_key),
        )
    return outcomes


def with_row_counts(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Add each snapshot's row counts in the raw table (`stored_rows`) and the archive (`archived_rows`)."""
    for name, table in {
        "stored_rows": warehouse.raw,
        "archived_rows": warehouse.raw_archive,
    }.items():
        counts = table.read().groupBy(SNAPSHOT_KEY).agg(count("*").alias(name))
        snapshots = snapshots.join(counts, SNAPSHOT_KEY, "left").fillna(0, name)
    return snapshots


def _filter_snapshots_with_unloaded_rows(
    warehouse: Warehouse, snapshots: DataFrame
) -> DataFrame:
    """Return the snapshots with at least one row that has no match in the history. NaN never matches."""
    snapshots = locate_partitions(snapshots, warehouse.raw, warehouse.history)
    join_keys = [*FEED_DAY_KEY, *REQUIRED_COLUMNS]
    raw_rows = (
        warehouse.raw.read_partitions_of(snapshots)
        .select(*SNAPSHOT_KEY, *REQUIRED_COLUMNS)
        .distinct()
    )
    loaded_rows = (
        warehouse.history.read_partitions_of(snapshots)
        .select(join_keys)
        .dropna(subset=MEASURE_COLUMNS)
        .distinct()
    )
    return (
        join_lookup(raw_rows, snapshots, SNAPSHOT_KEY)
        .join(loaded_rows, join_keys, "left_anti")
        .select(SNAPSHOT_KEY)
        .distinct()
    )
