"""Dry run of an incremental load: compute its results without writing any data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    every,
    isnull,
    lit,
    when,
)

from pennant.functions.names import parse_name_date
from pennant.plans.quality.discovery import list_snapshots, filter_unvalidated
from pennant.plans.quality.verdicts import failed, validate_snapshot_rows, passed
from pennant.schemas import FEED_DAY_KEY
from pennant.spec import DEFAULT_SPEC, SnapshotSpec


def run_summary(
    catalog: DataFrame,
    raw: DataFrame,
    log: DataFrame,
    history: DataFrame,
    spec: SnapshotSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Count found, already validated, new, passing and failing snapshots, and rows to insert, per catalog feed."""
    is_snapshot = col("table_name").startswith(spec.prefix)
    found_counts = catalog.groupBy("feed_id").agg(
        count_if(is_snapshot).alias("found_snapshots")
    )
    logged_counts = log.groupBy("feed_id").agg(
        count_distinct("snapshot_name").alias("seen_before")
    )

    verdicts = validate_snapshot_rows(
        filter_unvalidated(list_snapshots(catalog, spec), log), raw, spec
    )
    verdicts = verdicts.withColumn(
        "snapshot_date", parse_name_date(col("snapshot_name"), spec.prefix)
    )
    loaded_days = (
        history.select(FEED_DAY_KEY).distinct().withColumn("loaded", lit(True))
    )
    unloaded_row_count = F.sum(when(isnull("loaded"), col("total_rows")))
    new_counts = (
        verdicts.join(loaded_days, FEED_DAY_KEY, "left")
        .groupBy("feed_id")
        .agg(
            count("*").alias("new_snapshots"),
            count_if(passed()).alias("new_passed"),
            count_if(failed()).alias("new_failed"),
            when(every(passed()), unloaded_row_count).alias("rows_inserted"),
        )
    )
    return (
        found_counts.join(logged_counts, "feed_id", "left")
        .join(new_counts, "feed_id", "left")
        .fillna(0)
    )
