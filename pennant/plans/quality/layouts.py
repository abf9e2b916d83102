"""Detect schema drift between snapshots and union them by column name."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    col,
    concat_ws,
    count,
    explode,
    lit,
    sort_array,
    when,
)

from pennant.operators.joins import Lookup, join_lookup
from pennant.operators.skew import repartition_large_scan
from pennant.plans.quality.discovery import NAME_ORDER
from pennant.schemas import RAW_SCHEMA, REQUIRED_COLUMNS, SNAPSHOT_KEY
from pennant.session import run_concurrently
from pennant.sources.dataset import table_path
from pennant.sources.scratch import pin, scratch_folder
from pennant.sources.tables import overwrite_table

SNAPSHOT_COLUMNS = [*REQUIRED_COLUMNS, "snapshot_date", "season", "tied_games"]


def detect_schema_drift(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots whose column names or order differ from the feed's previous snapshot."""
    layouts = snapshots.select(
        *SNAPSHOT_KEY, array_compact("column_names").alias("layout")
    )
    # Unlike a lag window, a self-join on adjacent ranks scales to any number of tables per feed.
    ranked = pin(NAME_ORDER.apply(layouts).drop("group_size"))
    previous = ranked.select(
        "feed_id",
        (col("rank") + 1).alias("rank"),
        col("snapshot_name").alias("previous_name"),
        col("layout").alias("previous_layout"),
    )
    changed = ranked.join(previous, ["feed_id", "rank"]).filter(
        col("layout") != col("previous_layout")
    )
    return changed.select(
        *SNAPSHOT_KEY,
        "previous_name",
        sort_array(array_except("layout", "previous_layout")).alias("added_columns"),
        sort_array(array_except("previous_layout", "layout")).alias("removed_columns"),
    )


def find_column_conflicts(snapshots: DataFrame) -> DataFrame:
    """Return one row per feed and column that is present in only some of the feed's snapshots."""
    feed_columns = snapshots.select(
        "feed_id", explode(array_distinct("column_names")).alias("column_name")
    )
    column_counts = (
        feed_columns.dropna()
        .groupBy("feed_id", "column_name")
        .agg(count("*").alias("snapshots_with"))
    )
    totals = snapshots.groupBy("feed_id").agg(count("*").alias("snapshot_count"))
    return join_lookup(column_counts, totals, ["feed_id"]).filter(
        col("snapshots_with") < col("snapshot_count")
    )


def union_strict(snapshots: DataFrame, raw: DataFrame, target: str) -> DataFrame:
    """Return the rows of feeds whose snapshots all have the same columns, in any order.

    Other feeds are rejected; their `find_column_conflicts` rows are written to the `refused_feeds` table in `target`.
    """
    rejected = (
        overwrite_table(find_column_conflicts(snapshots), target, "refused_feeds")
        .select("feed_id")
        .distinct()
    )
    accepted = join_lookup(snapshots, rejected, ["feed_id"], "left_anti")
    projection = {
        name: when(array_contains("column_names", name), col(name))
        for name in SNAPSHOT_COLUMNS
    }
    return (
        join_lookup(raw, accepted, SNAPSHOT_KEY)
        .withColumns(projection)
        .select(*SNAPSHOT_KEY, *SNAPSHOT_COLUMNS)
    )


def write_by_schema(snapshots: DataFrame, raw: DataFrame, target: str) -> list[str]:
    """Write each snapshot with only its own columns, preserving their order; return one path per distinct schema."""
    spark = raw.sparkSession
    known_columns = array_intersect("column_names", lit(SNAPSHOT_COLUMNS))
    layout = concat_ws("-", lit(SNAPSHOT_KEY), known_columns)
    layout_lookup = Lookup.of(snapshots.select(*SNAPSHOT_KEY, layout.alias("layout")))
    # Safe to collect: seven known columns allow at most 13,700 layouts, regardless of data size.
    layout_keys = [
        row["layout"]
        for row in layout_lookup.rows.select("layout").distinct().collect()
    ]

    # Stage the rows partitioned by layout to avoid scanning and joining all of `raw` once per layout.
    staging_path = scratch_folder(spark, "layouts")
    # A broadcast join doesn't shuffle, so the scan tasks would otherwise sort for the write, however large they are.
    joined = join_lookup(
        repartition_large_scan(raw) if layout_lookup.is_small else raw,
        layout_lookup,
        SNAPSHOT_KEY,
    )
    joined.write.partitionBy("layout").parquet(staging_path)
    staged = spark.read.schema(joined.schema).parquet(staging_path)

    def write_layout(layout_key: str) -> None:
        overwrite_table(
            staged.filter(col("layout") == layout_key).select(layout_key.split("-")),
            target,
            layout_key,
        )

    run_concurrently(
        spark, *(partial(write_layout, layout_key) for layout_key in layout_keys)
    )
    return [table_path(target, layout_key) for layout_key in layout_keys]


def read_with_merged_schema(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read folders with different schemas in one scan, matching columns by name; missing columns are null."""
    return (
        spark.read.schema(RAW_SCHEMA)
        .parquet(*folders)
        .select(*SNAPSHOT_KEY, *SNAPSHOT_COLUMNS)
    )
