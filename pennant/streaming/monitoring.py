"""Streaming jobs that monitor feed deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
)

from pennant.functions.times import hour_start, hours_between
from pennant.plans.ingest.documents import is_fetch_successful, readable
from pennant.schemas import PAYLOADS_SCHEMA
from pennant.sources.tables import (
    Partition,
    Table,
    partition_by_date,
    locate_partitions,
)
from pennant.sources.warehouse import Warehouse
from pennant.streaming.job import StreamJob

# A daily feed gets a 12-hour grace period before it counts as silent.
SILENCE_THRESHOLD_HOURS = 36

_ALERTS_SCHEMA = "feed_id bigint, silent_from timestamp_ntz, resumed_at timestamp_ntz"
_DELIVERIES_SCHEMA = """
    feed_id bigint, last_delivery timestamp_ntz, last_landing timestamp_ntz,
    days array<struct<day: date, first: timestamp_ntz, last: timestamp_ntz, landed: timestamp_ntz>>"""


def feed_health_stream(warehouse: Warehouse) -> StreamJob:
    """Build the job that maintains `feed_health`.

    It tracks each league's hourly volume, failed fetches, and unreadable and late payloads.
    """
    schema = """
        league_id bigint, hour_start timestamp_ntz, payload_count bigint, failed_fetches bigint,
        unreadable_count bigint, late_count bigint, payload_bytes bigint"""
    table = warehouse.table(
        "feed_health",
        schema,
        partition_by_date("landed_on", col("hour_start").cast("date")),
    )

    def upsert_metrics(metrics_df: DataFrame, _: int) -> None:
        table.replace(metrics_df, on=["league_id", "hour_start"])

    return StreamJob(PAYLOADS_SCHEMA, hourly_health, "update", upsert_metrics, table)


def hourly_health(payloads: DataFrame) -> DataFrame:
    """Aggregate health metrics per league and clock hour from a streaming or static DataFrame of payloads."""
    return payloads.groupBy(
        "league_id", hour_start(col("landed_at")).alias("hour_start")
    ).agg(
        count("*").alias("payload_count"),
        count_if(~is_fetch_successful()).alias("failed_fetches"),
        count_if(is_fetch_successful() & ~readable()).alias("unreadable_count"),
        count_if(col("landed_at").cast("date") > col("snapshot_date")).alias(
            "late_count"
        ),
        F.sum(coalesce(octet_length("payload"), lit(0))).alias("payload_bytes"),
    )


def feed_silences_stream(
    warehouse: Warehouse, hours: float = SILENCE_THRESHOLD_HOURS
) -> StreamJob:
    """Build the job that maintains `feed_silences`, with one alert per delivery gap longer than `hours`.

    Such a gap never fits within one calendar day, so the state only needs each feed's first and last delivery
    per day. Late data can split or retract an existing alert, so each batch recomputes the resolved alerts for
    its feeds. A batch also advances event time for all feeds. Their open alerts depend only on each feed's
    last delivery and are stored in separate partitions.
    """
    if hours < 24:
        raise ValueError("A daily feed's silence must be allowed at least 24 hours.")
    deliveries = warehouse.table(
        "feed_deliveries", _DELIVERIES_SCHEMA, warehouse.by_feed
    )
    ongoing = Partition("ongoing", "boolean", isnull("resumed_at"))
    result = warehouse.table(
        "feed_silences", _ALERTS_SCHEMA, ongoing, warehouse.by_feed
    )
    # The same files, with the `ongoing` partition exposed as a column so it can be part of the replace key.
    partitions = Partition("ongoing", "boolean"), warehouse.by_feed
    alerts = warehouse.table(
        "feed_silences", f"{_ALERTS_SCHEMA}, ongoing boolean", *partitions
    )

    def update_alerts(daily_df: DataFrame, _: int) -> None:
        feeds = locate_partitions(_merge_deliveries(deliveries, daily_df), deliveries)
        deliveries.replace(feeds.rows, ["feed_id"], keys=feeds)
        changes = _find_resolved_alerts(feeds.rows, hours).union(
            _find_open_alert_changes(deliveries, alerts, hours)
        )
        changes = locate_partitions(changes, alerts)
        alerts.replace(
            changes.rows.select("*", inline("alerts")),
            ["feed_id", "ongoing"],
            keys=changes,
        )

    return StreamJob(
        PAYLOADS_SCHEMA, _aggregate_daily_deliveries, "update", update_alerts, result
    )


def _aggregate_daily_deliveries(payloads: DataFrame) -> DataFrame:
    delivered_at = when(is_fetch_successful(), col("landed_at"))
    return payloads.groupBy("feed_id", col("landed_at").cast("date").alias("day")).agg(
        F.min(delivered_at).alias("first"),
        F.max(delivered_at).alias("last"),
        F.max("landed_at").alias("landed"),
    )


def _merge_deliveries(deliveries: Table, daily_df: DataFrame) -> DataFrame:
    """Merge `daily_df` with its feeds' stored deliveries, returning one row per feed.

    The `days` array is bounded at one entry per calendar day.
    """
    stored_df = deliveries.read_partitions_of(daily_df).join(
        daily_df, "feed_id", "left_semi"
    )
    combined_df = (
        stored_df.select("feed_id", inline("days"))
        .unionByName(daily_df)
        .repartition("feed_id")
    )
    day_summary = struct(
        "day",
        F.min("first").alias("first"),
        *(F.max(name).alias(name) for name in ("last", "landed")),
    )
    merged_df = combined_df.groupBy("feed_id", "day").agg(day_summary.alias("merged"))
    return merged_df.groupBy("feed_id").agg(
        sort_array(collect_list("merged")).alias("days"),
        F.max("merged.last").alias("last_delivery"),
        F.max("merged.landed").alias("last_landing"),
    )


def _alert_struct(silent_from: Column, resumed_at: Column) -> Column:
    return struct(
        silent_from.alias("silent_from"),
        resumed_at.cast("timestamp_ntz").alias("resumed_at"),
    )


def _find_resolved_alerts(feeds: DataFrame, hours: float) -> DataFrame:
    """Return each feed's `alerts` for gaps longer than `hours` between consecutive deliveries."""
    feeds = feeds.withColumn(
        "days", F.filter("days", lambda day: day["last"].isNotNull())
    )
    gaps = transform(
        "days",
        lambda day, index: _alert_struct(day["last"], get("days", index + 1)["first"]),
    )
    alerts = F.filter(
        gaps, lambda gap: hours_between(gap["silent_from"], gap["resumed_at"]) > hours
    )
    return feeds.select("feed_id", lit(False).alias("ongoing"), alerts.alias("alerts"))


def _find_open_alert_changes(
    deliveries: Table, alerts: Table, hours: float
) -> DataFrame:
    """Return the feeds whose open alert differs from the stored one, with the new alert, if any, in `alerts`."""
    feeds = deliveries.read()
    last_delivery = col("last_delivery")
    max_event_time = feeds.agg(F.max("last_landing")).scalar()
    expected_df = feeds.select(
        "feed_id",
        when(hours_between(last_delivery, max_event_time) > hours, last_delivery).alias(
            "due"
        ),
    )
    changed_df = expected_df.join(
        alerts.read().filter("ongoing"), "feed_id", "left"
    ).filter("NOT due <=> silent_from")
    alert = when(isnotnull("due"), _alert_struct(col("due"), lit(None)))
    return changed_df.select(
        "feed_id",
        lit(True).alias("ongoing"),
        array_compact(array(alert)).alias("alerts"),
    )
