"""Streaming ingestion, validation and loading of landed payloads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, isnotnull, isnull, struct

from pennant.plans.ingest.documents import validate_payloads
from pennant.plans.ingest.job import LANDING_ORDER, select_daily_payloads, store_judged
from pennant.plans.quality.discovery import filter_unvalidated
from pennant.plans.quality.verdicts import validate_snapshot_rows
from pennant.schemas import FEED_DAY_KEY, PAYLOADS_SCHEMA, SNAPSHOT_KEY
from pennant.session import run_concurrently
from pennant.sources.scratch import checkpoint_with_count
from pennant.sources.tables import (
    LocatedRows,
    collect_source_partitions,
    locate_partitions,
)
from pennant.sources.warehouse import Warehouse
from pennant.streaming.job import StreamJob


def snapshot_stream(warehouse: Warehouse) -> StreamJob:
    """Stream landed payloads into the quarantine, raw, validation log and history tables.

    The raw table keeps each day's latest accepted payload and the history table keeps the earliest, ordered
    by landing time rather than file discovery order. A history row's `ingested_at` is that landing time.
    Writes are immediately visible to the report.
    """
    return StreamJob(
        schema=PAYLOADS_SCHEMA,
        transform=partial(_validate_batch, warehouse),
        output_mode="append",
        store_batch=lambda validated_df, _: _write_batch(warehouse, validated_df),
        result=warehouse.history,
    )


def _validate_batch(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    # Repartition to parallelize parsing: a large batch compresses into a few row groups, each read by one task.
    parallelism = warehouse.spark.sparkContext.defaultParallelism
    return validate_payloads(
        payloads.repartition(parallelism, "payload_id"), warehouse.spec
    )


def _write_batch(warehouse: Warehouse, validated_df: DataFrame) -> None:
    # Each table is updated based on its own contents, so replaying a batch completes any unfinished writes.
    days = locate_partitions(
        select_daily_payloads(validated_df, warehouse.spec, first=True),
        warehouse.history,
    )
    run_concurrently(
        warehouse.spark,
        partial(store_judged, warehouse, validated_df),
        partial(_log_validation_results, warehouse, days.rows),
        partial(_upsert_history, warehouse, days),
    )


def _log_validation_results(warehouse: Warehouse, days: DataFrame) -> None:
    pending_df, pending_count = checkpoint_with_count(
        filter_unvalidated(days, warehouse.log.read())
    )
    if pending_count:
        results_df = validate_snapshot_rows(
            pending_df, pending_df.select(*SNAPSHOT_KEY, inline("rows")), warehouse.spec
        )
        timestamps_df = pending_df.select(
            *SNAPSHOT_KEY, col("landed_at").alias("validated_at")
        )
        warehouse.log.published_at_once().append(
            results_df.join(timestamps_df, SNAPSHOT_KEY)
        )


def _upsert_history(warehouse: Warehouse, days: LocatedRows) -> None:
    """Insert days missing from the history table and replace days loaded from a later payload.

    Existing days with no `payload_id` are left unchanged. The ingest rules include the snapshot validation
    rules, so accepted days need no further quality check.
    """
    history = warehouse.history.published_at_once()
    earliest_payload = F.min(
        struct(col("ingested_at").alias("landed_at"), "payload_id")
    )
    loaded_df = (
        history.read_partitions_of(days)
        .groupBy(FEED_DAY_KEY)
        .agg(earliest_payload.alias("loaded"), collect_source_partitions())
    )
    is_earlier = isnotnull("loaded.payload_id") & (
        struct(*LANDING_ORDER) < col("loaded")
    )
    updates_df = days.rows.join(loaded_df, FEED_DAY_KEY, "left").filter(
        isnull("loaded") | is_earlier
    )
    history.upsert(
        updates_df.select("*", inline("rows"), col("landed_at").alias("ingested_at")),
        FEED_DAY_KEY,
    )
