"""Completeness, timeliness and reconciliation audits for the standings history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    forall,
    isnan,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    when,
)

from pennant.functions.names import parse_name_date
from pennant.functions.times import hours_between
from pennant.operators.joins import Lookup, join_lookup
from pennant.operators.ranking import Ranking
from pennant.plans.days import filter_dated_rows
from pennant.plans.quality.discovery import with_name_date
from pennant.plans.quality.verdicts import FAIL, PASS, passed
from pennant.schemas import (
    FEED_DAY_KEY,
    MEASURE_COLUMNS,
    REQUIRED_COLUMNS,
    SNAPSHOT_KEY,
)
from pennant.sources.scratch import pin
from pennant.spec import DEFAULT_SPEC, SnapshotSpec


def find_missing_days(history: DataFrame) -> DataFrame:
    """Return each feed's date gaps between its first date and the latest date across all feeds.

    `is_open` marks a gap that extends to that latest date, meaning the feed is stale.
    """
    feed_days = filter_dated_rows(history).select(FEED_DAY_KEY).distinct()
    latest_date = history.agg(F.max("snapshot_date")).scalar()
    next_date = lead("snapshot_date").over(
        Window.partitionBy("feed_id").orderBy("snapshot_date")
    )
    gap_end = coalesce(date_sub("next_date", 1), latest_date)
    gaps = feed_days.withColumn("next_date", next_date).withColumn("gap_end", gap_end)
    return gaps.filter(col("gap_end") > col("snapshot_date")).select(
        "feed_id",
        date_add("snapshot_date", 1).alias("gap_start"),
        "gap_end",
        datediff("gap_end", "snapshot_date").cast("long").alias("missing_days"),
        isnull("next_date").alias("is_open"),
    )


def plan_backfill(
    gaps: DataFrame,
    validation_results: DataFrame,
    validated_payloads: DataFrame,
    spec: SnapshotSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return the cheapest backfill `action` for each date in the gaps from `find_missing_days`.

    The action is `load` if the stored snapshot passes validation, `ingest` if an accepted payload has landed,
    `repair` if only an invalid snapshot or payload exists, and `request` if there is no source data.
    """
    offset = explode(sequence(lit(0), datediff("gap_end", "gap_start")))
    missing_days = gaps.withColumn("offset", offset).select(
        "feed_id", date_add("gap_start", col("offset")).alias("snapshot_date")
    )
    snapshots = with_name_date(validation_results, spec).select(
        *FEED_DAY_KEY, passed().alias("passes")
    )
    payloads = validated_payloads.groupBy(FEED_DAY_KEY).agg(
        bool_or("accepted").alias("accepted")
    )
    action = (
        when(col("passes"), "load")
        .when(col("accepted"), "ingest")
        .when(isnotnull("passes") | isnotnull("accepted"), "repair")
        .otherwise("request")
    )
    sources = missing_days.join(snapshots, FEED_DAY_KEY, "left").join(
        payloads, FEED_DAY_KEY, "left"
    )
    return sources.select(*FEED_DAY_KEY, action.alias("action"))


def audit_lineage(
    catalog: DataFrame,
    validation_log: DataFrame,
    history: DataFrame,
    spec: SnapshotSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return the lineage `state` of each feed and date in the catalog, validation log or history.

    A date in the history is `loaded`, or `loaded_unchecked` if it has no PASS. Any other date is `pending`
    if it has no validation result and `failed` if it has only FAILs. If it passed but was not loaded, it is
    `stranded` while its snapshot is still stored and `lost` otherwise.
    """

    def parse_snapshot_date(column_name: str) -> Column:
        return parse_name_date(col(column_name), spec.prefix).alias("snapshot_date")

    stored = catalog.select(
        "feed_id", parse_snapshot_date("table_name"), lit(True).alias("is_stored")
    )
    logged = validation_log.select(
        "feed_id", parse_snapshot_date("snapshot_name"), passed().alias("passed")
    )
    loaded = history.select(*FEED_DAY_KEY, lit(True).alias("is_loaded"))
    feed_days = (
        stored.unionByName(logged, allowMissingColumns=True)
        .unionByName(loaded, allowMissingColumns=True)
        .groupBy(FEED_DAY_KEY)
        .agg(
            *(
                bool_or(flag).alias(flag)
                for flag in ("is_stored", "is_loaded", "passed")
            )
        )
        .dropna(subset="snapshot_date")
        .fillna(False, ["is_stored", "is_loaded"])
    )
    has_passed = col("passed")
    state = (
        when(col("is_loaded") & has_passed, "loaded")
        .when(col("is_loaded"), "loaded_unchecked")
        .when(has_passed.isNull(), "pending")
        .when(~has_passed, "failed")
        .when(col("is_stored"), "stranded")
        .otherwise("lost")
    )
    validation_status = when(has_passed, PASS).when(~has_passed, FAIL)
    return feed_days.withColumns({"verdict": validation_status, "state": state}).drop(
        "passed"
    )


def reconcile(
    raw: DataFrame, history: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count the unmatched raw and history rows for each feed and date present in both.

    Rows are matched one-to-one on team and measures, so an extra duplicate counts as unmatched. Null and NaN
    values never match.
    """
    raw_days = with_name_date(raw.select(SNAPSHOT_KEY).distinct(), spec)
    common_days = Lookup.of(
        raw_days.join(history.select(FEED_DAY_KEY).distinct(), FEED_DAY_KEY)
    )

    raw_rows = join_lookup(
        raw.withColumnRenamed("snapshot_date", "stated"), common_days, SNAPSHOT_KEY
    )
    raw_rows = raw_rows.withColumn(
        "misdated", ~col("stated").eqNullSafe(col("snapshot_date"))
    )
    history_rows = join_lookup(history, common_days, FEED_DAY_KEY, "left_semi")
    row_counts = (
        raw_rows.unionByName(history_rows, allowMissingColumns=True)
        .groupBy(*FEED_DAY_KEY, *REQUIRED_COLUMNS)
        .agg(
            count("snapshot_name").alias("stored"),
            count_if(isnull("snapshot_name")).alias("loaded"),
            count_if("misdated").alias("misdated"),
        )
    )
    is_comparable = isnotnull("team") & forall(
        array(*MEASURE_COLUMNS), lambda x: x.isNotNull() & ~isnan(x)
    )
    matched_count = F.sum(when(is_comparable, least("stored", "loaded")).otherwise(0))
    only_raw = F.sum("stored") - matched_count
    only_history = F.sum("loaded") - matched_count
    return row_counts.groupBy(FEED_DAY_KEY).agg(
        F.sum("stored").alias("raw_rows"),
        F.sum("loaded").alias("history_rows"),
        only_raw.alias("only_raw"),
        only_history.alias("only_history"),
        (only_raw + only_history == 0).alias("in_sync"),
        F.sum("misdated").alias("misdated_rows"),
    )


def compute_load_delays(history: DataFrame) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum load delay per league.

    The delay is the number of hours from a snapshot date to its first load. A load counts as a backfill if
    a later date of the same feed was loaded before it.
    """
    load_key = ["league_id", *FEED_DAY_KEY]
    loads = (
        filter_dated_rows(history)
        .groupBy(load_key)
        .agg(F.min("ingested_at").alias("loaded_at"))
    )
    date_desc_window = Window.partitionBy("league_id", "feed_id").orderBy(
        desc("snapshot_date")
    )
    loads = loads.select(
        *load_key,
        hours_between(col("snapshot_date"), col("loaded_at")).alias("hours"),
        (F.min("loaded_at").over(date_desc_window) < col("loaded_at")).alias(
            "backfill"
        ),
    )

    def percentile(percent: int) -> Column:
        within_percentile = (col("rank") - 1) * 100 < col("group_size") * percent
        return F.max(when(within_percentile, col("hours")))

    return (
        Ranking(group=["league_id"], by="hours", member=load_key)
        .apply(pin(loads))
        .groupBy("league_id")
        .agg(
            count("*").alias("load_count"),
            percentile(50).alias("median_hours"),
            percentile(95).alias("p95_hours"),
            F.max("hours").alias("max_hours"),
            count_if("backfill").alias("backfill_count"),
        )
    )
