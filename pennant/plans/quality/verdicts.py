"""PASS/FAIL validation of stored snapshots, and queries over the validation log."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    sort_array,
    when,
)

from pennant.functions.names import parse_name_date
from pennant.operators.skew import gather
from pennant.schemas import REQUIRED_COLUMNS, SNAPSHOT_KEY
from pennant.spec import DEFAULT_SPEC, SnapshotSpec

PASS = "PASS"
FAIL = "FAIL"

PROFILE_COLUMNS = ["total_rows", "distinct_teams", "null_issues"]


def passed() -> Column:
    """Return whether the validation status is PASS."""
    return col("status") == PASS


def failed() -> Column:
    """Return whether the validation status is FAIL."""
    return col("status") == FAIL


def has_null_required_value() -> Column:
    """Return whether a row's team, wins, losses or win percentage is null. NaN doesn't count as null."""
    return reduce(or_, (isnull(name) for name in REQUIRED_COLUMNS))


def _with_status(profiles: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Add `status`. PASS requires one complete row per expected team and a parseable date in the snapshot name."""
    is_valid = (
        (col("total_rows") == spec.expected_teams)
        & (col("distinct_teams") == spec.expected_teams)
        & (col("null_issues") == 0)
        & parse_name_date(col("snapshot_name"), spec.prefix).isNotNull()
    )
    return profiles.withColumn("status", when(is_valid, PASS).otherwise(FAIL))


def team_counts(raw: DataFrame) -> DataFrame:
    """Compute `total_rows` and `null_issues` per snapshot and team, the only counts that validation needs."""
    count_aggs = count("*").alias("total_rows"), count_if(
        has_null_required_value()
    ).alias("null_issues")
    return gather(
        raw, SNAPSHOT_KEY, lambda df: df.groupBy(*SNAPSHOT_KEY, "team").agg(*count_aggs)
    )


def validate_counts(
    snapshots: DataFrame, counts: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return one validation result per snapshot from the output of `team_counts`."""
    snapshot_keys = snapshots.select(*SNAPSHOT_KEY, lit(True).alias("listed"))
    profiles = (
        counts.unionByName(snapshot_keys, allowMissingColumns=True)
        .groupBy(SNAPSHOT_KEY)
        .agg(
            F.sum("total_rows").alias("total_rows"),
            count("total_rows").alias("distinct_teams"),
            F.sum("null_issues").alias("null_issues"),
            bool_or("listed").alias("listed"),
        )
    )
    return _with_status(
        profiles.filter("listed").drop("listed").fillna(0, PROFILE_COLUMNS), spec
    )


def validate_snapshot_rows(
    snapshots: DataFrame, raw: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return one validation result per snapshot, using a single scan of `raw` for all snapshots.

    An empty snapshot fails with zero counts. A null team name counts as one distinct team.
    """
    return validate_counts(snapshots, team_counts(raw), spec)


def find_stale_validation_results(
    snapshots: DataFrame,
    raw: DataFrame,
    validation_log: DataFrame,
    spec: SnapshotSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return snapshots whose current status differs from the log, which an incremental load never detects.

    `finding` is "repaired" if the log has only FAILs and the snapshot now passes, and "spoiled" if the log
    has a PASS and the snapshot now fails.
    """
    logged_df = validation_log.groupBy(SNAPSHOT_KEY).agg(
        bool_or(passed()).alias("ever_passed")
    )
    current_df = validate_snapshot_rows(snapshots, raw, spec).join(
        logged_df, SNAPSHOT_KEY
    )
    changed_df = current_df.filter(passed() != col("ever_passed")).drop("ever_passed")
    return changed_df.withColumn(
        "finding", when(passed(), "repaired").otherwise("spoiled")
    )


def evaluate_failure_gate(validation_log: DataFrame) -> DataFrame:
    """Return each feed's PASS and FAIL counts, whether any FAIL blocks it, and its sorted failed snapshot names."""
    return validation_log.groupBy("feed_id").agg(
        count_if(passed()).alias("pass_count"),
        count_if(failed()).alias("fail_count"),
        bool_or(failed()).alias("blocked"),
        sort_array(collect_set(when(failed(), col("snapshot_name")))).alias(
            "failed_snapshots"
        ),
    )


def summarize_log(validation_log: DataFrame, feeds: DataFrame) -> DataFrame:
    """Aggregate the log by league and status. Feeds missing from `feeds` are grouped under a null league."""
    # Pre-aggregate so the join sees at most two rows per feed, however skewed the log is.
    feed_totals = validation_log.groupBy("feed_id", "status").agg(
        count("*").alias("log_rows"),
        count_distinct("snapshot_name").alias("snapshot_count"),
        *(F.sum(name).alias(name) for name in PROFILE_COLUMNS),
        F.max("validated_at").alias("validated_at"),
    )
    with_league = feed_totals.join(
        feeds.select("feed_id", "league_id"), "feed_id", "left"
    )
    return with_league.groupBy("league_id", "status").agg(
        *(
            F.sum(name).alias(name)
            for name in ["log_rows", "snapshot_count", *PROFILE_COLUMNS]
        ),
        F.max("validated_at").alias("last_validated_at"),
    )
