"""Detailed data quality diagnostics for troubleshooting and repairing raw snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    struct,
    when,
)

from pennant.operators.skew import adaptive_count_distinct
from pennant.plans.quality.rules import evaluate_rules, build_rule_metrics
from pennant.plans.quality.verdicts import has_null_required_value
from pennant.schemas import REQUIRED_COLUMNS, SNAPSHOT_KEY
from pennant.spec import DEFAULT_SPEC, SnapshotSpec


def find_snapshot_violations(
    snapshots: DataFrame, raw: DataFrame, spec: SnapshotSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return one row per snapshot and violated ingest rule.

    Ingest rules are stricter than snapshot validation: they also catch NaN, low totals and impossible percentages.
    """
    row = struct(*REQUIRED_COLUMNS)
    team_count = adaptive_count_distinct(raw, SNAPSHOT_KEY, "team")
    metrics = build_rule_metrics(
        count("*"), team_count, lambda predicate: count_if(predicate(row)), spec
    )
    # `find_incomplete_rows` reports rows with a missing team name individually.
    del metrics["unnamed_team"]
    aggregated = raw.groupBy(SNAPSHOT_KEY).agg(
        *(metric.alias(rule) for rule, metric in metrics.items())
    )
    snapshot_metrics = (
        snapshots.select(SNAPSHOT_KEY)
        .join(aggregated, SNAPSHOT_KEY, "left")
        .fillna(0, list(metrics))
    )
    violations = evaluate_rules({rule: col(rule) for rule in metrics}, spec)
    return snapshot_metrics.select(*SNAPSHOT_KEY, inline(violations)).drop("blocking")


def find_incomplete_rows(raw: DataFrame) -> DataFrame:
    """Return rows with nulls in required columns, with those column names comma-separated in `null_columns`."""
    null_columns = concat_ws(
        ",", *(when(isnull(name), name) for name in REQUIRED_COLUMNS)
    )
    return raw.filter(has_null_required_value()).select(
        *SNAPSHOT_KEY, *REQUIRED_COLUMNS, null_columns.alias("null_columns")
    )
