"""Ingest validation rules, shared by document row arrays and stored snapshot rows."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, isnan, isnotnull, least, lit, struct, when

from pennant.spec import SnapshotSpec

RowPredicate = Callable[[Column], Column]

# Non-blocking rules: violations are reported, but the document isn't rejected.
ADVISORY_RULES = ("win_pct_range",)


def violation(rule: str, observed: Column) -> Column:
    """Build a (rule, observed, blocking) struct."""
    return struct(
        lit(rule).alias("rule"),
        observed.cast("long").alias("observed"),
        lit(rule not in ADVISORY_RULES).alias("blocking"),
    )


def build_rule_metrics(
    row_count: Column,
    team_count: Column,
    count_rows: Callable[[RowPredicate], Column],
    spec: SnapshotSpec,
) -> dict[str, Column]:
    """Map each rule to the metric it checks for one snapshot.

    `team_count` is the number of distinct non-null team names. `count_rows` counts the snapshot's rows that
    match a predicate on their struct of team, wins, losses and win_pct.
    """
    null_team_count = count_rows(lambda row: row["team"].isNull())
    return {
        "team_count": team_count,
        "unnamed_team": null_team_count,
        "null_wins": count_rows(lambda row: _is_null_or_nan(row["wins"])),
        "null_losses": count_rows(lambda row: _is_null_or_nan(row["losses"])),
        "null_win_pct": count_rows(lambda row: _is_null_or_nan(row["win_pct"])),
        "low_wins": count_rows(lambda row: row["wins"] < spec.minimum_total),
        "low_losses": count_rows(lambda row: row["losses"] < spec.minimum_total),
        "duplicate_team": row_count - team_count - least(null_team_count, lit(1)),
        "win_pct_range": count_rows(
            lambda row: ~row["win_pct"].between(0, 1) & ~isnan(row["win_pct"])
        ),
    }


def evaluate_rules(metrics: dict[str, Column], spec: SnapshotSpec) -> Column:
    """Return an array of all violations. The team count must match the spec and all other metrics must be 0."""
    checks = (
        when(
            metric != (spec.expected_teams if rule == "team_count" else 0),
            violation(rule, metric),
        )
        for rule, metric in metrics.items()
    )
    return F.filter(array(*checks), isnotnull)


def _is_null_or_nan(measure: Column) -> Column:
    return measure.isNull() | isnan(measure)
