"""Plausibility checks for loaded snapshots that have already passed validation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    every,
    explode,
    lag,
    row_number,
    when,
    xxhash64,
)

from pennant.operators.joins import join_lookup
from pennant.plans.days import (
    TEAM_DAY,
    filter_dated_rows,
    aggregate_team_days,
    with_deltas,
)
from pennant.schemas import FEED_DAY_KEY

# A team plays at most two games per day (a doubleheader).
MAX_GAMES_PER_DAY = 2

# Published percentages may have as few as three decimal places.
PCT_TOLERANCE = 0.0015

_CONTENT_COLUMNS = ["team", "wins", "losses"]


def win_pct_error() -> Column:
    """Return the absolute difference between published and computed win percentage, or null with no games."""
    games = col("wins") + col("losses")
    return when(games > 0, F.abs(col("win_pct") - col("wins") / games))


def find_cumulative_violations(history: DataFrame) -> DataFrame:
    """Return one row per feed, team, date and violated rule.

    The rules flag cumulative totals that decrease, increase too fast or do not match the win percentage.
    """
    team_days = with_deltas(
        aggregate_team_days(history, F.max(win_pct_error()).alias("pct_error"))
    )
    wins_gained = col("wins_gained")
    losses_gained = col("losses_gained")
    pct_error = col("pct_error")
    max_games = MAX_GAMES_PER_DAY * datediff("snapshot_date", "previous_date")
    rule_exprs = {
        "wins_fell": when(wins_gained < 0, wins_gained),
        "losses_fell": when(losses_gained < 0, losses_gained),
        "too_many_games": when(
            wins_gained + losses_gained > max_games, wins_gained + losses_gained
        ),
        "pct_mismatch": when(pct_error > PCT_TOLERANCE, pct_error),
    }
    violations = team_days.withColumns(rule_exprs).dropna(
        how="all", subset=list(rule_exprs)
    )
    return violations.unpivot(TEAM_DAY, list(rule_exprs), "rule", "observed").dropna(
        subset="observed"
    )


def find_stale_periods(history: DataFrame) -> DataFrame:
    """Find runs of two or more consecutive snapshots of a feed with the same set of teams, wins and losses."""
    unchanged_pairs = _find_unchanged_date_pairs(
        filter_dated_rows(history).select(*FEED_DAY_KEY, *_CONTENT_COLUMNS)
    )
    island_id = col("date_no") - row_number().over(
        Window.partitionBy("feed_id").orderBy("date_no")
    )
    return (
        unchanged_pairs.withColumn("run", island_id)
        .groupBy("feed_id", "run")
        .agg(
            F.min("earlier").alias("first_date"),
            F.max("later").alias("last_date"),
            (count("*") + 1).alias("date_count"),
            F.max("team_count").alias("team_count"),
        )
        .drop("run")
    )


def _find_unchanged_date_pairs(df: DataFrame) -> DataFrame:
    """Return each feed's pairs of consecutive snapshot dates (`earlier`, `later`) with identical content.

    Equal row sets have the same min and max hash, which need very little shuffle to compute. Only the few
    candidate pairs that match on both are then compared row by row.
    """
    row_hash = xxhash64(*_CONTENT_COLUMNS)
    hash_bounds = df.groupBy(FEED_DAY_KEY).agg(
        array(F.min(row_hash), F.max(row_hash)).alias("extremes")
    )
    window = Window.partitionBy("feed_id").orderBy("snapshot_date")
    pairs = hash_bounds.select(
        "feed_id",
        row_number().over(window).alias("date_no"),
        lag("snapshot_date").over(window).alias("earlier"),
        col("snapshot_date").alias("later"),
        (col("extremes") == lag("extremes").over(window)).alias("alike"),
    )
    pair_key = ["feed_id", "date_no", "earlier", "later"]
    candidates = pairs.filter("alike").select(
        *pair_key, explode(array("earlier", "later")).alias("snapshot_date")
    )
    in_both = F.min("snapshot_date") < F.max("snapshot_date")
    rows = (
        join_lookup(df, candidates, FEED_DAY_KEY)
        .groupBy(*pair_key, *_CONTENT_COLUMNS)
        .agg(in_both.alias("on_both"))
    )
    compared_pairs = rows.groupBy(pair_key).agg(
        every("on_both").alias("equal"), count_distinct("team").alias("team_count")
    )
    return compared_pairs.filter("equal")
