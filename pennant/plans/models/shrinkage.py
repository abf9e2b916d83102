"""Estimate each team's true win percentage by empirical Bayes shrinkage towards 0.5.

A win percentage over n games has a sampling variance of 0.25 / n. A league's `spread` is the between-team
variance in excess of that, computed with the Paule-Mandel (1982) estimator.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnan, lit, when

from pennant.operators.joins import join_lookup
from pennant.operators.picks import top_row_per_key
from pennant.plans.days import filter_dated_rows
from pennant.schemas import LEAGUE_TEAM_KEY
from pennant.sources.scratch import pin, checkpoint_with_metrics

# A league has converged once its weighted mean squared deviation is within this tolerance of 1.
_TOLERANCE = 1e-10


def shrink_win_pct(history: DataFrame) -> DataFrame:
    """Return the latest `win_share`, league `spread` and `regressed_pct` per league and team with games played."""
    record_cols = ["snapshot_date", "wins", "losses"]
    latest = top_row_per_key(
        filter_dated_rows(history).select(*LEAGUE_TEAM_KEY, *record_cols),
        LEAGUE_TEAM_KEY,
        record_cols,
    )
    games = col("wins") + col("losses")
    teams = latest.filter(games > 0).select(
        *LEAGUE_TEAM_KEY, games.alias("games"), (col("wins") / games).alias("win_share")
    )
    teams = pin(teams)
    reliability = col("spread") / (col("spread") + _sampling_variance())
    with_spread = join_lookup(teams, estimate_league_spreads(teams), ["league_id"])
    return with_spread.withColumn(
        "regressed_pct", 0.5 + (col("win_share") - 0.5) * reliability
    )


def estimate_league_spreads(teams: DataFrame) -> DataFrame:
    """Solve mean((win_share - 0.5)^2 / (v + 0.25 / games)) = 1 for v per league, using 0 if no root is positive.

    Teams with the same game count are pre-aggregated into one term. The reciprocal of the mean is concave and
    nearly linear in v, so Newton's method converges from 0 in a few iterations, each one aggregation over all leagues.
    """
    sum_of_squares = F.sum(F.pow(col("win_share") - 0.5, 2)).alias("deviation")
    terms = pin(
        teams.groupBy("league_id", "games").agg(
            count("*").alias("teams"), sum_of_squares
        )
    )
    variance = col("spread") + _sampling_variance()
    mean, neg_derivative = (
        F.sum(col("deviation") / variance**power) / F.sum("teams") for power in (1, 2)
    )
    next_spread = F.max("spread") + when(
        mean > 1, mean * (mean - 1) / neg_derivative
    ).otherwise(0)

    current = terms.withColumn("spread", lit(0.0))
    while True:
        leagues = current.groupBy("league_id").agg(
            next_spread.alias("spread"), mean.alias("mean")
        )
        leagues, unconverged_count = checkpoint_with_metrics(
            leagues, count_if((col("mean") > 1 + _TOLERANCE) & ~isnan("mean"))
        )
        if not unconverged_count:
            return leagues.drop("mean")
        current = terms.join(leagues, "league_id")


def _sampling_variance() -> Column:
    return 0.25 / col("games")
