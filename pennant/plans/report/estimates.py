"""Approximate metrics across all leagues, using sketches whose size is independent of the row count."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
    xxhash64,
)

from pennant.plans.days import filter_dated_rows

# 2^14 registers take about 8 KB per date and give a standard error of 0.8 percent.
_SKETCH_BITS = 14

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 1000

_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def build_team_sketches(history: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of (league, team name) pairs per date."""
    sketch = hll_sketch_agg(xxhash64("league_id", "team"), _SKETCH_BITS)
    return (
        filter_dated_rows(history).groupBy("snapshot_date").agg(sketch.alias("sketch"))
    )


def estimate_distinct_teams(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the estimated number of distinct `teams` in an inclusive date range."""
    in_range_df = sketches.filter(col("snapshot_date").between(start_date, end_date))
    return in_range_df.agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("teams"))


def team_counts(sketches: DataFrame) -> DataFrame:
    """Estimate the daily, rolling 7-day and cumulative distinct team counts for each date."""
    # The unpartitioned window holds only one row per date, regardless of the size of the history.
    date_window = Window.orderBy(unix_date("snapshot_date"))

    def estimate_teams_since(day_offset: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("sketch").over(date_window.rangeBetween(day_offset, 0))
        )

    return sketches.select(
        "snapshot_date",
        hll_sketch_estimate("sketch").alias("teams_on_date"),
        estimate_teams_since(-6).alias("teams_in_week"),
        estimate_teams_since(Window.unboundedPreceding).alias("teams_to_date"),
    )


def estimate_win_pct_percentiles(history: DataFrame) -> DataFrame:
    """Return the row count and approximate 10th, 50th and 90th percentiles of `win_pct` per date."""
    quantiles = percentile_approx(
        "win_pct", list(_PERCENTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_dated_rows(history)
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("row_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_PERCENTILES))
        )
    )
