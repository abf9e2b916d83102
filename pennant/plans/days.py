"""Daily team aggregates, the basis for all time series of cumulative totals.

Each aggregate holds the max wins and max losses for one feed, team and date. A team therefore has at most
one row per calendar date regardless of duplicate loads, which bounds the size of its window partitions.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    lag,
    max_by,
    struct,
    try_divide,
    when,
)

from pennant.operators.skew import gather
from pennant.schemas import FEED_TEAM_KEY

TOTAL_COLUMNS = ["wins", "losses"]
TEAM_DAY = [*FEED_TEAM_KEY, "snapshot_date"]


def filter_dated_rows(history: DataFrame) -> DataFrame:
    """Return rows with a non-null snapshot date. Unlike `dropna`, this filter is pushed down to the scan."""
    return history.filter(isnotnull("snapshot_date"))


def aggregate_team_days(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per feed, team and date, with max wins, max losses and any `extra_aggs`."""
    totals = [F.max(name).alias(name) for name in TOTAL_COLUMNS]
    return gather(
        filter_dated_rows(history),
        FEED_TEAM_KEY,
        lambda df: df.groupBy(TEAM_DAY).agg(*totals, *extra_aggs),
        regroup=True,
    )


def team_date_window() -> WindowSpec:
    """Return a window partitioned by feed and team, ordered by ascending snapshot date."""
    return Window.partitionBy(FEED_TEAM_KEY).orderBy("snapshot_date")


def with_deltas(days: DataFrame) -> DataFrame:
    """Add `previous_date` and the win and loss deltas since that date. All are null on a team's first date."""
    deltas = {
        f"{name}_gained": col(name) - lag(name).over(team_date_window())
        for name in TOTAL_COLUMNS
    }
    return days.withColumns(
        {"previous_date": lag("snapshot_date").over(team_date_window()), **deltas}
    )


def get_records_as_of(history: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return a `records` array per team with its latest (wins, losses) as of each date, or null if none.

    Rows are bucketed into the intervals between `dates` and compared only within their interval. Selecting the
    latest requires a sort, so `gather` repartitions the rows first: a task that scans highly compressed files
    would have too many rows to sort.
    """
    snapshot_date = col("snapshot_date")
    bucket = coalesce(
        *(when(snapshot_date <= as_of, as_of) for as_of in sorted(dates))
    ).alias("stretch_end")
    latest_totals = [
        F.max(struct(snapshot_date, name))[name].alias(name) for name in TOTAL_COLUMNS
    ]
    bucket_end = col("stretch_end")
    records = array(
        *(
            max_by(struct(*TOTAL_COLUMNS), when(bucket_end <= as_of, bucket_end))
            for as_of in dates
        )
    )

    def aggregate_records(df: DataFrame) -> DataFrame:
        bucket_totals = df.groupBy(*FEED_TEAM_KEY, bucket).agg(*latest_totals)
        return bucket_totals.groupBy(FEED_TEAM_KEY).agg(records.alias("records"))

    return gather(
        history.filter(snapshot_date <= max(dates)), FEED_TEAM_KEY, aggregate_records
    )


def period_win_pct(wins_gained: Column, losses_gained: Column) -> Column:
    """Return a period's win percentage, or null if no games were played or a total was corrected downwards."""
    win_pct = try_divide(wins_gained, wins_gained + losses_gained)
    return when((wins_gained >= 0) & (losses_gained >= 0), win_pct)
