"""Datasets for the report's charts and tables. Rows that map to the same chart point are summed."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, lit, rank, when

from pennant.functions.colours import DivergingScale
from pennant.functions.times import earliest_sort_key
from pennant.operators.joins import join_lookup
from pennant.operators.picks import top_row_per_key
from pennant.operators.skew import gather
from pennant.plans.days import filter_dated_rows
from pennant.schemas import (
    FEED_TEAM_KEY,
    LEAGUE_DAY_KEY,
    LEAGUE_TEAM_KEY,
    MEASURE_COLUMNS,
)
from pennant.sources.scratch import pin

WIN_PCT_SCALE = DivergingScale()


def summarize(
    rows: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Group `rows` by `group_cols`, compute the named aggregates and apply the optional `having` filter."""
    aggregated_df = rows.groupBy(*group_cols).agg(
        *(aggregate.alias(name) for name, aggregate in measures.items())
    )
    return aggregated_df if having is None else aggregated_df.filter(having)


def build_trend_points(rows: DataFrame) -> DataFrame:
    """Sum the measures and count the rows per team and date. Missing dates are not filled."""
    measures = {name: F.sum(name) for name in MEASURE_COLUMNS} | {
        "row_count": count("*")
    }
    return summarize(rows, [*LEAGUE_TEAM_KEY, "snapshot_date"], measures)


def get_last_ingested_rows(rows: DataFrame, *, newest_only: bool = False) -> DataFrame:
    """Return the rows for each league's last ingested dates, which after a backfill aren't its latest dates.

    Dates with the same ingest time tie. All of them are kept, unless `newest_only` is set.
    """
    dates = (
        filter_dated_rows(rows)
        .groupBy(LEAGUE_DAY_KEY)
        .agg(F.max("ingested_at").alias("ingest"))
    )
    sort_order = (
        [desc("ingest"), desc("snapshot_date")] if newest_only else [desc("ingest")]
    )
    ranked_df = dates.withColumn(
        "rank", rank().over(Window.partitionBy("league_id").orderBy(sort_order))
    )
    return join_lookup(
        rows,
        ranked_df.filter(col("rank") == 1).select(LEAGUE_DAY_KEY),
        LEAGUE_DAY_KEY,
        "left_semi",
    )


def build_scatter_points(
    rows: DataFrame, scale: DivergingScale = WIN_PCT_SCALE
) -> DataFrame:
    """Build one point per league and team, with summed measures and a colour based on win percentage."""
    points = pin(
        summarize(
            rows, LEAGUE_TEAM_KEY, {name: F.sum(name) for name in MEASURE_COLUMNS}
        )
    )
    maxima = points.groupBy("league_id").agg(F.max("win_pct").alias("top"))
    colour = scale.colour(col("win_pct"), col("top"))
    return join_lookup(points, maxima, ["league_id"]).select(
        *LEAGUE_TEAM_KEY, *MEASURE_COLUMNS, colour.alias("colour")
    )


def current_records(rows: DataFrame, keys: Sequence[str] = FEED_TEAM_KEY) -> DataFrame:
    """Return the latest dated row per key, breaking ties by earliest ingest time, then by highest measures."""
    dated_df = filter_dated_rows(rows).select(
        *keys, "snapshot_date", *MEASURE_COLUMNS, "ingested_at"
    )
    return top_row_per_key(
        dated_df,
        keys,
        ["snapshot_date", earliest_sort_key(col("ingested_at")), *MEASURE_COLUMNS],
    )


def get_standings_as_of(history: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Return point-in-time `current_records`, using only rows ingested before the start of each `as_of` date."""
    # Rank each row only at the first as-of date after its ingest, then carry the top rows forward to later dates.
    ingest_date = col("ingested_at").cast("date")
    first_as_of = coalesce(
        *(when(ingest_date < day, day) for day in sorted(as_of_dates))
    )
    eligible_df = history.filter(ingest_date < max(as_of_dates)).withColumn(
        "first_known", first_as_of
    )

    def compute_standings(df: DataFrame) -> DataFrame:
        latest_df = current_records(df, [*FEED_TEAM_KEY, "first_known"])
        exploded_df = latest_df.withColumn("as_of", explode(lit(list(as_of_dates))))
        return current_records(
            exploded_df.filter(col("as_of") >= col("first_known")),
            ["as_of", *FEED_TEAM_KEY],
        )

    return gather(filter_dated_rows(eligible_df), FEED_TEAM_KEY, compute_standings)
