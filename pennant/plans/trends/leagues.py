"""Team comparisons within a league. Leagues can be arbitrarily large, so no window spans a league's teams."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    greatest,
    lag,
    lit,
    row_number,
    weekday,
    when,
)

from pennant.operators.joins import join_lookup
from pennant.operators.picks import top_row_per_key, max_rows_per_key
from pennant.operators.ranking import Ranking
from pennant.operators.skew import gather
from pennant.plans.days import filter_dated_rows, aggregate_team_days
from pennant.schemas import LEAGUE_DAY_KEY, LEAGUE_TEAM_KEY, MEASURE_COLUMNS
from pennant.sources.scratch import pin

SEASON_GAMES = 162


def compute_daily_standings(history: DataFrame) -> DataFrame:
    """Compute each team's daily rank by win percentage and its games behind the best record."""
    margin = col("wins") - col("losses")
    ranking = Ranking(
        LEAGUE_DAY_KEY,
        "win_pct",
        LEAGUE_TEAM_KEY,
        descending=True,
        maxima={"best_margin": margin},
    )

    def aggregate_by_team(df: DataFrame) -> DataFrame:
        return df.groupBy(*LEAGUE_DAY_KEY, "team").agg(
            *(F.max(name).alias(name) for name in MEASURE_COLUMNS)
        )

    ranked = gather(
        filter_dated_rows(history),
        LEAGUE_DAY_KEY,
        job=lambda df: ranking.apply(aggregate_by_team(df), small_groups=True),
        hot_job=lambda df: ranking.apply(
            aggregate_by_team(gather(df, LEAGUE_TEAM_KEY))
        ),
    )
    return ranked.select(
        *LEAGUE_DAY_KEY,
        "team",
        *MEASURE_COLUMNS,
        col("rank").alias("league_rank"),
        ((col("best_margin") - margin) / 2).alias("games_behind"),
    )


def compute_weekly_standings(history: DataFrame) -> DataFrame:
    """Return each team's latest row per week (starting Monday), with its rank and week-over-week rank gain."""
    week_start = date_sub("snapshot_date", weekday("snapshot_date")).alias("week_start")
    dated_rows = filter_dated_rows(history).select(
        *LEAGUE_TEAM_KEY, week_start, "snapshot_date", *MEASURE_COLUMNS
    )
    weekly_latest = top_row_per_key(
        dated_rows,
        [*LEAGUE_TEAM_KEY, "week_start"],
        ["snapshot_date", *MEASURE_COLUMNS],
    )
    ranked = Ranking(
        ["league_id", "week_start"], "win_pct", LEAGUE_TEAM_KEY, descending=True
    ).apply(weekly_latest)

    week_window = Window.partitionBy(LEAGUE_TEAM_KEY).orderBy("week_start")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(week_window)) == 7
    )
    return ranked.select(
        *weekly_latest.columns,
        col("rank").alias("league_rank"),
        when(is_consecutive_week, lag("rank").over(week_window) - col("rank")).alias(
            "rank_gain"
        ),
    )


def find_lead_spells(history: DataFrame) -> DataFrame:
    """Find each run of a league's consecutive snapshot dates on which a team led in wins, including ties."""
    dated_rows = filter_dated_rows(history).select(*LEAGUE_DAY_KEY, "team", "wins")
    date_no = row_number().over(
        Window.partitionBy("league_id").orderBy("snapshot_date")
    )
    daily_max_wins = (
        dated_rows.groupBy(LEAGUE_DAY_KEY)
        .agg(F.max("wins").alias("wins"))
        .withColumn("date_no", date_no)
    )
    leaders = pin(
        join_lookup(dated_rows, daily_max_wins, [*LEAGUE_DAY_KEY, "wins"]).distinct()
    )
    leader_counts = leaders.groupBy(LEAGUE_DAY_KEY).agg(count("*").alias("leaders"))

    # Gaps and islands: the league's date number minus the team's row number is constant within a spell.
    spell_id = col("date_no") - row_number().over(
        Window.partitionBy(LEAGUE_TEAM_KEY).orderBy("date_no")
    )
    return (
        join_lookup(leaders, leader_counts, LEAGUE_DAY_KEY)
        .withColumn("spell", spell_id)
        .groupBy(*LEAGUE_TEAM_KEY, "spell")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            count("*").alias("dates_led"),
            count_if(col("leaders") == 1).alias("dates_alone"),
        )
        .drop("spell")
    )


def compute_elimination_numbers(
    history: DataFrame, season_games: int = SEASON_GAMES
) -> DataFrame:
    """Compute each team's elimination number as of its feed's latest snapshot date.

    The `elimination_number` is the combined number of team losses and leader wins that would end the team's
    chance of finishing with the most wins in its feed. It is 0 for eliminated teams and null for leaders.
    """
    latest_records = pin(
        aggregate_team_days(max_rows_per_key(history, ["feed_id"], "snapshot_date"))
    )
    leader_wins = latest_records.groupBy("feed_id").agg(
        F.max("wins").alias("leader_wins")
    )
    games_left = greatest(season_games - col("wins") - col("losses"), lit(0.0))
    wins_behind = col("leader_wins") - col("wins")
    elimination_number = when(
        wins_behind > 0, greatest(games_left - wins_behind + 1, lit(0.0))
    )
    with_leader_wins = join_lookup(latest_records, leader_wins, ["feed_id"])
    return with_leader_wins.withColumns(
        {"games_left": games_left, "elimination_number": elimination_number}
    )
