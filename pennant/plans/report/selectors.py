"""Ranges and options for the report's filter selectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from pennant.operators.ranking import Ranking
from pennant.schemas import LEAGUE_TEAM_KEY


def get_range_bounds(history: DataFrame) -> DataFrame:
    """Return each league's date and win percentage slider bounds, and its distinct date count."""
    return history.groupBy("league_id").agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        count_distinct("snapshot_date").alias("date_count"),
        F.min("win_pct").alias("low_win_pct"),
        F.max("win_pct").alias("high_win_pct"),
    )


def list_teams(rows: DataFrame) -> DataFrame:
    """Return each league's distinct team names, numbered from 1 in code point order."""
    ranking = Ranking(group=["league_id"], by="team", member=LEAGUE_TEAM_KEY)
    return ranking.apply(rows.select(LEAGUE_TEAM_KEY).distinct()).select(
        *LEAGUE_TEAM_KEY, col("rank").alias("list_position")
    )
