"""Report queries over a dataset directory, using the report's default filters."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, inline

from pennant.functions.times import timestamp_ntz_lit
from pennant.operators.skew import adaptive_count_distinct, gather
from pennant.plans.days import filter_dated_rows
from pennant.plans.ingest.documents import validate_payloads
from pennant.plans.ingest.job import select_daily_payloads
from pennant.plans.report import cards, charts, estimates, selectors
from pennant.plans.report.selection import SAVED_SELECTION, apply_selections
from pennant.plans.report.team_summary import TeamSummary
from pennant.schemas import (
    FEED_TEAM_KEY,
    LEAGUE_DAY_KEY,
    LEAGUE_TEAM_KEY,
    MEASURE_COLUMNS,
)
from pennant.sources.dataset import read_history, read_payloads, read_table
from pennant.sources.scratch import scratch_folder
from pennant.sources.tables import overwrite_table

MONTH_STARTS = [date(2026, 5, 1), date(2026, 6, 1), date(2026, 7, 1)]
FIRST_SUMMARY_BEFORE = datetime(2026, 6, 12)
HIGH_WIN_PCT_THRESHOLD = 0.7


def standings_page_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's standings cards: team count, most wins, most losses and freshness."""
    return cards.build_standings_cards(read_history(spark, data_dir))


def trends_page_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's trends cards: freshness, current team count and the leaders' records."""
    return cards.build_trends_cards(read_history(spark, data_dir))


def latest_standings_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coloured points of the wins vs. losses scatter plot for each league's last ingested dates."""
    return charts.build_scatter_points(
        charts.get_last_ingested_rows(_read_selected_history(spark, data_dir))
    )


def single_date_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter points for the first load of the newest last-ingested date, to avoid double counting totals."""
    latest_df = charts.get_last_ingested_rows(
        _read_selected_history(spark, data_dir), newest_only=True
    )
    return charts.build_scatter_points(
        charts.current_records(latest_df, ["league_id", *FEED_TEAM_KEY])
    )


def landed_page_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the trends cards directly from landed payloads, before anything is written."""
    daily_payloads = select_daily_payloads(
        validate_payloads(read_payloads(spark, data_dir))
    )
    rows = daily_payloads.select(
        "*", inline("rows"), col("landed_at").alias("ingested_at")
    )
    return cards.build_selected_trends_cards(SAVED_SELECTION.apply(rows))


def top_teams_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all selected rows for each league's top teams by wins and by losses."""
    return cards.get_top_team_rows(_read_selected_history(spark, data_dir))


def team_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's wins, losses and win percentage by date."""
    return charts.build_trend_points(_read_selected_history(spark, data_dir))


def selector_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds of each league's date and win percentage selectors."""
    return selectors.get_range_bounds(read_history(spark, data_dir))


def selector_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names in each league's team selector, with their sort positions."""
    return selectors.list_teams(_read_selected_history(spark, data_dir))


def selected_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows that match each saved selection."""
    selections = read_table(spark, data_dir, "report_selections")
    selected_df = apply_selections(read_history(spark, data_dir), selections)
    return selected_df.select(
        "selection_id", *FEED_TEAM_KEY, "snapshot_date", *MEASURE_COLUMNS
    )


def selection_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's cards for every saved selection."""
    selections = read_table(spark, data_dir, "report_selections")
    return cards.build_cards_by_selection(read_history(spark, data_dir), selections)


def summarize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the history by league and date, keeping groups whose max win percentage exceeds 70 percent."""
    dated_df = filter_dated_rows(read_history(spark, data_dir))
    measures = {
        "row_count": count("*"),
        "team_count": adaptive_count_distinct(dated_df, LEAGUE_DAY_KEY, "team"),
        "total_wins": F.sum("wins"),
        "total_losses": F.sum("losses"),
        "avg_win_pct": avg("win_pct"),
        "min_win_pct": F.min("win_pct"),
        "max_win_pct": F.max("win_pct"),
    }

    def compute_totals(df: DataFrame) -> DataFrame:
        return charts.summarize(
            df,
            LEAGUE_DAY_KEY,
            measures,
            having=col("max_win_pct") > HIGH_WIN_PCT_THRESHOLD,
        )

    return gather(
        dated_df,
        LEAGUE_DAY_KEY,
        compute_totals,
        hot_job=lambda df: compute_totals(gather(df, LEAGUE_TEAM_KEY)),
    )


def standings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time standings as of the start of May, June and July."""
    return charts.get_standings_as_of(read_history(spark, data_dir), MONTH_STARTS)


def refresh_team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary of the rows ingested before 12 June, merge in the later rows, and return the result."""
    history = read_history(spark, data_dir)
    summary = TeamSummary(spark, scratch_folder(spark, "team-summary"))
    summary.refresh(
        history.filter(col("ingested_at") < timestamp_ntz_lit(FIRST_SUMMARY_BEFORE))
    )
    summary.refresh(history)
    return summary.read()


def approx_distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one team sketch per date and use the sketches to estimate distinct teams per day, week and season."""
    sketches = estimates.build_team_sketches(read_history(spark, data_dir))
    return estimates.team_counts(
        overwrite_table(sketches, scratch_folder(spark, "report"), "team_sketches")
    )


def approx_win_pct_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily win percentage quantiles across all leagues."""
    return estimates.estimate_win_pct_percentiles(read_history(spark, data_dir))


def _read_selected_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return SAVED_SELECTION.apply(read_history(spark, data_dir))
