"""Trend queries that run against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from pennant.plans.days import aggregate_team_days, with_deltas
from pennant.plans.trends import leagues, teams
from pennant.sources.dataset import read_history
from pennant.sources.scratch import scratch_folder
from pennant.sources.tables import overwrite_table


def daily_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's win and loss deltas between consecutive snapshots."""
    return with_deltas(_read_team_days(spark, data_dir))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's record over the trailing week for every snapshot date."""
    return teams.compute_rolling_form(_read_team_days(spark, data_dir))


def longest_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest winning and losing streaks."""
    return teams.find_longest_streaks(_read_team_days(spark, data_dir))


def record_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as one validity interval per unchanged win-loss record, and return that table."""
    intervals = teams.build_validity_intervals(_read_team_days(spark, data_dir))
    return overwrite_table(
        intervals, scratch_folder(spark, "trends"), "record_intervals"
    )


def trend_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's time series, forward-filled over dates that have no snapshot."""
    return teams.forward_fill_gaps(_read_team_days(spark, data_dir))


def win_pace_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's wins per day and its projected wins four weeks ahead."""
    return teams.fit_pace_lines(_read_team_days(spark, data_dir))


def simplified_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's wins-minus-losses series, simplified with a tolerance of three games."""
    return teams.find_margin_turning_points(_read_team_days(spark, data_dir))


def daily_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's league rank and games behind for every snapshot date."""
    return leagues.compute_daily_standings(read_history(spark, data_dir))


def weekly_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-week standings with each team's league rank and week-over-week rank gain."""
    return leagues.compute_weekly_standings(read_history(spark, data_dir))


def lead_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges during which each team led its league in wins."""
    return leagues.find_lead_spells(read_history(spark, data_dir))


def elimination_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's elimination number for finishing with the most wins in its feed."""
    return leagues.compute_elimination_numbers(read_history(spark, data_dir))


def _read_team_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_team_days(read_history(spark, data_dir))
