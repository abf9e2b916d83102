"""Model entry points that run against a dataset directory. Models and metrics are saved to the shared directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from pennant.plans.models import anomalies, clusters, failure_risk, forecast, shrinkage
from pennant.sources.dataset import read_history, read_table
from pennant.sources.scratch import pin, scratch_folder
from pennant.sources.tables import overwrite_table

CUTOFF = date(2026, 6, 12)
PROFILE_DATES = [date(2026, 5, 1) + timedelta(weeks=2 * step) for step in range(6)]


def regressed_win_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each team's win percentage towards 0.5 based on its league's between-team variance."""
    return shrinkage.shrink_win_pct(read_history(spark, data_dir))


def win_share_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each team's win percentage for the four weeks after 12 June and return predictions with actuals."""
    history = read_history(spark, data_dir)
    output_dir = scratch_folder(spark, "win-share-forecast")
    forecast.train(history, CUTOFF, output_dir)
    scored = overwrite_table(
        forecast.score(history, CUTOFF, output_dir), output_dir, "scores"
    )
    overwrite_table(forecast.evaluate(scored), output_dir, "quality")
    return scored


def team_trend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams into five clusters by season trend, and save each cluster's mean profile and size."""
    profiles = clusters.build_season_profiles(
        read_history(spark, data_dir), PROFILE_DATES
    )
    assignments = clusters.assign_clusters(profiles)
    output_dir = scratch_folder(spark, "trend-clusters")
    overwrite_table(
        clusters.describe_clusters(assignments, len(PROFILE_DATES)),
        output_dir,
        "clusters",
    )
    return assignments


def snapshot_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the failure risk model on logged snapshots dated before 12 June and score the rest."""
    daily_features = pin(
        failure_risk.build_daily_features(read_table(spark, data_dir, "validation_log"))
    )
    output_dir = scratch_folder(spark, "failure-risk")
    failure_risk.train(daily_features, CUTOFF, output_dir)
    scored = failure_risk.score(daily_features, CUTOFF, output_dir)
    overwrite_table(failure_risk.evaluate(scored), output_dir, "quality")
    return scored


def snapshot_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the anomaly model on daily changes in the history and score the valid snapshots not yet loaded."""
    history = read_history(spark, data_dir)
    model_dir = scratch_folder(spark, "anomalies")
    unloaded = anomalies.get_unloaded_rows(
        read_table(spark, data_dir, "raw_snapshots"), history
    )
    signals = pin(anomalies.compute_movement_signals(history, unloaded))
    anomalies.train(signals, model_dir)
    return anomalies.score(signals, model_dir)
