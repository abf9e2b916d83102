"""Tests for the side-output tables that queries write in addition to their results."""

from pathlib import Path

import pytest

from pennant.plans.ingest import queries as ingest
from pennant.plans.models import queries as models
from tests.compare import collect_sorted_rows


@pytest.fixture
def stored(spark, tmp_path, monkeypatch):
    """Redirect side outputs to a temp directory and return a function that reads them by name."""
    for module in (ingest, models):
        monkeypatch.setattr(module, "scratch_folder", lambda *_: str(tmp_path))
    return lambda name: spark.read.parquet(str(Path(tmp_path, f"{name}.parquet")))


def test_flatten_writes_unreadable_payloads(spark, awkward_data, stored):
    ingest.flatten_standings(spark, awkward_data)
    unreadable_df = ingest.ingest_violation_report(spark, awkward_data).filter(
        "rule IN ('unreadable', 'bad_status')"
    )
    assert (
        collect_sorted_rows(stored("unreadable_payloads"), "payload_id")
        == collect_sorted_rows(unreadable_df, "payload_id")
        != []
    )


def test_forecast_writes_error_metrics(spark, small_data, stored):
    scored_df = models.win_share_forecast(spark, small_data)
    team_count, *errors = stored("quality").first()
    assert 0 < team_count <= scored_df.count() and all(
        0 < error < 0.1 for error in errors
    )


def test_clustering_writes_cluster_sizes(spark, small_data, stored):
    assignments_df = models.team_trend_clusters(spark, small_data)
    assert collect_sorted_rows(
        stored("clusters"), "cluster_no", "team_count"
    ) == collect_sorted_rows(assignments_df.groupBy("cluster_no").count())


def test_failure_risk_model_writes_evaluation_metrics(spark, small_data, stored):
    scored_df = models.snapshot_failure_risk(spark, small_data)
    metrics = stored("quality").first()
    assert (metrics.failed_days, metrics.passed_days) == tuple(
        scored_df.filter(condition).count() for condition in ("failed", "NOT failed")
    )
