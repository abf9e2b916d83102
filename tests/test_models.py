"""Test model equations, out-of-time accuracy and the absence of look-ahead leakage."""

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from pennant.plans.models import clusters, failure_risk, forecast, queries, shrinkage
from pennant.plans.models.queries import CUTOFF, PROFILE_DATES
from pennant.schemas import HISTORY_SCHEMA
from pennant.sources.dataset import read_history, read_table
from tests.awkward import write_dataset
from tests.brute_force import get_record_as_of, read_table_rows, read_team_series
from tests.builders import (
    make_df,
    make_history_row,
    july,
    make_snapshot_name,
    build_raw_rows,
)
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_spreads_solve_their_equation(result: list[tuple]) -> None:
    stats_by_league = defaultdict(list)
    for league, _, *stats in result:
        stats_by_league[league].append(stats)
    for team_stats in stats_by_league.values():
        games, share, prior_variance, regressed = np.array(team_stats).T
        mean = np.mean((share - 0.5) ** 2 / (prior_variance + 0.25 / games))
        assert len(set(prior_variance)) == 1
        assert (
            mean <= 1 + 1e-12
            if prior_variance[0] == 0
            else mean == pytest.approx(1, abs=1e-9)
        )
        assert regressed == pytest.approx(
            0.5 + (share - 0.5) * prior_variance / (prior_variance + 0.25 / games)
        )


def test_regressed_win_pct_uses_latest_records(spark, data_dir):
    records = defaultdict(list)
    for row in read_table_rows(data_dir, "standings_history"):
        if row["snapshot_date"]:
            records[row["league_id"], row["team"]].append(
                (row["snapshot_date"], row["wins"], row["losses"])
            )
    latest = {team: max(rows)[1:] for team, rows in records.items()}
    expected = [
        (*team, won + lost, won / (won + lost))
        for team, (won, lost) in latest.items()
        if won + lost > 0
    ]
    result = collect_sorted_rows(queries.regressed_win_pct(spark, data_dir))
    assert_same_rows([row[:4] for row in result], expected)
    assert_spreads_solve_their_equation(result)


def test_prior_variance_is_zero_for_balanced_league_and_exact_for_fractional_games(
    spark,
):
    rng = random.Random(4)
    balanced_rows = [
        make_history_row("Ants", 5, 5, league_id=2),
        make_history_row("Bees", 6, 5, league_id=2),
    ]
    fractional_rows = [
        make_history_row(str(n), w, 50 - w + rng.random() / 100)
        for n, w in enumerate([10, 30] * 500)
    ]
    result = collect_sorted_rows(
        shrinkage.shrink_win_pct(
            make_df(spark, HISTORY_SCHEMA, balanced_rows + fractional_rows)
        )
    )
    assert [row[4:] for row in result if row[0] == 2] == [(0.0, 0.5)] * 2
    assert_spreads_solve_their_equation(result)


def test_forecast_reports_actuals_and_outperforms_both_baselines(spark, data_dir):
    expected = []
    for team, series in read_team_series(data_dir).items():
        if cutoff_record := get_record_as_of(series, CUTOFF):
            won, lost = np.subtract(
                get_record_as_of(series, CUTOFF + forecast.HORIZON), cutoff_record
            )
            expected.append(
                (
                    *team,
                    *cutoff_record,
                    won / (won + lost) if min(won, lost) >= 0 < won + lost else None,
                )
            )
    scored_df = queries.win_share_forecast(spark, data_dir)
    result = collect_sorted_rows(scored_df)
    assert_same_rows([row[:5] for row in result], expected)
    assert all(0 <= row[5] <= 1 for row in result)

    wins, losses, actual, predicted = np.array(
        [row[2:] for row in result if row[4] is not None]
    ).T
    if len(actual) >= 500:
        errors = [
            np.mean((estimate - actual) ** 2)
            for estimate in (predicted, 0.5, wins / (wins + losses))
        ]
        assert errors[0] < min(errors[1:])
        assert collect_sorted_rows(forecast.evaluate(scored_df)) == [
            pytest.approx((len(actual), *errors))
        ]


def test_forecast_ignores_data_after_cutoff(spark, small_data, tmp_path):
    def train_and_predict(history_df) -> list[tuple]:
        forecast.train(history_df, CUTOFF, str(tmp_path))
        return collect_sorted_rows(
            forecast.score(history_df, CUTOFF, str(tmp_path)),
            "feed_id",
            "team",
            "predicted_share",
        )

    history_df = read_history(spark, small_data)
    assert train_and_predict(history_df) == train_and_predict(
        history_df.filter(col("snapshot_date") <= CUTOFF)
    )


def test_clusters_are_compact_and_profiles_are_exact(spark, data_dir):
    def compute_win_share(wins: float, losses: float) -> float:
        return wins / (wins + losses) if wins + losses else 0.5

    assignments_df = queries.team_trend_clusters(spark, data_dir)
    result = collect_sorted_rows(assignments_df)
    assert [row[:3] for row in result] == [
        (
            *team,
            [
                compute_win_share(*get_record_as_of(series, day))
                for day in PROFILE_DATES
            ],
        )
        for team, series in sorted(read_team_series(data_dir).items())
        if get_record_as_of(series, PROFILE_DATES[0])
    ]
    assert len({(tuple(row[2]), row[3]) for row in result}) == len(
        {tuple(row[2]) for row in result}
    )

    profiles, cluster_ids = (
        np.array([row[column] for row in result]) for column in (2, 3)
    )
    if len(result) >= 500:
        centroids = np.array(
            [
                profiles[cluster_ids == cluster_id].mean(axis=0)
                for cluster_id in range(5)
            ]
        )
        distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
        assert ((profiles - centroids[cluster_ids]) ** 2).sum() <= 0.25 * profiles.var(
            axis=0
        ).sum() * len(result)
        assert np.mean(distances.argmin(axis=1) == cluster_ids) >= 0.95
        summaries = collect_sorted_rows(
            clusters.describe_clusters(assignments_df, len(PROFILE_DATES))
        )
        assert np.allclose([centroid for _, centroid, _ in summaries], centroids)


def test_failure_risk_meets_auc_threshold_and_reports_correct_auc(spark, medium_data):
    scored_df = queries.snapshot_failure_risk(spark, medium_data)
    failed, risk = map(np.array, zip(*collect_sorted_rows(scored_df, "failed", "risk")))
    auc = np.mean((np.sign(risk[failed][:, None] - risk[~failed]) + 1) / 2)
    assert ((0 <= risk) & (risk <= 1)).all()
    assert auc >= 0.75
    assert failure_risk.evaluate(scored_df).first()["auc"] == pytest.approx(
        auc, abs=1e-12
    )


def test_failure_risk_ignores_same_day_and_future_validation_results(
    spark, data_dir, tmp_path
):
    change_date = CUTOFF + timedelta(days=7)

    def train_and_score(log_df) -> list[tuple]:
        features_df = failure_risk.build_daily_features(log_df)
        failure_risk.train(features_df, CUTOFF, str(tmp_path))
        scored_df = failure_risk.score(features_df, CUTOFF, str(tmp_path))
        return collect_sorted_rows(
            scored_df.filter(col("snapshot_date") <= change_date).drop("failed")
        )

    log_df = read_table(spark, data_dir, "validation_log")
    is_on_or_after_change = col("snapshot_name") >= f"raw_snapshot_{change_date:%Y%m%d}"
    modified_log_df = log_df.withColumn(
        "status", when(is_on_or_after_change, "FAIL").otherwise(col("status"))
    )
    assert_same_rows(train_and_score(modified_log_df), train_and_score(log_df))


def test_anomaly_scores_flag_injected_faults_that_pass_validation(spark, tmp_path):
    rng = random.Random(5)

    def simulate_game_day(records: list[tuple]) -> list[tuple]:
        team_indices = rng.sample(range(30), 2 * rng.randint(12, 15))
        winners = set(team_indices[::2])
        losers = set(team_indices[1::2])
        return [
            (team, wins + (n in winners), losses + (n in losers))
            for n, (team, wins, losses) in enumerate(records)
        ]

    faults = {
        0: lambda previous, current: previous,
        1: lambda previous, current: [
            (team, losses, wins) for team, wins, losses in current
        ],
        2: lambda previous, current: [("Team 0", 90, current[0][2]), *current[1:]],
        3: lambda previous, current: [
            (f"New {team}", *record) for team, *record in current[:10]
        ]
        + current[10:],
        4: lambda previous, current: [
            (f"New {team}", *record) for team, *record in current
        ],
    }
    history_rows, raw_rows = [], []
    for feed in range(20):
        records = [(f"Team {n}", 20 + n, 50 - n) for n in range(30)]
        for day in range(1, 15):
            records = simulate_game_day(records)
            history_rows += [
                make_history_row(*record, day, feed_id=feed) for record in records
            ]
        inject_fault = faults.get(feed, lambda previous, current: current)
        current = simulate_game_day(records)
        raw_rows += build_raw_rows(
            make_snapshot_name(14), records, feed
        ) + build_raw_rows(make_snapshot_name(16), simulate_game_day(current), feed)
        raw_rows += build_raw_rows(
            make_snapshot_name(15), inject_fault(records, current), feed
        )
        if feed == 5:
            raw_rows[-1]["win_pct"] = float("nan")

    data_dir = write_dataset(
        tmp_path, standings_history=history_rows, raw_snapshots=raw_rows
    )
    scored_df = queries.snapshot_anomaly_scores(spark, data_dir)
    # After its stale snapshot, feed 0 reports two days of games at once. The other feeds return to normal.
    expected_fault_day = [(feed, july(15), feed <= 5) for feed in range(20)]
    expected_next_day = [(feed, july(16), feed == 0) for feed in range(20)]
    assert collect_sorted_rows(
        scored_df, "feed_id", "snapshot_date", "is_anomaly"
    ) == sorted(expected_fault_day + expected_next_day)
