"""Tests for report parameters, the persisted team summary and estimate accuracy."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest

from pennant.plans.report import cards, estimates, queries
from pennant.plans.report.selection import Selection
from pennant.plans.report.team_summary import TeamSummary
from pennant.schemas import HISTORY_SCHEMA, SELECTIONS_SCHEMA
from pennant.sources.tables import Table
from tests.brute_force import read_table_rows
from tests.builders import make_df, make_history_row, july
from tests.compare import collect_sorted_rows

LEAGUE = [
    make_history_row("Ants", 5, 1),
    make_history_row("Bees", 4, 2),
    make_history_row("Ants", 5, 3, day=2),
    make_history_row("Bees", 6, 2, day=2),
    make_history_row("Cats", 1, 1, day=None),
]


@pytest.mark.parametrize(
    ("selection", "kept"),
    [
        (Selection(), [0, 1, 2, 3, 4]),
        (Selection(date_to=july(1)), [0, 1]),
        (Selection(date_from=july(2), date_to=july(1)), []),
        (Selection(pct_low=0.5, pct_high=0.625), [2, 4]),
        (Selection(teams=["Ants", "Ants", "Nobody"]), [0, 2]),
        (Selection(date_from=july(1), teams=["Ants"], inverted=True), [1, 3]),
        (Selection(inverted=True), [0, 1, 2, 3, 4]),
    ],
)
def test_selection_keeps_rows_matching_all_filters(spark, selection, kept):
    indexed_rows = [{**row, "feed_id": index} for index, row in enumerate(LEAGUE)]
    assert collect_sorted_rows(
        selection.apply(make_df(spark, HISTORY_SCHEMA, indexed_rows)), "feed_id"
    ) == [(n,) for n in kept]


def test_filters_apply_before_leader_is_selected(spark):
    cards_df = cards.build_trends_cards(
        make_df(spark, HISTORY_SCHEMA, LEAGUE), Selection(date_to=july(1))
    )
    assert collect_sorted_rows(
        cards_df, "most_wins", "most_wins_losses", "most_wins_team"
    ) == [(5.0, 1.0, "Ants")]


def test_tied_leaders_share_a_card(spark):
    cards_df = cards.build_trends_cards(
        make_df(
            spark,
            HISTORY_SCHEMA,
            [make_history_row("Ants", 10, 2), make_history_row("Bees", 10, 5)],
        )
    )
    assert collect_sorted_rows(
        cards_df, "most_wins", "most_wins_losses", "most_wins_team"
    ) == [(10.0, 5.0, "Ants")]


def test_top_team_rows_supports_multiple_teams(spark):
    top_teams_df = cards.get_top_team_rows(
        make_df(spark, HISTORY_SCHEMA, LEAGUE), top=2
    ).filter("ranked_by = 'wins'")
    assert collect_sorted_rows(top_teams_df, "team") == [
        ("Ants",),
        ("Ants",),
        ("Bees",),
        ("Bees",),
    ]


def test_repeated_or_failed_refresh_does_not_double_count_rows(
    spark, tmp_path, monkeypatch
):
    def crash(*_):
        raise OSError("made-up crash before the progress is saved")

    summary = TeamSummary(spark, str(tmp_path))
    history_df = make_df(spark, HISTORY_SCHEMA, LEAGUE[:4])
    assert summary.read().isEmpty()
    assert summary.refresh(make_df(spark, HISTORY_SCHEMA, LEAGUE[:2]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "append", crash)
        summary.refresh(history_df)
    assert collect_sorted_rows(summary.read(), "team", "row_count") == [
        ("Ants", 1),
        ("Bees", 1),
    ]

    assert summary.refresh(history_df)
    assert not summary.refresh(history_df)
    assert collect_sorted_rows(summary.read(), "team", "row_count", "max_wins") == [
        ("Ants", 2, 5.0),
        ("Bees", 2, 6.0),
    ]


def test_summary_counts_late_rows_with_equal_or_older_timestamps_once(spark, tmp_path):
    summary = TeamSummary(spark, str(tmp_path))
    rows = [make_history_row("Ants", 1, 1, day=5)]
    assert summary.refresh(make_df(spark, HISTORY_SCHEMA, rows))
    for late_row in (
        make_history_row("Bees", 1, 1, day=2),
        make_history_row("Cats", 1, 1, day=5),
    ):
        rows.append(late_row)
        assert [
            summary.refresh(make_df(spark, HISTORY_SCHEMA, rows)) for _ in range(2)
        ] == [True, False]
        assert collect_sorted_rows(summary.read(), "team", "row_count") == [
            (row["team"], 1) for row in rows
        ]


def test_selections_with_equal_bounds_aggregate_history_once(spark, monkeypatch):
    input_counts = []
    original_team_records = cards.team_records
    monkeypatch.setattr(
        cards,
        "team_records",
        lambda df, by: input_counts.append(df.count()) or original_team_records(df, by),
    )
    selections = [
        {"selection_id": n, "league_id": 1, "teams": ["Ants", str(n)], "inverted": True}
        for n in range(800)
    ]
    cards_df = cards.build_cards_by_selection(
        make_df(spark, HISTORY_SCHEMA, LEAGUE),
        make_df(spark, SELECTIONS_SCHEMA, selections),
    )
    assert collect_sorted_rows(cards_df, "team_count", "most_wins_team") == [
        (2, "Bees")
    ] * 800 and input_counts == [len(LEAGUE)]


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def rows_by_date(data_dir: str) -> dict[date, list[dict]]:
    grouped_rows = defaultdict(list)
    for row in read_table_rows(data_dir, "standings_history"):
        grouped_rows[row["snapshot_date"]].append(row)
    return {day: rows for day, rows in grouped_rows.items() if day}


def test_distinct_team_estimates_are_within_five_percent(spark, data_dir):
    teams_by_date = {
        day: {(r["league_id"], r["team"]) for r in rows}
        for day, rows in rows_by_date(data_dir).items()
    }
    result = collect_sorted_rows(queries.approx_distinct_teams(spark, data_dir))
    assert [row[0] for row in result] == sorted(teams_by_date)
    for day, *estimated_counts in result:
        for estimate, window_days in zip(estimated_counts, (1, 7, 1000)):
            exact_count = len(
                set().union(
                    *(
                        teams_by_date[other_day]
                        for other_day in teams_by_date
                        if 0 <= (day - other_day).days < window_days
                    )
                )
            )
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_sketches_merge_over_arbitrary_date_range(spark):
    rows = [
        make_history_row(f"Team {day + n}", 1, 1, day=day)
        for day in range(1, 10)
        for n in range(3)
    ]
    sketches_df = estimates.build_team_sketches(make_df(spark, HISTORY_SCHEMA, rows))
    assert collect_sorted_rows(
        estimates.estimate_distinct_teams(sketches_df, july(3), july(6))
    ) == [(6,)]


def test_quantile_estimates_are_observed_values_within_rank_tolerance(spark, data_dir):
    win_pcts_by_date = {
        day: sorted(row["win_pct"] for row in rows)
        for day, rows in rows_by_date(data_dir).items()
    }
    result = collect_sorted_rows(queries.approx_win_pct_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == [
        (day, len(win_pcts_by_date[day])) for day in sorted(win_pcts_by_date)
    ]
    for day, count, *quantile_estimates in result:
        assert quantile_estimates == sorted(quantile_estimates)
        for estimate, quantile in zip(quantile_estimates, (0.1, 0.5, 0.9)):
            min_rank = bisect_left(win_pcts_by_date[day], estimate) + 1
            max_rank = bisect_right(win_pcts_by_date[day], estimate)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
