"""Test time series and audit queries on hand-built histories with known results."""

import pytest

from pennant.plans.audit.plausibility import find_stale_periods
from pennant.plans.audit.rosters import build_rename_chains
from pennant.plans.days import aggregate_team_days
from pennant.plans.trends.queries import simplified_trend_lines
from pennant.plans.trends.teams import find_longest_streaks
from pennant.schemas import HISTORY_SCHEMA
from tests.brute_force import simplify_line, read_team_series
from tests.builders import make_df, make_history_row, july
from tests.compare import assert_same_rows, collect_sorted_rows


def test_streak_continues_over_day_off_and_ends_on_day_with_win_and_loss(spark):
    records = [(0, 0), (1, 0), (1, 0), (3, 0), (4, 1), (5, 1), (7, 1), (7, 2)]
    rows = [
        make_history_row("Ants", *record, day) for day, record in enumerate(records, 1)
    ]
    history_df = make_df(spark, HISTORY_SCHEMA, rows)
    assert collect_sorted_rows(
        find_longest_streaks(aggregate_team_days(history_df)),
        "kind",
        "games",
        "first_date",
        "last_date",
    ) == [
        ("losing", 1.0, july(8), july(8)),
        ("winning", 3.0, july(2), july(4)),
    ]


def test_single_changed_row_ends_stale_period(spark):
    unchanged_rows = [
        make_history_row(f"Team {n}", 1, 1, day)
        for n in range(500)
        for day in (1, 2, 3, 9, 10)
    ]
    changing_rows = [
        make_history_row("Ants", wins, 1, day)
        for day, wins in [(1, 1), (2, 1), (3, 2), (9, 2)]
    ]
    stale_periods_df = find_stale_periods(
        make_df(spark, HISTORY_SCHEMA, unchanged_rows + changing_rows)
    )
    assert collect_sorted_rows(stale_periods_df) == [
        (1, july(1), july(2), 2, 501),
        (1, july(3), july(9), 2, 501),
    ]


def test_rename_chains_follow_cycles_and_skip_simultaneous_renames(spark):
    rosters = ["AX", "BX", "CX", "AX", "DX", "EY"]
    rows = [
        make_history_row(team, 1, 1, day)
        for day, roster in enumerate(rosters, 1)
        for team in roster
    ]
    chains_df = build_rename_chains(make_df(spark, HISTORY_SCHEMA, rows))
    linked_rows = [(team, "D", 4) for team in "ABCD"]
    unlinked_rows = [(team, team, 1) for team in "EXY"]
    assert (
        collect_sorted_rows(chains_df, "team", "current_team", "name_count")
        == linked_rows + unlinked_rows
    )


@pytest.mark.parametrize("dataset", ["small_data", "awkward_data"])
def test_simplified_trend_lines_match_recursive_reference(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected = [
        (*team_key, *point)
        for team_key, series in read_team_series(data_dir).items()
        for point in simplify_line(
            [(day, wins - losses) for day, wins, losses in series], 3
        )
    ]
    assert_same_rows(
        collect_sorted_rows(simplified_trend_lines(spark, data_dir)), expected
    )
