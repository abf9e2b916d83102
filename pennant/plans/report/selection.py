"""The report's filters: a date range, a win percentage range and a team list.

Filters apply to individual history rows, before any aggregation or ranking.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, lit, size

from pennant.operators.joins import join_lookup

BOUND_COLUMNS = ["date_from", "date_to", "pct_low", "pct_high"]
FILTER_COLUMNS = [*BOUND_COLUMNS, "teams", "inverted"]


@dataclass(frozen=True)
class Selection:
    """A set of report filter values. Bounds are inclusive, and None means unbounded.

    An empty `teams` list matches all teams. With `inverted`, the listed teams are excluded.
    """

    date_from: date | None = None
    date_to: date | None = None
    pct_low: float | None = None
    pct_high: float | None = None
    teams: Sequence[str] = ()
    inverted: bool = False

    def apply(self, history: DataFrame) -> DataFrame:
        """Return the matching rows. Literal bounds allow predicate pushdown and date partition pruning."""
        date_bounds = [lit(day).cast("date") for day in (self.date_from, self.date_to)]
        pct_bounds = [lit(pct).cast("double") for pct in (self.pct_low, self.pct_high)]
        teams = lit(list(self.teams)).cast("array<string>")
        return history.filter(
            _matches_selection(*date_bounds, *pct_bounds, teams, lit(self.inverted))
        )


# The report's default filters.
SAVED_SELECTION = Selection(date_from=date(2026, 6, 12))


def apply_selections(history: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the history rows that match each saved selection's league and filters, with its `selection_id`."""
    joined_df = join_lookup(
        history,
        selections.select("selection_id", "league_id", *FILTER_COLUMNS),
        ["league_id"],
    )
    return joined_df.filter(_matches_selection(*map(col, FILTER_COLUMNS))).drop(
        *FILTER_COLUMNS
    )


def within_bounds(
    date_from: Column, date_to: Column, pct_low: Column, pct_high: Column
) -> Column:
    """Return whether a history row is within both the date and win percentage ranges."""
    return _within(col("snapshot_date"), date_from, date_to) & _within(
        col("win_pct"), pct_low, pct_high
    )


def _matches_selection(
    date_from: Column,
    date_to: Column,
    pct_low: Column,
    pct_high: Column,
    teams: Column,
    inverted: Column,
) -> Column:
    no_team_filter = teams.isNull() | (size(teams) == 0)
    is_listed = array_contains(teams, col("team")).eqNullSafe(True)
    return within_bounds(date_from, date_to, pct_low, pct_high) & (
        no_team_filter | (is_listed != inverted)
    )


def _within(value: Column, low: Column, high: Column) -> Column:
    return (low.isNull() | (value >= low)) & (high.isNull() | (value <= high))
