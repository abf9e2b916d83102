"""Brute-force Python reference implementations for results that cannot be expressed in SQL."""

from collections import defaultdict
from fractions import Fraction

import pyarrow.parquet as pq


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_team_series(data_dir: str) -> dict[tuple, list[tuple]]:
    """Return {(feed_id, team): [(date, max wins, max losses), ...]}, with each series sorted by date."""
    records_by_team = defaultdict(lambda: defaultdict(list))
    for row in read_table_rows(data_dir, "standings_history"):
        if row["snapshot_date"]:
            records_by_team[row["feed_id"], row["team"]][row["snapshot_date"]].append(
                (row["wins"], row["losses"])
            )
    return {
        team_key: [
            (day, *map(max, zip(*records)))
            for day, records in sorted(records_by_date.items())
        ]
        for team_key, records_by_date in records_by_team.items()
    }


def get_record_as_of(series: list[tuple], as_of_date) -> tuple | None:
    records = [
        (wins, losses)
        for snapshot_date, wins, losses in series
        if snapshot_date <= as_of_date
    ]
    return records[-1] if records else None


def edit_distance(first: str, second: str) -> int:
    previous = list(range(len(second) + 1))
    for row, a in enumerate(first, 1):
        current = [row]
        for column, b in enumerate(second, 1):
            current.append(
                min(
                    previous[column] + 1,
                    current[-1] + 1,
                    previous[column - 1] + (a != b),
                )
            )
        previous = current
    return previous[-1]


def simplify_line(points: list[tuple], tolerance: float) -> list[tuple]:
    """Simplify (date, value) points using recursive Douglas-Peucker with exact rational arithmetic."""
    if len(points) <= 2:
        return points
    (start_date, start_value), (end_date, end_value) = points[0], points[-1]

    def vertical_distance(index: int) -> Fraction:
        day, value = points[index]
        weight = Fraction((day - start_date).days, (end_date - start_date).days)
        return abs(
            Fraction(value)
            - Fraction(start_value)
            - weight * (Fraction(end_value) - Fraction(start_value))
        )

    split_index = max(range(1, len(points) - 1), key=vertical_distance)
    if vertical_distance(split_index) <= tolerance:
        return [points[0], points[-1]]
    return (
        simplify_line(points[: split_index + 1], tolerance)
        + simplify_line(points[split_index:], tolerance)[1:]
    )
