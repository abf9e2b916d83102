"""The specification of a valid standings snapshot for a competition."""

from dataclasses import dataclass
from datetime import datetime

# The named queries timestamp their writes with this instead of the current time, for reproducible results.
FIXED_RUN_TIME = datetime(2026, 8, 10, 6)


@dataclass(frozen=True)
class SnapshotSpec:
    """Ingestion and validation parameters; the defaults describe a 30-team baseball season.

    Attributes:
        expected_teams: The number of rows, and of distinct teams, in a complete snapshot.
        season: The season assigned to ingested rows.
        minimum_total: The minimum wins or losses accepted at ingestion. Use 0 in a season's first days.
        prefix: The prefix of snapshot table names, followed by the date as yyyyMMdd.
        stat_names: The payload's stat names for wins, losses and win percentage, in that order.
    """

    expected_teams: int = 30
    season: int = 2026
    minimum_total: float = 1
    prefix: str = "raw_snapshot_"
    stat_names: tuple[str, str, str] = ("wins", "losses", "winPercent")


DEFAULT_SPEC = SnapshotSpec()
