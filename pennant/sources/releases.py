"""Releases control which rows of a warehouse's log and history tables are visible to the report.

Each write to those tables creates its own partitions, whose `load_id` is prefixed with the number of the release
that will publish it. A full load starts a new edition of the log alongside the old one. Publishing creates one
marker directory naming the release and edition, which makes the run visible in both tables atomically.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pennant.sources.paths import find_last_glob_match

LOAD_ID = "load_id"
EDITION = "edition"


def release_label(number: int) -> str:
    """Return a zero-padded label that sorts by release number. Release 0 is visible without being published."""
    return f"r{number:08d}"


@dataclass(frozen=True)
class Release:
    """A published warehouse state: all writes up to release `number`, and one `edition` of the log."""

    number: int = 0
    edition: int = 0

    @classmethod
    def last(cls, spark: SparkSession, root: str) -> "Release":
        """Return the latest published release of the warehouse at `root`."""
        marker_path = find_last_glob_match(
            spark, f"{root}/publications.*/release=*/{EDITION}=*"
        )
        return (
            cls(*map(int, re.findall(r"\d+", marker_path)[-2:]))
            if marker_path
            else cls()
        )

    def visible(self, df: DataFrame) -> DataFrame:
        """Filter a scan to this release's rows using partition pruning. `df` must include its partition columns."""
        published = df.filter(col(LOAD_ID) < release_label(self.number + 1))
        return (
            published.filter(col(EDITION) == self.edition)
            if EDITION in df.columns
            else published
        )
