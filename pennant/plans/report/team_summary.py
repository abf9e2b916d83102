"""A persisted summary per league and team, refreshed incrementally from newly loaded rows."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from pennant.functions.times import timestamp_ntz_lit
from pennant.operators.joins import Lookup, join_lookup
from pennant.schemas import LEAGUE_TEAM_KEY
from pennant.sources.scratch import checkpoint_with_metrics
from pennant.sources.tables import Table

# The aggregate used to merge each summary column. The mean is stored as a sum so that it is mergeable too.
_MERGE_AGGS = {
    "row_count": F.sum,
    "first_date": F.min,
    "last_date": F.max,
    "max_wins": F.max,
    "max_losses": F.max,
    "sum_win_pct": F.sum,
    "last_ingested_at": F.max,
}

_LOAD_KEY = ["league_id", "feed_id", "ingested_at"]

_SCHEMAS = {
    "teams": """
        league_id bigint, team string, row_count bigint, first_date date, last_date date, max_wins double,
        max_losses double, sum_win_pct double, last_ingested_at timestamp_ntz""",
    "loads": "league_id bigint, feed_id bigint, ingested_at timestamp_ntz, rows bigint",
}


@dataclass(frozen=True)
class TeamSummary:
    """The summary stored under `path` and the loads merged into it. A load is a feed's rows for one ingest time.

    Storage is double-buffered: a refresh writes to the inactive directory, then commits by appending its
    edition to the progress table. An interrupted refresh therefore has no effect, and no row is counted twice.
    """

    spark: SparkSession
    path: str

    def refresh(self, history: DataFrame) -> bool:
        """Incrementally update the summary from the full `history` and return whether anything changed.

        Previously merged loads only have their row counts checked, which reads three narrow columns. New loads
        are merged regardless of ingest time. If a merged load's row count changed, its league is recomputed.
        """
        edition = self._edition()
        loads_table = self._table("loads", edition + 1)
        merged_loads = self._table("loads", edition).read()
        loads_table.overwrite(history.groupBy(_LOAD_KEY).agg(count("*").alias("rows")))
        load_counts = loads_table.read().join(
            merged_loads.withColumnRenamed("rows", "merged"), _LOAD_KEY, "full"
        )
        changed_loads = load_counts.filter("NOT rows <=> merged")
        changed_loads, min_ingested_at = checkpoint_with_metrics(
            changed_loads, F.min("ingested_at").cast("string")
        )
        if min_ingested_at is None:
            return False

        stale_leagues = Lookup.of(
            changed_loads.filter(isnotnull("merged")).select("league_id").distinct()
        )
        recent_rows = history.filter(
            col("ingested_at")
            >= timestamp_ntz_lit(datetime.fromisoformat(min_ingested_at))
        )
        high_watermark = merged_loads.agg(F.max("ingested_at")).first()[0]
        new_rows = _to_summary_rows(
            _get_unmerged_rows(
                recent_rows, changed_loads.select(_LOAD_KEY), high_watermark
            )
        )
        partials = new_rows.unionByName(self._table("teams", edition).read())
        if stale_leagues.size:
            recomputed = _to_summary_rows(
                join_lookup(history, stale_leagues, ["league_id"], "left_semi")
            )
            partials = join_lookup(
                partials, stale_leagues, ["league_id"], "left_anti"
            ).unionByName(recomputed)
        summary = partials.groupBy(LEAGUE_TEAM_KEY).agg(
            *(agg(name).alias(name) for name, agg in _MERGE_AGGS.items())
        )
        self._table("teams", edition + 1).overwrite(summary)
        self._progress().append(
            self.spark.range(edition + 1, edition + 2, numPartitions=1).toDF("edition")
        )
        return True

    def read(self) -> DataFrame:
        """Read the summary as of the last committed refresh."""
        summary = self._table("teams", self._edition()).read()
        avg_win_pct = col("sum_win_pct") / col("row_count")
        return summary.withColumn("sum_win_pct", avg_win_pct).withColumnRenamed(
            "sum_win_pct", "avg_win_pct"
        )

    def _edition(self) -> int:
        return self._progress().read().agg(F.max("edition")).first()[0] or 0

    def _progress(self) -> Table:
        return Table(self.spark, f"{self.path}/progress", "edition bigint")

    def _table(self, name: str, edition: int) -> Table:
        return Table(
            self.spark,
            f"{self.path}/{'odd' if edition % 2 else 'even'}/{name}",
            _SCHEMAS[name],
        )


def _get_unmerged_rows(
    history: DataFrame, unmerged_loads: DataFrame, high_watermark: datetime | None
) -> DataFrame:
    """Return the rows of `unmerged_loads`, where `high_watermark` is the latest ingest time already merged.

    All rows after the watermark are new, so only late-arriving loads need a lookup join.
    """
    if high_watermark is None:
        return history
    is_after_watermark = col("ingested_at") > timestamp_ntz_lit(high_watermark)
    new_rows = history.filter(is_after_watermark)
    late_loads = Lookup.of(unmerged_loads.filter(~is_after_watermark))
    if not late_loads.size:
        return new_rows
    return new_rows.unionByName(
        join_lookup(
            history.filter(~is_after_watermark), late_loads, _LOAD_KEY, "left_semi"
        )
    )


def _to_summary_rows(history: DataFrame) -> DataFrame:
    """Convert each history row to a single-row partial aggregate in the summary schema."""
    return history.select(
        *LEAGUE_TEAM_KEY,
        lit(1).alias("row_count"),
        col("snapshot_date").alias("first_date"),
        col("snapshot_date").alias("last_date"),
        col("wins").alias("max_wins"),
        col("losses").alias("max_losses"),
        col("win_pct").alias("sum_win_pct"),
        col("ingested_at").alias("last_ingested_at"),
    )
