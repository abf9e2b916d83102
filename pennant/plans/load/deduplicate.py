"""Rewrite the history without duplicate or undated rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, struct, when

from pennant.functions.times import earliest_sort_key
from pennant.operators.joins import join_lookup
from pennant.operators.skew import gather
from pennant.plans.days import filter_dated_rows
from pennant.schemas import FEED_DAY_KEY, FEED_TEAM_KEY, HISTORY_SCHEMA, MEASURE_COLUMNS
from pennant.sources.dataset import table_path
from pennant.sources.tables import Table, partition_by_date, overwrite_table

_KEY = [*FEED_DAY_KEY, "team"]
_DATE_FIRST_KEY = ["snapshot_date", *FEED_TEAM_KEY]
_VALUE_COLUMNS = ["league_id", *MEASURE_COLUMNS, "season", "ingested_at"]


def deduplicate(history: DataFrame, target: str) -> DataFrame:
    """Deduplicate `history` by feed, date and team, write it to a separate dataset at `target`, and return it.

    The output is partitioned by date. Dropped rows are written to the `history_quarantine` table.
    """
    path = table_path(target, "standings_history")
    schema = f"{HISTORY_SCHEMA}, copies bigint"
    table = Table(
        history.sparkSession,
        path,
        schema,
        (partition_by_date("snapshot_date"),),
        rebalance=False,
    )
    if set(history.inputFiles()) & set(table.read().inputFiles()):
        raise ValueError(
            f"The history cannot be rewritten in place; choose a target other than {target}."
        )
    table.overwrite(get_earliest_records(history))
    deduplicated = table.read()
    overwrite_table(
        find_dropped_rows(history, deduplicated), target, "history_quarantine"
    )
    return deduplicated


def get_earliest_records(history: DataFrame) -> DataFrame:
    """Return the earliest-loaded row per feed, date and team, with the key's row count as `copies`.

    Ties are broken by highest wins, losses, win percentage, season and league. The result is range-partitioned
    by date and feed, so it can be written by date without another shuffle.
    """
    earliest_row = F.max(
        struct(
            earliest_sort_key(col("ingested_at")),
            *MEASURE_COLUMNS,
            "season",
            "league_id",
            "ingested_at",
        )
    )
    aggs = [
        *(earliest_row[name].alias(name) for name in _VALUE_COLUMNS),
        count("*").alias("copies"),
    ]

    def select_earliest(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(_DATE_FIRST_KEY)
            .agg(*aggs)
            .select(*_KEY, *_VALUE_COLUMNS, "copies")
        )

    return gather(
        filter_dated_rows(history),
        _DATE_FIRST_KEY,
        select_earliest,
        in_order=True,
        regroup=True,
    )


def find_dropped_rows(history: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the distinct rows dropped from `history`, with the number of `copies` dropped and a `reason`."""
    duplicate_keys = deduplicated.filter(col("copies") > 1).select(
        *_KEY, struct(*_VALUE_COLUMNS).alias("kept")
    )
    is_undated = isnull("snapshot_date")
    duplicate_rows = join_lookup(filter_dated_rows(history), duplicate_keys, _KEY)
    candidates = duplicate_rows.unionByName(
        history.filter(is_undated), allowMissingColumns=True
    )
    is_retained = bool_or(struct(*_VALUE_COLUMNS).eqNullSafe(col("kept")))
    dropped_counts = candidates.groupBy(*_KEY, *_VALUE_COLUMNS).agg(
        (count("*") - is_retained.cast("long")).alias("copies")
    )
    reason = when(is_undated, "undated").otherwise("duplicate")
    return dropped_counts.filter(col("copies") > 0).withColumn("reason", reason)
