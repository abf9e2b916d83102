"""Atomically publish a run's validation log and history for reporting."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, isnull, lit, size

from pennant.functions.times import timestamp_ntz_lit
from pennant.plans.quality.verdicts import failed
from pennant.plans.report.cards import build_standings_cards
from pennant.schemas import LOG_SCHEMA
from pennant.sources.releases import EDITION, LOAD_ID, release_label
from pennant.sources.tables import Partition, Table
from pennant.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Publication:
    """The validation log and history as of the same run."""

    log: DataFrame
    history: DataFrame


def publish(warehouse: Warehouse, run_time: datetime) -> None:
    """Publish everything logged and loaded so far for reporting. Republishing does not change the visible data.

    If the warehouse has a namespace, the `validation_log` and `standings_history` views expose the same state.
    They read from the `stored_log` and `stored_history` tables. The raw table is registered as `raw_snapshots`.
    """
    release = release_label(warehouse.last_release.number + 1)
    edition = warehouse.log_edition
    columns = {
        "run_time": timestamp_ntz_lit(run_time),
        "release": lit(release),
        EDITION: lit(edition),
    }
    _get_publications_table(warehouse).overwrite_partitions(
        warehouse.spark.range(1, numPartitions=1).withColumns(columns)
    )
    if warehouse.namespace:
        _register_views(warehouse)


def read_published(warehouse: Warehouse) -> Publication:
    """Read the log and history as of the last published run. Archived and imported rows need no publishing."""
    release = warehouse.last_release
    return Publication(
        warehouse.log_of(release.edition).read(release), warehouse.history.read(release)
    )


def get_last_published_run(warehouse: Warehouse) -> datetime | None:
    """Return the latest published run time, or None if nothing has been published."""
    return _get_publications_table(warehouse).read().agg(F.max("run_time")).first()[0]


def build_feed_overview(publication: Publication) -> DataFrame:
    """Summarize history and log row counts and history freshness for each feed."""
    combined = publication.history.unionByName(
        publication.log.select("feed_id", "status"), allowMissingColumns=True
    )
    return combined.groupBy("feed_id").agg(
        count_if(isnull("status")).alias("history_rows"),
        size(collect_set("snapshot_date")).cast("long").alias("loaded_dates"),
        F.max("snapshot_date").alias("latest_date"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.max("wins").alias("most_wins"),
        *_log_count_aggs(),
    )


def build_league_overview(publication: Publication, feeds: DataFrame) -> DataFrame:
    """Return published history and log row counts and the standings cards for each league in `feeds`."""
    log_counts = feeds.join(
        publication.log.groupBy("feed_id").agg(*_log_count_aggs()), "feed_id", "left"
    ).groupBy("league_id")
    log_counts = log_counts.agg(
        F.sum("log_rows").alias("log_rows"), F.sum("failed_rows").alias("failed_rows")
    )
    history_counts = publication.history.groupBy("league_id").agg(
        count("*").alias("history_rows")
    )
    overview = history_counts.join(log_counts, "league_id", "right").join(
        build_standings_cards(publication.history), "league_id", "left"
    )
    return overview.fillna(0, ["history_rows", "log_rows", "failed_rows", "team_count"])


def _log_count_aggs() -> list[Column]:
    return [count("status").alias("log_rows"), count_if(failed()).alias("failed_rows")]


def _get_publications_table(warehouse: Warehouse) -> Table:
    schema = f"run_time timestamp_ntz, release string, {EDITION} int"
    partitions = Partition("release", "string", per_write=True), Partition(
        EDITION, "int", per_write=True
    )
    return warehouse.table("publications", schema, *partitions)


def _register_views(warehouse: Warehouse) -> None:
    if warehouse.archives:
        raise ValueError(
            "Only a warehouse that holds all its rows itself can be queried by name."
        )
    log_table = warehouse.table(
        "validation_log", LOG_SCHEMA, Partition(EDITION, "int", col(EDITION)), release=0
    )
    warehouse.register("raw_snapshots", warehouse.raw)
    warehouse.register("stored_log", log_table)
    warehouse.register("stored_history", warehouse.history)
    # Both views filter on this table, so register it last to switch them to the new release together.
    warehouse.register("publications", _get_publications_table(warehouse))

    def build_max_subquery(column: str) -> str:
        return f"(SELECT max({column}) FROM {warehouse.namespace}.publications)"

    release_predicate = (
        f"substring_index({LOAD_ID}, '-', 1) <= {build_max_subquery('release')}"
    )
    for view, source, table, predicate in [
        (
            "validation_log",
            "stored_log",
            log_table,
            f"{release_predicate} AND {EDITION} = {build_max_subquery(EDITION)}",
        ),
        ("standings_history", "stored_history", warehouse.history, release_predicate),
    ]:
        query = f"SELECT {', '.join(table.columns)} FROM {warehouse.namespace}.{source} WHERE {predicate}"
        warehouse.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {warehouse.namespace}.{view} AS {query}"
        )
