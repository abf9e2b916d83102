"""Streams that incrementally update the latest standings and leader cards from new history rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull

from pennant.plans.report.cards import (
    RECORD_COLUMNS,
    freshness_card_aggs,
    leader_card_aggs,
    merged_leader_card_aggs,
)
from pennant.plans.report.charts import current_records
from pennant.plans.report.selection import SAVED_SELECTION, Selection
from pennant.schemas import FEED_TEAM_KEY, HISTORY_SCHEMA, LEAGUE_TEAM_KEY
from pennant.sources.tables import partition_by_bucket, locate_partitions
from pennant.sources.warehouse import Warehouse
from pennant.streaming.job import StreamJob


def latest_standings_stream(warehouse: Warehouse) -> StreamJob:
    """Upsert each team's latest record into `latest_standings`. Backfills never overwrite newer records."""
    schema = """
        feed_id bigint, team string, snapshot_date date, wins double, losses double, win_pct double,
        ingested_at timestamp_ntz"""
    table = warehouse.table("latest_standings", schema, warehouse.by_feed)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # Spark emits every team in the batch, even if its record is unchanged.
        changed = locate_partitions(
            batch_df.join(
                table.read_partitions_of(batch_df), table.columns, "left_anti"
            ),
            table,
        )
        if changed.size:
            table.replace(changed.rows, FEED_TEAM_KEY, keys=changed)

    return StreamJob(HISTORY_SCHEMA, current_records, "update", upsert_batch, table)


def leader_cards_stream(
    warehouse: Warehouse, selection: Selection = SAVED_SELECTION
) -> StreamJob:
    """Maintain each league's most-wins record, freshness and selected row count in `leader_cards`.

    The streaming state holds per-team maxima, since any team may take the lead, and per-league row counts.
    These values never decrease, so the new card can be computed from the stored card and the updated teams,
    and the merge is idempotent.
    """
    schema = """
        league_id bigint, most_wins double, most_wins_losses double, most_wins_team string,
        latest_date date, last_ingested_at timestamp_ntz, row_count bigint"""
    table = warehouse.table(
        "leader_cards", schema, partition_by_bucket("league_id", warehouse.buckets)
    )

    def aggregate_history(history_df: DataFrame) -> DataFrame:
        grouped = selection.apply(history_df).groupingSets(
            [LEAGUE_TEAM_KEY, ["league_id"]], *LEAGUE_TEAM_KEY
        )
        return grouped.agg(
            *(F.max(name).alias(name) for name in RECORD_COLUMNS),
            count("*").alias("row_count")
        )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        counts_df = batch_df.filter(isnull("team")).select("league_id", "row_count")
        teams_by_league = batch_df.dropna(subset="team").groupBy("league_id")
        updates_df = teams_by_league.agg(
            *leader_card_aggs("wins", "losses"), *freshness_card_aggs()
        ).join(counts_df, "league_id")
        existing_df = (
            table.read_partitions_of(counts_df)
            .select(table.columns)
            .join(counts_df, "league_id", "left_semi")
        )
        max_aggs = (
            F.max(name).alias(name)
            for name in ("latest_date", "last_ingested_at", "row_count")
        )
        cards_by_league = existing_df.unionByName(updates_df).groupBy("league_id")
        cards = locate_partitions(
            cards_by_league.agg(*merged_leader_card_aggs("wins", "losses"), *max_aggs),
            table,
        )
        table.replace(cards.rows, ["league_id"], keys=cards)

    return StreamJob(HISTORY_SCHEMA, aggregate_history, "update", merge_batch, table)
