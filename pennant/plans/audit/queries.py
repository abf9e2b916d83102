"""Entry points for running the audits against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from pennant.plans.audit import coverage, plausibility, rosters
from pennant.plans.ingest.documents import validate_payloads
from pennant.plans.quality.discovery import list_snapshots
from pennant.plans.quality.verdicts import validate_snapshot_rows
from pennant.sources.dataset import (
    read_history,
    read_payloads,
    read_snapshots,
    read_table,
)


def missing_snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date gaps in each feed's history, including open gaps for stale feeds."""
    return coverage.find_missing_days(read_history(spark, data_dir))


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backfill action for each missing date: load, ingest, repair or request."""
    catalog, raw = read_snapshots(spark, data_dir)
    return coverage.plan_backfill(
        coverage.find_missing_days(read_history(spark, data_dir)),
        validate_snapshot_rows(list_snapshots(catalog), raw),
        validate_payloads(read_payloads(spark, data_dir)),
    )


def snapshot_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each feed and date through the catalog, validation log and history."""
    catalog = read_table(spark, data_dir, "snapshot_catalog")
    validation_log = read_table(spark, data_dir, "validation_log")
    return coverage.audit_lineage(
        catalog, validation_log, read_history(spark, data_dir)
    )


def raw_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw snapshots with the history rows loaded for the same date."""
    return coverage.reconcile(
        read_table(spark, data_dir, "raw_snapshots"), read_history(spark, data_dir)
    )


def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load delay statistics and backfill counts per league."""
    return coverage.compute_load_delays(read_history(spark, data_dir))


def cumulative_total_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cumulative totals that decrease, increase too fast or do not match the win percentage."""
    return plausibility.find_cumulative_violations(read_history(spark, data_dir))


def frozen_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a feed delivered unchanged standings."""
    return plausibility.find_stale_periods(read_history(spark, data_dir))


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team names added to or removed from each feed."""
    return rosters.detect_roster_changes(read_history(spark, data_dir))


def team_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each historical team name to the team's current name."""
    return rosters.build_rename_chains(read_history(spark, data_dir))
