"""Snapshot quality queries over a dataset directory. Any output is written to the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from pennant.plans.quality import discovery, faults, layouts, verdicts
from pennant.plans.quality.log import replace_log
from pennant.sources.dataset import read_snapshots, read_table
from pennant.sources.scratch import scratch_folder
from pennant.sources.tables import overwrite_table
from pennant.sources.warehouse import create_scratch_warehouse
from pennant.spec import FIXED_RUN_TIME


def discover_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's snapshots in name order, with their dates and whether validation is pending."""
    catalog = read_table(spark, data_dir, "snapshot_catalog")
    return discovery.describe_snapshots(
        catalog, read_table(spark, data_dir, "validation_log")
    )


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every snapshot, overwrite the validation log and return the new log."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "snapshot_catalog", "raw_snapshots"
    )
    return replace_log(warehouse, FIXED_RUN_TIME)


def stored_snapshot_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingest rule violations in stored snapshots, including those that don't fail validation."""
    catalog, raw = read_snapshots(spark, data_dir)
    return faults.find_snapshot_violations(discovery.list_snapshots(catalog), raw)


def rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write stored rows with a null required value to a quarantine table and return it."""
    incomplete_df = faults.find_incomplete_rows(
        read_table(spark, data_dir, "raw_snapshots")
    )
    return overwrite_table(
        incomplete_df, scratch_folder(spark, "quarantine"), "incomplete_rows"
    )


def outdated_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots whose validation status has changed since it was logged."""
    catalog, raw = read_snapshots(spark, data_dir)
    validation_log = read_table(spark, data_dir, "validation_log")
    return verdicts.find_stale_validation_results(
        discovery.list_snapshots(catalog), raw, validation_log
    )


def failure_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feeds are blocked by logged validation failures, and which snapshots failed."""
    return verdicts.evaluate_failure_gate(read_table(spark, data_dir, "validation_log"))


def summarize_validation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the validation log by league and status."""
    validation_log = read_table(spark, data_dir, "validation_log")
    return verdicts.summarize_log(validation_log, read_table(spark, data_dir, "feeds"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between consecutive snapshots of each feed."""
    return layouts.detect_schema_drift(
        discovery.list_snapshots(read_table(spark, data_dir, "snapshot_catalog"))
    )


def union_snapshots_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the snapshots of feeds with a consistent schema, and report the other feeds."""
    catalog, raw = read_snapshots(spark, data_dir)
    return layouts.union_strict(
        discovery.list_snapshots(catalog), raw, scratch_folder(spark, "union")
    )


def union_snapshots_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write snapshots with their own schemas, then merge them by column name into one stored dataset."""
    catalog, raw = read_snapshots(spark, data_dir)
    output_path = scratch_folder(spark, "union")
    schema_paths = layouts.write_by_schema(
        discovery.list_snapshots(catalog), raw, f"{output_path}/layouts"
    )
    return overwrite_table(
        layouts.read_with_merged_schema(spark, schema_paths), output_path, "combined"
    )
