"""Entry points for running the dimension jobs against a dataset directory, using recorded HTTP responses."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pennant.operators.picks import max_rows_per_key
from pennant.plans.dimension import build, logos, suggestions
from pennant.schemas import FEED_DAY_KEY, REQUIRED_COLUMNS
from pennant.sources.dataset import read_history, read_table, repartition_small_scan
from pennant.sources.scratch import pin, scratch_folder
from pennant.sources.warehouse import create_scratch_warehouse
from pennant.sources.web import RecordedSource


def fetch_logos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and cache each team's light and dark logos, and return the outcome of each request."""
    feeds, codes, source = _read_inputs(spark, data_dir)
    requests = logos.build_logo_requests(feeds, codes)
    return logos.classify_outcomes(
        requests,
        logos.fetch_responses(requests, source, scratch_folder(spark, "logo-cache")),
    )


def logo_data_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each downloaded logo as a data URI and flag those that exceed the report's length limit."""
    downloads = repartition_small_scan(
        read_table(spark, data_dir, "logo_responses"), "response_id"
    ).filter(logos.is_usable_response())
    return logos.with_data_uri(downloads).drop("fetched_at", "http_status")


def dimension_build_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violations that exclude a feed: a wrong mapping entry count, or a missing or oversized logo."""
    return build.check_dimension(*_read_inputs(spark, data_dir))


def build_team_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored team dimension and return it."""
    return build.rebuild_dimension(
        *_read_inputs(spark, data_dir), scratch_folder(spark, "warehouse")
    ).teams


def refresh_team_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension from the earliest responses, refresh it from the latest, and report the changes."""
    feeds, codes, source = _read_inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir, feeds=feeds, named=True)
    before = pin(
        build.refresh_dimension(
            warehouse, feeds, codes, replace(source, first=True)
        ).teams
    )
    after = build.refresh_dimension(warehouse, feeds, codes, source)
    return build.with_refresh_state(
        before, replace(after, teams=spark.table(f"{warehouse.namespace}.teams"))
    )


def latest_standings_with_logos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's standings for its latest snapshot date, with team codes and logos."""
    history = read_history(spark, data_dir).select(
        "league_id", *FEED_DAY_KEY, *REQUIRED_COLUMNS
    )
    latest_standings = max_rows_per_key(history, ["league_id"], "snapshot_date")
    return build.with_logos(
        latest_standings, build.build_dimension(*_read_inputs(spark, data_dir)).teams
    )


def unmapped_team_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmapped team names in the history, each with the closest name in the code mapping."""
    codes = read_table(spark, data_dir, "team_codes")
    return suggestions.suggest_mappings(read_history(spark, data_dir), codes)


def code_mapping_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mapping entries with a duplicate display code or a team name that never appears in the history."""
    codes = read_table(spark, data_dir, "team_codes")
    return suggestions.find_mapping_issues(read_history(spark, data_dir), codes)


def _read_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, RecordedSource]:
    source = RecordedSource(read_table(spark, data_dir, "logo_responses"))
    return (
        read_table(spark, data_dir, "feeds"),
        read_table(spark, data_dir, "team_codes"),
        source,
    )
