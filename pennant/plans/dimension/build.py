"""Build the team dimension. Builds are all-or-nothing per feed, and logos are never truncated."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, upper, when

from pennant.operators.joins import join_lookup
from pennant.plans.dimension.logos import (
    build_logo_requests,
    fetch_responses,
    with_data_uri,
)
from pennant.schemas import FEED_TEAM_KEY
from pennant.sources.scratch import pin
from pennant.sources.tables import overwrite_table
from pennant.sources.warehouse import Warehouse
from pennant.sources.web import ResponseSource
from pennant.spec import DEFAULT_SPEC, SnapshotSpec

_TEAMS_SCHEMA = "feed_id bigint, team string, team_code string, logo_url string, logo_url_dark string"
_VIOLATIONS_SCHEMA = "feed_id bigint, rule string, url string, observed bigint"


@dataclass(frozen=True)
class Dimension:
    """Result of a dimension build: team rows for valid feeds and violations for excluded feeds."""

    teams: DataFrame
    violations: DataFrame


def build_dimension(
    feeds: DataFrame,
    codes: DataFrame,
    source: ResponseSource,
    spec: SnapshotSpec = DEFAULT_SPEC,
    cache_path: str | None = None,
) -> Dimension:
    """Fetch and encode every mapped team's logos, once per URL, and validate each feed."""
    requests = build_logo_requests(feeds, codes)
    logos = join_lookup(
        requests,
        with_data_uri(fetch_responses(requests, source, cache_path)),
        ["url"],
        "left",
    )
    violations = pin(
        _find_mapping_violations(feeds, codes, spec).unionByName(
            _find_logo_violations(logos)
        )
    )

    def get_variant_uri(variant: str) -> Column:
        return F.max(when(col("logo_variant") == variant, col("data_uri")))

    valid_feed_logos = join_lookup(
        logos, violations.select("feed_id").distinct(), ["feed_id"], "left_anti"
    )
    teams = valid_feed_logos.groupBy(
        *FEED_TEAM_KEY, upper("code").alias("team_code")
    ).agg(
        get_variant_uri("light").alias("logo_url"),
        get_variant_uri("dark").alias("logo_url_dark"),
    )
    return Dimension(teams, violations)


def check_dimension(
    feeds: DataFrame,
    codes: DataFrame,
    source: ResponseSource,
    spec: SnapshotSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return the same violations as `build_dimension`, dropping the data URIs as only their lengths are needed."""
    requests = build_logo_requests(feeds, codes)
    logos = join_lookup(
        requests,
        with_data_uri(fetch_responses(requests, source)).drop("data_uri"),
        ["url"],
        "left",
    )
    return _find_mapping_violations(feeds, codes, spec).unionByName(
        _find_logo_violations(logos)
    )


def refresh_dimension(
    warehouse: Warehouse,
    feeds: DataFrame,
    codes: DataFrame,
    source: ResponseSource,
    table_name: str = "teams",
) -> Dimension:
    """Refetch all logos and replace the rows of each valid feed in the warehouse table `table_name`.

    Invalid feeds keep their existing rows, and their violations are written to `<table_name>_violations`.
    Each feed's rows share one partition directory and are replaced together. Both tables are registered in
    the warehouse namespace and read back.
    """
    dimension = build_dimension(feeds, codes, source, warehouse.spec)
    teams_table = warehouse.table(table_name, _TEAMS_SCHEMA, warehouse.by_feed)
    violations_table = warehouse.table(f"{table_name}_violations", _VIOLATIONS_SCHEMA)
    violations_table.overwrite(dimension.violations)
    teams_table.replace(pin(dimension.teams), ["feed_id"])
    warehouse.register(table_name, teams_table)
    warehouse.register(f"{table_name}_violations", violations_table)
    return Dimension(teams_table.read(), violations_table.read())


def rebuild_dimension(
    feeds: DataFrame,
    codes: DataFrame,
    source: ResponseSource,
    target_dir: str,
    spec: SnapshotSpec = DEFAULT_SPEC,
    cache_path: str | None = None,
) -> Dimension:
    """Overwrite the `team_dimension` and `dimension_violations` tables in `target_dir`, and read both back."""
    dimension = build_dimension(feeds, codes, source, spec, cache_path)
    violations = overwrite_table(
        dimension.violations, target_dir, "dimension_violations"
    )
    return Dimension(
        overwrite_table(dimension.teams, target_dir, "team_dimension"), violations
    )


def with_refresh_state(before: DataFrame, after: Dimension) -> DataFrame:
    """Return the refreshed teams with a `state`: added, changed, unchanged, or kept if the feed failed validation."""
    logos = struct("logo_url", "logo_url_dark")
    failed_feeds = (
        after.violations.select("feed_id").distinct().withColumn("failed", lit(True))
    )
    teams = after.teams.join(
        before.select(*FEED_TEAM_KEY, logos.alias("earlier")), FEED_TEAM_KEY, "left"
    )
    state = when(col("failed"), "kept").when(isnull("earlier"), "added")
    state = state.when(col("earlier") == logos, "unchanged").otherwise("changed")
    return teams.join(failed_feeds, "feed_id", "left").select(
        *before.columns, state.alias("state")
    )


def with_logos(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Left join the team code and logos on feed and exact team name. Unmatched rows get nulls."""
    dimension_columns = [name for name in teams.columns if name not in FEED_TEAM_KEY]
    return join_lookup(df, teams, FEED_TEAM_KEY, "left").select(
        *df.columns, *dimension_columns
    )


def _find_mapping_violations(
    feeds: DataFrame, codes: DataFrame, spec: SnapshotSpec
) -> DataFrame:
    entry_counts = codes.groupBy("feed_id").agg(count("*").alias("observed"))
    entry_counts = (
        feeds.select("feed_id").join(entry_counts, "feed_id", "left").fillna(0)
    )
    violations = entry_counts.filter(col("observed") != spec.expected_teams)
    return violations.select(
        "feed_id", lit("entry_count").alias("rule"), lit("").alias("url"), "observed"
    )


def _find_logo_violations(logos: DataFrame) -> DataFrame:
    is_unavailable = isnull("uri_length")
    violations = logos.filter(is_unavailable | col("too_long")).select(
        "feed_id",
        when(is_unavailable, "unavailable").otherwise("too_long").alias("rule"),
        "url",
        coalesce("uri_length", "http_status").alias("observed"),
    )
    return violations.distinct()
