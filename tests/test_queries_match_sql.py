"""Compare every query expressible in SQL against its reference SQL run in DuckDB."""

import pytest

from pennant.plans.audit import queries as audit
from pennant.plans.audit import sql as audit_sql
from pennant.plans.dimension import queries as dimension
from pennant.plans.dimension import sql as dimension_sql
from pennant.plans.ingest import queries as ingest
from pennant.plans.ingest import sql as ingest_sql
from pennant.plans.load import queries as load
from pennant.plans.load import sql as load_sql
from pennant.plans.quality import queries as quality
from pennant.plans.quality import sql as quality_sql
from pennant.plans.report import queries as report
from pennant.plans.report import sql as report_sql
from pennant.plans.trends import queries as trends
from pennant.plans.trends import sql as trends_sql
from pennant.registry import named_queries
from pennant.streaming import queries as streaming
from pennant.streaming import sql as streaming_sql
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    ingest.fetch_live_standings: ingest_sql.FETCH_LIVE_STANDINGS,
    ingest.flatten_standings: ingest_sql.FLATTEN_STANDINGS,
    ingest.payload_stats_long: ingest_sql.PAYLOAD_STATS_LONG,
    ingest.ingest_violation_report: ingest_sql.INGEST_VIOLATION_REPORT,
    ingest.payload_revisions: ingest_sql.PAYLOAD_REVISIONS,
    ingest.ingest_snapshots: ingest_sql.INGEST_SNAPSHOTS,
    ingest.replace_raw_snapshots: ingest_sql.REPLACE_RAW_SNAPSHOTS,
    quality.discover_snapshots: quality_sql.DISCOVER_SNAPSHOTS,
    quality.validate_snapshots: quality_sql.VALIDATE_SNAPSHOTS,
    quality.stored_snapshot_violations: quality_sql.STORED_SNAPSHOT_VIOLATIONS,
    quality.rows_with_nulls: quality_sql.ROWS_WITH_NULLS,
    quality.outdated_verdicts: quality_sql.STALE_VALIDATION_RESULTS,
    quality.failure_gate: quality_sql.FAILURE_GATE,
    quality.summarize_validation_log: quality_sql.SUMMARIZE_VALIDATION_LOG,
    quality.schema_drift_report: quality_sql.SCHEMA_DRIFT_REPORT,
    quality.union_snapshots_strict: quality_sql.UNION_SNAPSHOTS_STRICT,
    quality.union_snapshots_evolving: quality_sql.UNION_SNAPSHOTS_EVOLVING,
    load.load_history_full: load_sql.LOAD_HISTORY_FULL,
    load.load_history_incremental: load_sql.LOAD_HISTORY_INCREMENTAL,
    load.load_history_first_run: load_sql.LOAD_HISTORY_FIRST_RUN,
    load.load_history_restart: load_sql.LOAD_HISTORY_RESTART,
    load.load_run_summary: load_sql.LOAD_RUN_SUMMARY,
    load.merge_history_corrections: load_sql.MERGE_HISTORY_CORRECTIONS,
    load.deduplicate_history: load_sql.DEDUPLICATE_HISTORY,
    load.daily_refresh: load_sql.DAILY_REFRESH,
    load.live_daily_runs: load_sql.LIVE_DAILY_RUNS,
    load.publish_report: load_sql.PUBLISH_REPORT,
    load.archive_raw_snapshots: load_sql.ARCHIVE_RAW_SNAPSHOTS,
    dimension.fetch_logos: dimension_sql.FETCH_LOGOS,
    dimension.logo_data_uris: dimension_sql.LOGO_DATA_URIS,
    dimension.dimension_build_violations: dimension_sql.DIMENSION_BUILD_VIOLATIONS,
    dimension.build_team_dimension: dimension_sql.BUILD_TEAM_DIMENSION,
    dimension.refresh_team_dimension: dimension_sql.REFRESH_TEAM_DIMENSION,
    dimension.latest_standings_with_logos: dimension_sql.LATEST_STANDINGS_WITH_LOGOS,
    dimension.code_mapping_faults: dimension_sql.CODE_MAPPING_ISSUES,
    report.standings_page_cards: report_sql.STANDINGS_PAGE_CARDS,
    report.trends_page_cards: report_sql.TRENDS_PAGE_CARDS,
    report.latest_standings_scatter: report_sql.LATEST_STANDINGS_SCATTER,
    report.single_date_scatter: report_sql.SINGLE_DATE_SCATTER,
    report.landed_page_preview: report_sql.LANDED_PAGE_PREVIEW,
    report.top_teams_history: report_sql.TOP_TEAMS_HISTORY,
    report.team_trend: report_sql.TEAM_TREND,
    report.selector_bounds: report_sql.SELECTOR_BOUNDS,
    report.selector_members: report_sql.SELECTOR_MEMBERS,
    report.selected_history: report_sql.SELECTED_HISTORY,
    report.selection_cards: report_sql.SELECTION_CARDS,
    report.summarize_history: report_sql.SUMMARIZE_HISTORY,
    report.standings_as_of: report_sql.STANDINGS_AS_OF,
    report.refresh_team_summary: report_sql.REFRESH_TEAM_SUMMARY,
    trends.daily_results: trends_sql.DAILY_RESULTS,
    trends.rolling_form: trends_sql.ROLLING_FORM,
    trends.longest_streaks: trends_sql.LONGEST_STREAKS,
    trends.record_validity_intervals: trends_sql.RECORD_VALIDITY_INTERVALS,
    trends.trend_gap_fill: trends_sql.TREND_GAP_FILL,
    trends.win_pace_lines: trends_sql.WIN_PACE_LINES,
    trends.daily_league_table: trends_sql.DAILY_LEAGUE_TABLE,
    trends.weekly_standings: trends_sql.WEEKLY_STANDINGS,
    trends.lead_spells: trends_sql.LEAD_SPELLS,
    trends.elimination_numbers: trends_sql.ELIMINATION_NUMBERS,
    audit.missing_snapshot_days: audit_sql.MISSING_SNAPSHOT_DAYS,
    audit.backfill_plan: audit_sql.BACKFILL_PLAN,
    audit.snapshot_lineage_audit: audit_sql.SNAPSHOT_LINEAGE_AUDIT,
    audit.raw_history_reconciliation: audit_sql.RAW_HISTORY_RECONCILIATION,
    audit.load_delay_profile: audit_sql.LOAD_DELAY_PROFILE,
    audit.cumulative_total_violations: audit_sql.CUMULATIVE_TOTAL_VIOLATIONS,
    audit.frozen_snapshots: audit_sql.FROZEN_SNAPSHOTS,
    audit.roster_changes: audit_sql.ROSTER_CHANGES,
    audit.team_rename_chains: audit_sql.TEAM_RENAME_CHAINS,
    streaming.stream_snapshots: streaming_sql.FIRST_ACCEPTED_DAYS,
    streaming.stream_snapshot_verdicts: streaming_sql.LIVE_VALIDATION_RESULTS,
    streaming.stream_latest_standings: streaming_sql.LATEST_STANDINGS,
    streaming.stream_leader_cards: streaming_sql.LEADER_CARDS,
    streaming.stream_feed_health: streaming_sql.FEED_HEALTH,
    streaming.stream_feed_silences: streaming_sql.FEED_SILENCES,
}

# These have brute-force or accuracy tests of their own.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_teams",
    "approx_win_pct_quantiles",
    "regressed_win_pct",
    "simplified_trend_lines",
    "snapshot_anomaly_scores",
    "snapshot_failure_risk",
    "team_trend_clusters",
    "unmapped_team_suggestions",
    "win_share_forecast",
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


def test_every_query_has_reference_sql_or_is_exempt():
    assert {
        name for name, query in named_queries().items() if query not in SQL_BY_QUERY
    } == QUERIES_WITHOUT_SQL


@parametrize_queries
def test_matches_sql_on_sample_data(spark, small_data, query):
    assert_matches_sql(query(spark, small_data), SQL_BY_QUERY[query], small_data)


@parametrize_queries
def test_matches_sql_on_edge_case_data(spark, awkward_data, at_any_scale, query):
    assert (
        assert_matches_sql(
            query(spark, awkward_data), SQL_BY_QUERY[query], awkward_data
        )
        > 0
    )
