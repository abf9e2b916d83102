"""Tests for the physical plan properties that determine how the queries scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from pennant.plans.audit import queries as audit
from pennant.plans.ingest import queries as ingest
from pennant.plans.report import queries as report
from pennant.plans.report.selection import Selection
from pennant.plans.trends import queries as trends
from tests.builders import make_df, make_history_row, july


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def nodes(df: DataFrame) -> list[str]:
    """Return the physical plan's operator names, from the scan up."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_saved_filter_is_pushed_down_and_columns_are_pruned(spark, small_data):
    plan = get_query_plan(report.team_trend(spark, small_data))
    assert "GreaterThanOrEqual(snapshot_date,2026-06-12)" in plan
    assert "ingested_at" not in plan


def test_date_filter_prunes_history_partitions(spark, warehouse):
    warehouse.history.append(
        make_df(spark, warehouse.history.schema, [make_history_row("Ants", 1, 1)])
    )
    plan = get_query_plan(Selection(date_from=july(2)).apply(warehouse.history.read()))
    assert re.search(r"PartitionFilters: .*snapshot_date#\d+ >= 2026-07-02", plan)


TIME_SERIES_QUERIES = [
    trends.daily_results,
    trends.rolling_form,
    trends.longest_streaks,
    trends.trend_gap_fill,
    trends.win_pace_lines,
    trends.simplified_trend_lines,
    audit.cumulative_total_violations,
]


@pytest.mark.parametrize(
    "query",
    [*TIME_SERIES_QUERIES, trends.daily_league_table],
    ids=lambda query: query.__name__,
)
def test_time_series_queries_shuffle_once_without_skew(spark, small_data, query):
    assert nodes(query(spark, small_data)).count("Exchange") == 1


@pytest.mark.parametrize("query", TIME_SERIES_QUERIES, ids=lambda query: query.__name__)
def test_time_series_queries_aggregate_before_shuffle_with_skew(
    spark, awkward_data, as_on_a_cluster, query
):
    operators = nodes(query(spark, awkward_data))
    assert operators.index("HashAggregate") < operators.index("Exchange")


def test_no_broadcast_above_size_threshold(spark, small_data, as_on_a_cluster):
    assert "BroadcastExchange" not in nodes(report.selected_history(spark, small_data))


@pytest.mark.parametrize(
    "query",
    [
        ingest.ingest_violation_report,
        ingest.payload_stats_long,
        ingest.payload_revisions,
    ],
    ids=lambda query: query.__name__,
)
def test_payload_is_parsed_once_without_python_udfs(spark, small_data, query):
    plan = get_query_plan(query(spark, small_data))
    assert len(re.findall(r"from_json\(StructField\(items,[^ ]*displayName", plan)) == 1
    assert "Python" not in plan
