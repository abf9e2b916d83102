"""Test that task count scales with table size to keep task size bounded, and that unnecessary shuffles are avoided."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, spark_partition_id

from pennant.operators import ranking
from pennant.operators.joins import join_lookup
from pennant.operators.skew import gather
from pennant.plans.load import corrections, deduplicate, jobs
from pennant.plans.load import queries as load
from pennant.plans.models import clusters, forecast
from pennant.plans.quality import layouts, verdicts
from pennant.plans.quality import queries as quality
from pennant.plans.quality.log import append_to_log
from pennant.plans.report import team_summary
from pennant.plans.report import queries as report
from pennant.plans.trends import leagues
from pennant.plans.trends import queries as trends
from pennant.schemas import HISTORY_SCHEMA, PAYLOADS_SCHEMA
from pennant.session import BROADCAST_BYTES, GROUP_ROWS, TASK_ROWS, session_settings
from pennant.sources.dataset import read_history
from pennant.streaming.snapshots import snapshot_stream
from tests.builders import (
    NEXT_RUN_TIME,
    RUN_TIME,
    VALID_RECORDS,
    make_df,
    make_history_row,
    july,
    make_snapshot_name,
    make_payload,
    write_raw_snapshots,
)
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.test_plans import nodes, get_query_plan
from tests.test_queries_match_sql import SQL_BY_QUERY

ROWS_PER_TASK = 400


@pytest.fixture(autouse=True)
def small_tasks(spark) -> Iterator[None]:
    """Lower the row limits so the sample tables need many tasks but have no hot keys."""
    with session_settings(spark, {TASK_ROWS: str(ROWS_PER_TASK), GROUP_ROWS: "300"}):
        yield


def largest_task(rows: DataFrame) -> int:
    return rows.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def get_max_shuffle_capacity(df: DataFrame) -> int:
    """Return the row capacity of the largest shuffle whose partitions Spark cannot coalesce."""
    partition_counts = re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_query_plan(df))
    return ROWS_PER_TASK * max(map(int, partition_counts), default=0)


@pytest.mark.parametrize("regroup", [False, True])
def test_only_hot_keys_bypass_shuffle_including_null_key(spark, regroup):
    df = spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 100 END AS key"
    )

    def make_key_counter(is_hot: bool):
        return (
            lambda subset_df: subset_df.groupBy("key")
            .count()
            .withColumn("is_hot", lit(is_hot))
        )

    expected = [(None, 2000, True), (-1, 2000, True)] + [
        (key, 20, False) for key in range(100)
    ]
    assert (
        collect_sorted_rows(
            gather(
                df,
                ["key"],
                make_key_counter(False),
                make_key_counter(True),
                regroup=regroup,
            )
        )
        == expected
    )


@pytest.mark.parametrize("group_rows", ["300", "31"], ids=["no hot day", "hot days"])
def test_league_totals_task_count_scales_with_row_count(spark, small_data, group_rows):
    with session_settings(spark, {GROUP_ROWS: group_rows}):
        result_df = report.summarize_history(spark, small_data)
    assert (
        get_max_shuffle_capacity(result_df)
        > 0.8 * read_history(spark, small_data).count()
    )
    assert assert_matches_sql(
        result_df, SQL_BY_QUERY[report.summarize_history], small_data
    )


def spy_on_joins(monkeypatch, module) -> list[tuple[DataFrame, DataFrame]]:
    """Record the left input and the result of each `join_lookup` call made by `module`."""
    calls = []

    def record_join(rows: DataFrame, *args) -> DataFrame:
        calls.append((rows, join_lookup(rows, *args)))
        return calls[-1][1]

    monkeypatch.setattr(module, "join_lookup", record_join)
    return calls


def test_summary_refresh_skips_lookup_for_rows_past_high_water_mark(
    spark, tmp_path, monkeypatch
):
    summary = team_summary.TeamSummary(spark, str(tmp_path))
    calls = spy_on_joins(monkeypatch, team_summary)
    rows = [make_history_row("Ants", day, 1, day=day) for day in (1, 3, 2, 4)]
    assert summary.refresh(
        make_df(spark, HISTORY_SCHEMA, rows[:1])
    ) and summary.refresh(make_df(spark, HISTORY_SCHEMA, rows[:2]))
    assert not calls
    assert summary.refresh(make_df(spark, HISTORY_SCHEMA, rows))
    assert [collect_sorted_rows(left_df, "wins") for left_df, _ in calls] == [
        [(2.0,), (3.0,)]
    ]
    assert collect_sorted_rows(summary.read(), "row_count", "max_wins") == [(4, 4.0)]


def measure_max_shuffle_rows(df: DataFrame) -> int:
    """Execute `df` and return the row count of its largest shuffle."""
    df.collect()
    row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_query_plan(df)
    )
    return max(int(float(count)) for count in row_counts)


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_large_lookup_join_filters_unmatched_rows_before_shuffle(spark, how):
    with session_settings(spark, {BROADCAST_BYTES: "4000"}):
        joined_df = join_lookup(
            spark.range(20_000), spark.range(0, 20_000, 100), ["id"], how
        )
    assert measure_max_shuffle_rows(joined_df) < 400
    assert collect_sorted_rows(joined_df) == [(key,) for key in range(0, 20_000, 100)]


def test_large_lookup_join_matches_keys_of_different_types(spark):
    lookup_df = spark.range(200).select(col("id").cast("int"))
    with session_settings(spark, {BROADCAST_BYTES: "4000"}):
        assert join_lookup(spark.range(1000), lookup_df, ["id"]).count() == 200


def test_history_is_deduplicated_and_written_with_one_shuffle(
    spark, small_data, tmp_path, monkeypatch
):
    shuffle_counts = []
    original_save = DataFrameWriter.save

    def record_save(writer: DataFrameWriter, *args, **kwargs) -> None:
        shuffle_counts.append(nodes(writer._df).count("Exchange"))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", record_save)
    history_df = read_history(spark, small_data)
    with session_settings(spark, {BROADCAST_BYTES: "4000"}):
        deduplicated_df = deduplicate.deduplicate(
            history_df.union(history_df.filter("wins = 9")), str(tmp_path)
        )
    assert shuffle_counts == [1]
    quarantine_df = spark.read.parquet(str(tmp_path / "history_quarantine.parquet"))
    quarantined_count = sum(
        count for (count,) in collect_sorted_rows(quarantine_df, "copies")
    )
    assert (
        deduplicated_df.count() + quarantined_count
        == history_df.count() + history_df.filter("wins = 9").count()
    )


TIME_SERIES_QUERIES = [
    trends.longest_streaks,
    trends.win_pace_lines,
    trends.rolling_form,
    trends.daily_results,
    trends.trend_gap_fill,
]


@pytest.mark.parametrize("group_rows", ["300", "100"], ids=["no hot team", "hot teams"])
@pytest.mark.parametrize("query", TIME_SERIES_QUERIES, ids=lambda query: query.__name__)
def test_time_series_task_count_scales_with_row_count(
    spark, small_data, query, group_rows
):
    with session_settings(spark, {GROUP_ROWS: group_rows}):
        result_df = query(spark, small_data)
    assert (
        get_max_shuffle_capacity(result_df)
        > 0.8 * read_history(spark, small_data).count()
    )
    assert assert_matches_sql(result_df, SQL_BY_QUERY[query], small_data)


LOAD_QUERIES = [
    load.load_history_first_run,
    load.load_history_incremental,
    load.load_history_restart,
]


@pytest.mark.parametrize("query", LOAD_QUERIES, ids=lambda query: query.__name__)
def test_loads_validate_snapshots_with_bounded_task_size(
    spark, small_data, monkeypatch, query
):
    team_count_dfs = []
    original_team_counts = verdicts.team_counts
    monkeypatch.setattr(
        verdicts,
        "team_counts",
        lambda raw_df: team_count_dfs.append(original_team_counts(raw_df))
        or team_count_dfs[-1],
    )
    with session_settings(spark, {TASK_ROWS: "100", BROADCAST_BYTES: "1000"}):
        assert_matches_sql(query(spark, small_data), SQL_BY_QUERY[query], small_data)
    assert largest_task(*team_count_dfs) < 400


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "key", ["id", "if(id % 2 = 0, 0, id)", "if(id % 2 = 0, NULL, id)"]
)
def test_large_lookup_join_has_bounded_task_size(spark, key, how):
    df = spark.range(8000).selectExpr(f"{key} AS key", "id")
    lookup_df = spark.range(4000).toDF("key")
    with session_settings(spark, {BROADCAST_BYTES: "4000"}):
        joined_df = join_lookup(df, lookup_df, ["key"], how)
    assert largest_task(joined_df) < 4 * ROWS_PER_TASK
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_merge_looks_up_days_only_for_unchanged_rows(warehouse, monkeypatch):
    write_raw_snapshots(warehouse, {(1, make_snapshot_name(1)): VALID_RECORDS})
    corrections.merge_corrections(warehouse, RUN_TIME)
    write_raw_snapshots(
        warehouse,
        {
            (1, make_snapshot_name(1)): [VALID_RECORDS[0], ("Cats", 2.0, 2.0)],
            (1, make_snapshot_name(2)): VALID_RECORDS,
        },
    )
    calls = spy_on_joins(monkeypatch, corrections)
    corrections.merge_corrections(warehouse, NEXT_RUN_TIME)
    assert collect_sorted_rows(calls[-1][0], "team", "change_type") == [("Ants", None)]
    expected = [
        ("Ants", RUN_TIME),
        ("Ants", NEXT_RUN_TIME),
        ("Bees", NEXT_RUN_TIME),
        ("Cats", NEXT_RUN_TIME),
    ]
    assert (
        collect_sorted_rows(warehouse.history.read(), "team", "ingested_at") == expected
    )


def test_sliced_ranking_applies_only_to_skewed_league(spark, monkeypatch):
    league_sizes = {
        league_id: 1500 if league_id == 0 else 10 for league_id in range(40)
    }
    rows = [
        make_history_row(str(n), n, 1, league_id=league_id)
        for league_id, size in league_sizes.items()
        for n in range(size)
    ]
    sliced_dfs, original_pin = [], ranking.pin
    monkeypatch.setattr(
        ranking,
        "pin",
        lambda teams_df: sliced_dfs.append(original_pin(teams_df)) or sliced_dfs[-1],
    )
    standings_df = leagues.compute_daily_standings(make_df(spark, HISTORY_SCHEMA, rows))
    assert [teams_df.count() for teams_df in sliced_dfs] == [1500]
    expected = [
        (league_id, rank + 1, rank / 2)
        for league_id, size in league_sizes.items()
        for rank in range(size)
    ]
    assert (
        collect_sorted_rows(standings_df, "league_id", "league_rank", "games_behind")
        == expected
    )


def test_validity_intervals_are_written_with_bounded_task_size(spark, small_data):
    stored_df = trends.record_validity_intervals(spark, small_data)
    assert max(
        collect_sorted_rows(stored_df.groupBy(input_file_name()).count(), "count")
    ) < (3 * ROWS_PER_TASK,)
    assert (
        assert_matches_sql(
            stored_df, SQL_BY_QUERY[trends.record_validity_intervals], small_data
        )
        > 3 * ROWS_PER_TASK
    )


def test_as_of_standings_sort_only_with_bounded_task_size(spark, small_data):
    result_df = report.standings_as_of(spark, small_data)
    operators = nodes(result_df)
    assert operators.count("Exchange") == 1 and operators.index(
        "Exchange"
    ) < operators.index("Sort")
    assert (
        get_max_shuffle_capacity(result_df)
        > 0.8
        * read_history(spark, small_data).filter("ingested_at < '2026-07-01'").count()
    )
    assert assert_matches_sql(
        result_df, SQL_BY_QUERY[report.standings_as_of], small_data
    )


def test_season_profiles_sort_only_with_bounded_task_size(spark, small_data):
    history_df = read_history(spark, small_data)
    profiles_df = clusters.build_season_profiles(history_df, [july(1), july(31)])
    assert nodes(profiles_df).index("Exchange") < nodes(profiles_df).index("Sort")
    assert get_max_shuffle_capacity(profiles_df) > 0.8 * history_df.count()


def test_forecast_sorts_only_with_bounded_task_size(spark, small_data, tmp_path):
    history_df = read_history(spark, small_data)
    forecast.train(history_df, july(1), str(tmp_path))
    scored_df = forecast.score(history_df, july(1), str(tmp_path))
    assert nodes(scored_df).index("Exchange") < nodes(scored_df).index("Sort")
    assert get_max_shuffle_capacity(scored_df) > 0.8 * history_df.count()


def test_snapshots_are_sorted_by_layout_with_bounded_task_size(
    spark, small_data, monkeypatch
):
    calls = spy_on_joins(monkeypatch, layouts)
    query = quality.union_snapshots_evolving
    with session_settings(spark, {TASK_ROWS: "100", BROADCAST_BYTES: "1000"}):
        assert (
            assert_matches_sql(
                query(spark, small_data), SQL_BY_QUERY[query], small_data
            )
            > 1000
        )
    assert [largest_task(joined_df) < 400 for _, joined_df in calls] == [True]


def test_stream_parses_payloads_from_single_file_in_parallel(spark, warehouse):
    payloads_df = make_df(
        spark, PAYLOADS_SCHEMA, [make_payload(payload_id) for payload_id in range(100)]
    ).coalesce(1)
    accepted_df = snapshot_stream(warehouse).transform(payloads_df).filter("accepted")
    assert accepted_df.count() == 100 and largest_task(accepted_df) < 50


def test_append_does_not_compute_partition_path_per_row(spark, warehouse, monkeypatch):
    plans, original_save = [], DataFrameWriter.save

    def record_save(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_query_plan(writer._df))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", record_save)
    assert (
        warehouse.history.append(
            make_df(spark, warehouse.history.schema, [make_history_row("Ants", 1, 1)])
        )
        == 1
    )
    assert ["collect_set" in plan for plan in plans] == [False]


def test_large_daily_batch_is_appended_with_bounded_task_size(spark, warehouse):
    write_raw_snapshots(
        warehouse,
        {(feed_id, make_snapshot_name(1)): VALID_RECORDS for feed_id in range(2000)},
    )
    assert jobs.load_incremental(warehouse, RUN_TIME).inserted_rows == 4000
    stored_df = warehouse.history.read()
    assert max(
        collect_sorted_rows(stored_df.groupBy(input_file_name()).count(), "count")
    ) < (2 * ROWS_PER_TASK,)
    assert collect_sorted_rows(
        stored_df, "feed_id", "team", "wins"
    ) == collect_sorted_rows(warehouse.raw.read(), "feed_id", "team", "wins")
    assert (
        len({path.rpartition("/")[0] for path in stored_df.inputFiles()})
        == warehouse.buckets
    )
    assert jobs.load_incremental(warehouse, RUN_TIME).inserted_rows == 0


def test_restart_joins_log_to_catalog_with_bounded_task_size(
    spark, warehouse, monkeypatch
):
    write_raw_snapshots(
        warehouse,
        {(feed_id, make_snapshot_name(1)): VALID_RECORDS for feed_id in range(2000)},
    )
    warehouse.log.append(append_to_log(warehouse, RUN_TIME))
    assert warehouse.log.read().count() == 4000
    matched_dfs = []
    original_with_name_date = jobs.with_name_date
    monkeypatch.setattr(
        jobs,
        "with_name_date",
        lambda df, spec: matched_dfs.append(df) or original_with_name_date(df, spec),
    )
    with session_settings(spark, {BROADCAST_BYTES: "4000"}):
        assert jobs.load_pending_snapshots(warehouse, NEXT_RUN_TIME) == 4000
    assert largest_task(*matched_dfs) < ROWS_PER_TASK


def test_scan_is_split_before_layout_sort_when_catalog_is_broadcast(
    spark, small_data, monkeypatch
):
    calls = spy_on_joins(monkeypatch, layouts)
    query = quality.union_snapshots_evolving
    with session_settings(spark, {TASK_ROWS: "100"}):
        assert (
            assert_matches_sql(
                query(spark, small_data), SQL_BY_QUERY[query], small_data
            )
            > 1000
        )
    assert [largest_task(joined_df) < 400 for _, joined_df in calls] == [True]
