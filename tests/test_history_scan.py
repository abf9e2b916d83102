"""Test that history scan tasks are bounded in size, regardless of the caller's split size setting."""

from collections.abc import Iterator
from datetime import date

import pytest
from pyspark.sql import functions as F

from pennant.plans import days
from pennant.plans.models import queries as models
from pennant.plans.trends import queries as trends
from pennant.schemas import HISTORY_SCHEMA
from pennant.session import SCAN_BYTES, create_scan_session, session_settings
from pennant.sources.dataset import read_history, read_table, table_path
from tests.builders import make_df, make_history_row
from tests.compare import collect_sorted_rows
from tests.test_plans import nodes
from tests.test_task_sizes import largest_task

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(autouse=True)
def coarse_splits(spark) -> Iterator[None]:
    """Configure the session so that a regular scan reads the whole table in one task."""
    with session_settings(
        spark,
        {
            MAX_PARTITION_BYTES_KEY: "128m",
            "spark.sql.files.minPartitionNum": "1",
            SCAN_BYTES: "8192",
        },
    ):
        yield


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write 4,000 synthetic history rows to one Parquet file with 100 rows per row group."""
    base_dir = str(tmp_path_factory.mktemp("history"))
    rows = [
        make_history_row(
            "Ants",
            day * (feed % 7),
            day,
            feed_id=feed,
            snapshot_date=date(2026, 4, day),
        )
        for feed in range(200)
        for day in range(1, 21)
    ]
    writer = (
        make_df(spark, HISTORY_SCHEMA, rows)
        .coalesce(1)
        .write.option("parquet.block.row.count.limit", 100)
    )
    writer.parquet(table_path(base_dir, "standings_history"))
    return base_dir


@pytest.mark.parametrize(
    "query",
    [models.win_share_forecast, models.team_trend_clusters, trends.daily_results],
    ids=lambda query: query.__name__,
)
def test_shuffle_rows_per_scan_task_are_bounded(spark, data_dir, monkeypatch, query):
    scans, original_gather = [], days.gather
    monkeypatch.setattr(
        days,
        "gather",
        lambda rows, *args, **kwargs: scans.append(rows)
        or original_gather(rows, *args, **kwargs),
    )
    assert query(spark, data_dir).select("feed_id").distinct().count() == 200
    assert max(map(largest_task, scans)) <= 1000


def test_smaller_splits_preserve_rows_and_plan_operators(spark, data_dir):
    small_split_df = read_history(spark, data_dir)
    baseline_df = read_table(spark, data_dir, "standings_history")
    assert small_split_df.schema == baseline_df.schema and nodes(
        small_split_df
    ) == nodes(baseline_df)
    assert collect_sorted_rows(small_split_df) == collect_sorted_rows(baseline_df)


def test_read_history_does_not_modify_session(spark, data_dir):
    conf_before = spark.conf.getAll
    assert read_history(spark, data_dir).sparkSession is spark
    assert spark.conf.getAll == conf_before
    assert spark.sparkContext.emptyRDD().toDF("id bigint").sparkSession is spark


@pytest.mark.parametrize(
    "own, used",
    [("4096", 4096), ("4096b", 4096), ("4k", 4096), ("1MB", 8192), ("1g", 8192)],
)
def test_scan_session_uses_smaller_split_size(spark, own, used):
    with session_settings(spark, {MAX_PARTITION_BYTES_KEY: own}):
        assert create_scan_session(spark).conf.get(MAX_PARTITION_BYTES_KEY) == str(used)


def test_scan_session_inherits_sql_and_storage_settings(spark):
    settings = {
        "spark.sql.files.ignoreMissingFiles": "true",
        "fs.example.endpoint": "store.example",
    }
    with session_settings(spark, settings):
        assert settings.items() <= create_scan_session(spark).conf.getAll.items()
