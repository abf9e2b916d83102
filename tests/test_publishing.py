"""Tests for published data visibility during failure and recovery, by path and by table name."""

from dataclasses import replace

import pytest

from pennant import Warehouse
from pennant.plans.load import daily, jobs
from pennant.plans.load.archive import archive_snapshots, with_row_counts
from pennant.plans.load.publish import publish, read_published
from pennant.plans.quality.log import replace_log
from pennant.plans.quality.queries import failure_gate
from pennant.plans.report.queries import standings_page_cards
from pennant.schemas import PAYLOADS_SCHEMA
from pennant.sources.tables import Table
from pennant.sources.web import HttpSource
from tests.builders import (
    NEXT_RUN_TIME,
    REVISED_RECORDS,
    RUN_TIME,
    INCOMPLETE_RECORDS,
    VALID_RECORDS,
    list_parquet_files,
    make_df,
    july,
    make_snapshot_name,
    make_payload,
    write_raw_snapshots,
)
from tests.compare import collect_sorted_rows


def crash(*_, **__):
    raise OSError("made-up crash")


def test_new_run_first_resumes_load_logged_by_failed_run(spark, warehouse, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(jobs, "_load_days", crash)
        daily.run_daily(
            warehouse, make_df(spark, PAYLOADS_SCHEMA, [make_payload(1)]), RUN_TIME
        )
    report = daily.run_daily(
        warehouse,
        make_df(spark, PAYLOADS_SCHEMA, [make_payload(2, day=2)]),
        NEXT_RUN_TIME,
    )
    assert (report.resumed_rows, report.load.inserted_rows) == (2, 2)
    published = read_published(warehouse)
    assert collect_sorted_rows(published.history, "ingested_at") == [
        (RUN_TIME,),
        (RUN_TIME,),
        (NEXT_RUN_TIME,),
        (NEXT_RUN_TIME,),
    ]
    assert collect_sorted_rows(published.log, "validated_at") == [
        (RUN_TIME,),
        (NEXT_RUN_TIME,),
    ]


def test_full_load_is_visible_to_queries_and_catalog_tables_only_after_publish(
    spark, warehouse
):
    warehouse = replace(warehouse, namespace="publishing")

    def get_published_state() -> tuple:
        by_name = (
            spark.table(f"publishing.{name}").count()
            for name in ("validation_log", "standings_history")
        )
        by_path = (
            failure_gate(spark, warehouse.root).first(),
            standings_page_cards(spark, warehouse.root).first(),
        )
        return *by_name, by_path[0].pass_count, by_path[1].most_wins

    write_raw_snapshots(warehouse, {(1, make_snapshot_name(1)): VALID_RECORDS})
    jobs.load_incremental(warehouse, RUN_TIME)
    publish(warehouse, RUN_TIME)
    write_raw_snapshots(warehouse, {(1, make_snapshot_name(2)): REVISED_RECORDS})
    replace_log(warehouse, NEXT_RUN_TIME)
    assert get_published_state() == (1, 2, 1, 3.0)
    assert jobs.resume_unpublished_loads(warehouse) == 2
    assert (
        get_published_state() == (1, 2, 1, 3.0)
        and read_published(warehouse).log.count() == 1
    )
    for _ in range(2):
        publish(warehouse, NEXT_RUN_TIME)
        assert get_published_state() == (2, 4, 2, 4.0)


def test_next_run_ingests_payloads_fetched_by_failed_run_in_non_default_format(
    spark, warehouse, monkeypatch
):
    warehouse = replace(warehouse, format="orc", namespace="fetching")
    response_body = make_payload(1)["payload"]
    feeds_df = spark.sql(
        "SELECT 1L AS feed_id, 1L AS league_id, 'https://a.test/' AS standings_url"
    )
    http_source = HttpSource(lambda url, timeout: (200, response_body))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(daily, "ingest", crash)
        daily.fetch_and_run_daily(warehouse, feeds_df, http_source, RUN_TIME)
    daily.fetch_and_run_daily(warehouse, feeds_df, http_source, NEXT_RUN_TIME)
    daily_counts = collect_sorted_rows(
        spark.table("fetching.standings_history").groupBy("snapshot_date").count()
    )
    assert daily_counts == [(RUN_TIME.date(), 2), (NEXT_RUN_TIME.date(), 2)]
    assert spark.table(
        "fetching.raw_snapshots"
    ).count() == 4 and not list_parquet_files(warehouse.root)


@pytest.mark.parametrize("broken_table", ["raw_snapshots", "snapshot_catalog"])
def test_interrupted_archiving_does_not_lose_or_duplicate_rows(
    warehouse, monkeypatch, broken_table
):
    write_raw_snapshots(
        warehouse,
        {
            (feed, make_snapshot_name(day)): VALID_RECORDS
            for feed, day in [(1, 1), (1, 2), (3, 2), (1, 9)]
        },
    )
    jobs.load_incremental(warehouse, RUN_TIME)
    write_raw_snapshots(
        warehouse,
        {
            (1, make_snapshot_name(2)): INCOMPLETE_RECORDS * 3,
            (3, make_snapshot_name(2)): REVISED_RECORDS,
            (1, make_snapshot_name(3)): [],
        },
    )
    original_replace = Table.replace

    def replace_or_crash(table: Table, *args, **kwargs) -> None:
        (crash if f"/{broken_table}." in table.path else original_replace)(
            table, *args, **kwargs
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace", replace_or_crash)
        archive_snapshots(warehouse, july(9))
    assert collect_sorted_rows(
        with_row_counts(warehouse, archive_snapshots(warehouse, july(9)))
    ) == [
        (1, make_snapshot_name(1), "archived", 0, 2),
        (1, make_snapshot_name(2), "archived", 0, 3),
        (1, make_snapshot_name(3), "archived", 0, 0),
        (1, make_snapshot_name(9), "recent", 2, 0),
        (3, make_snapshot_name(2), "unloaded", 2, 0),
    ]
    reopened = Warehouse.open(warehouse.spark, warehouse.root)
    assert collect_sorted_rows(archive_snapshots(reopened, july(9)), "outcome") == [
        ("recent",),
        ("unloaded",),
    ]
