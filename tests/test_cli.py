"""End-to-end CLI tests, from an input dataset to a published warehouse."""

from datetime import datetime

import pytest

from pennant import Warehouse
from pennant.cli import EXIT_FEEDS_FAILED, main
from pennant.plans.audit.queries import snapshot_lineage_audit
from pennant.plans.dimension.sql import BUILD_TEAM_DIMENSION
from pennant.plans.load.publish import build_feed_overview, read_published
from pennant.plans.load.sql import DAILY_REFRESH
from pennant.plans.report.queries import standings_page_cards
from pennant.plans.report.sql import SELECTOR_BOUNDS
from pennant.plans.report.team_summary import TeamSummary
from pennant.schemas import PAYLOADS_SCHEMA, RAW_SCHEMA
from tests.builders import (
    REVISED_RECORDS,
    VALID_RECORDS,
    make_df,
    make_snapshot_name,
    make_payload,
    build_raw_rows,
)
from tests.compare import assert_matches_sql, collect_sorted_rows


def test_import_then_daily_matches_reference_sql(spark, awkward_data, tmp_path):
    common_args = ["--warehouse", str(tmp_path), "--run-time"]
    landing_args = ["--landing", f"{awkward_data}/standings_payloads.parquet"]
    assert (
        main(["import", "--data", awkward_data, *common_args, "2030-01-01"], spark) == 0
    )
    assert (
        main(["daily", *landing_args, *common_args, "2026-08-10T06:00:01"], spark)
        == EXIT_FEEDS_FAILED
    )
    reference_sql = DAILY_REFRESH.replace("06:00:00", "06:00:01")
    assert_matches_sql(
        build_feed_overview(read_published(Warehouse(spark, str(tmp_path)))),
        reference_sql,
        awkward_data,
    )
    with pytest.raises(ValueError, match="already holds data"):
        main(["import", "--data", awkward_data, *common_args, "2030-01-01"], spark)


def test_pipeline_steps_run_individually(spark, warehouse, tmp_path):
    common_args = [
        "--warehouse",
        warehouse.root,
        "--buckets",
        "2",
        "--expected-teams",
        "2",
    ]
    landing_path = f"{tmp_path}/landing"
    make_df(spark, PAYLOADS_SCHEMA, [make_payload(1)]).write.parquet(landing_path)
    assert main(["ingest", "--landing", landing_path, *common_args], spark) == 0
    assert (
        main(
            ["load", "--full", "--run-time", "2026-08-01T08:00+02:00", *common_args],
            spark,
        )
        == 0
    )
    assert main(["resume", *common_args], spark) == 0
    assert (
        collect_sorted_rows(read_published(warehouse).history, "ingested_at")
        == [(datetime(2026, 8, 1, 6),)] * 2
    )

    make_df(spark, PAYLOADS_SCHEMA, [make_payload(2, REVISED_RECORDS)]).write.mode(
        "append"
    ).parquet(landing_path)
    stream_args = [
        "stream",
        "snapshots",
        "--landing",
        landing_path,
        "--checkpoint",
        f"{tmp_path}/checkpoint",
    ]
    assert main([*stream_args, *common_args], spark) == 0
    assert main(["merge", *common_args], spark) == 0
    assert collect_sorted_rows(read_published(warehouse).history, "team") == [
        ("Ants",),
        ("Cats",),
    ]

    assert main(["summarize", *common_args], spark) == 0
    assert TeamSummary(spark, f"{warehouse.root}/team_summary").read().count() == 2
    assert (
        main(
            ["deduplicate", "--data", warehouse.root, "--target", f"{tmp_path}/clean"],
            spark,
        )
        == 0
    )
    assert collect_sorted_rows(
        standings_page_cards(spark, f"{tmp_path}/clean"), "most_losses_team"
    ) == [("Cats",)]


def test_catalog_tables_and_json_files_load_into_same_history(
    spark, warehouse, tmp_path
):
    common_args = [
        "--warehouse",
        warehouse.root,
        "--buckets",
        "2",
        "--expected-teams",
        "2",
    ]
    spark.sql("CREATE DATABASE old_days")
    snapshot_df = make_df(
        spark, RAW_SCHEMA, build_raw_rows(make_snapshot_name(1), VALID_RECORDS)
    ).select("team", "wins", "losses", "win_pct")
    snapshot_df.write.saveAsTable(f"old_days.{make_snapshot_name(1)}")
    partition_dir = tmp_path / "landing/league_id=1/feed_id=1/snapshot_date=2026-07-02"
    partition_dir.mkdir(parents=True)
    (partition_dir / "standings.json").write_text(make_payload(1)["payload"])

    source_args = ["--database", "old_days", "--feed-id", "1", "--league-id", "1"]
    assert main(["import-tables", *source_args, *common_args], spark) == 0
    assert (
        main(
            ["daily", "--landing", f"{tmp_path}/landing", "--json-files", *common_args],
            spark,
        )
        == 0
    )
    assert (
        collect_sorted_rows(snapshot_lineage_audit(spark, warehouse.root), "state")
        == [("loaded",)] * 2
    )


def test_network_commands_replay_recorded_responses(spark, awkward_data, tmp_path):
    http_args = [
        "--feeds",
        f"{awkward_data}/feeds.parquet",
        "--recorded",
        f"{awkward_data}/logo_responses.parquet",
    ]
    mapping_args = ["--mapping", f"{awkward_data}/team_codes.parquet"]
    assert (
        main(
            ["dimension", *http_args, *mapping_args, "--warehouse", str(tmp_path)],
            spark,
        )
        == EXIT_FEEDS_FAILED
    )
    dimension_df = spark.read.parquet(f"{tmp_path}/team_dimension.parquet")
    assert_matches_sql(dimension_df, BUILD_TEAM_DIMENSION, awkward_data)
    assert (
        main(["fetch", *http_args, "--landing", f"{tmp_path}/landing"], spark)
        == EXIT_FEEDS_FAILED
    )
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/landing"), "http_status")
        == [(None,)] * 6
    )


def test_named_query_writes_result(spark, small_data, tmp_path):
    assert (
        main(
            [
                "query",
                "selector_bounds",
                "--data",
                small_data,
                "--output",
                f"{tmp_path}/out",
            ],
            spark,
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), SELECTOR_BOUNDS, small_data
    )
