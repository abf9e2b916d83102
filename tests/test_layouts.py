"""Test the files written when combining snapshots with schema drift."""

from pennant.plans.quality import layouts
from pennant.schemas import RAW_SCHEMA
from tests.builders import VALID_RECORDS, make_df, make_snapshot_name, build_raw_rows
from tests.compare import collect_sorted_rows

COLUMNS = {
    (1, make_snapshot_name(1)): ["team", "wins"],
    (1, make_snapshot_name(2)): ["wins", "team", "wins", None],
    (2, make_snapshot_name(1)): ["team", "wins", "note"],
    (2, make_snapshot_name(2)): ["team", "losses"],
}


def build_schema_drift_inputs(spark):
    schema = "feed_id long, snapshot_name string, column_names array<string>"
    snapshots_df = spark.createDataFrame(
        [(*key, columns) for key, columns in COLUMNS.items()], schema
    )
    rows = [
        row
        for feed, name in COLUMNS
        for row in build_raw_rows(name, VALID_RECORDS, feed)
    ]
    return snapshots_df, make_df(spark, RAW_SCHEMA, rows)


def test_write_by_schema_preserves_columns_and_order_per_schema(spark, tmp_path):
    output_dirs = layouts.write_by_schema(
        *build_schema_drift_inputs(spark), str(tmp_path)
    )
    stored_columns = sorted(
        spark.read.parquet(output_dir).columns[2:] for output_dir in output_dirs
    )
    assert stored_columns == [["team", "losses"], ["team", "wins"], ["wins", "team"]]
    merged_df = layouts.read_with_merged_schema(spark, output_dirs).filter(
        "team = 'Ants'"
    )
    assert collect_sorted_rows(merged_df, "wins", "losses") == [
        (None, 1.0),
        *[(3.0, None)] * 3,
    ]


def test_union_strict_reports_mismatched_columns_for_rejected_feed(spark, tmp_path):
    assert (
        collect_sorted_rows(
            layouts.union_strict(*build_schema_drift_inputs(spark), str(tmp_path)),
            "feed_id",
        )
        == [(1,)] * 4
    )
    report_df = spark.read.parquet(f"{tmp_path}/refused_feeds.parquet")
    assert collect_sorted_rows(report_df) == [
        (2, "losses", 1, 2),
        (2, "note", 1, 2),
        (2, "wins", 1, 2),
    ]
