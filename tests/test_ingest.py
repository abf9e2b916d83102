"""Test payload parsing, validation, storage and fetching. All payloads are synthetic."""

import io
import json
import urllib.error
import urllib.request
from email.message import Message

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_contains, inline, size

from pennant import SnapshotSpec, Warehouse
from pennant.plans.ingest import documents
from pennant.plans.ingest.fetch import fetch_standings
from pennant.plans.ingest.job import ingest, ingest_folder, read_landed
from pennant.schemas import PAYLOADS_SCHEMA
from pennant.sources.web import HttpSource, http_get
from tests.builders import (
    REVISED_RECORDS,
    RUN_TIME,
    INCOMPLETE_RECORDS,
    VALID_RECORDS,
    list_parquet_files,
    make_document,
    make_entry,
    make_df,
    july_hour,
    july,
    make_snapshot_name,
    make_payload,
)
from tests.compare import collect_sorted_rows


def flatten_payloads(spark, *texts: str):
    payloads_df = make_df(
        spark,
        PAYLOADS_SCHEMA,
        [make_payload(payload_id, text) for payload_id, text in enumerate(texts)],
    )
    return documents.flatten(documents.with_team_rows(payloads_df))


def test_stat_falls_back_to_display_value_when_value_is_absent(spark):
    cases = [
        ([{"name": "wins", "value": 6, "displayValue": "7"}], 6.0),
        ([{"name": "wins", "displayValue": ".617"}], 0.617),
        ([{"name": "wins", "value": None, "displayValue": "3"}], None),
        ([{"name": "wins", "displayValue": "-"}], None),
        ([{"name": "wins", "value": 1}, {"name": "wins", "value": 2}], 2.0),
        ([{"name": "wins", "value": 1}, {"name": "wins", "value": None}], None),
        ([{"value": 1}, {"name": "Wins", "value": 1}], None),
        ([7, "text", None, {"name": "wins", "value": 4.5}], 4.5),
        ([7, {"name": "wins", "value": None, "displayValue": "3"}], None),
        ("not a list", None),
    ]
    flattened_df = flatten_payloads(
        spark, *(make_document([{"stats": stats}]) for stats, _ in cases)
    )
    assert collect_sorted_rows(flattened_df, "payload_id", "wins") == [
        (payload_id, wins) for payload_id, (_, wins) in enumerate(cases)
    ]


def test_flatten_numbers_entries_across_groups_and_skips_missing_levels(spark):
    document = make_document([make_entry("A", 1, 1), None], [], [make_entry("A", 1, 1)])
    with_missing_levels = document.replace(
        '"children": [', '"children": [null, {}, 3, {"standings": {"entries": null}}, '
    )
    flattened_df = flatten_payloads(
        spark, with_missing_levels, "{}", '{"children": null}', document[:-1]
    )
    assert collect_sorted_rows(flattened_df, "payload_id", "entry_no", "team") == [
        (0, 1, "A"),
        (0, 2, None),
        (0, 3, "A"),
    ]


def test_validation_rejects_trailing_text_but_allows_type_mismatches_and_duplicate_keys(
    spark, warehouse
):
    valid_json = make_payload(1)["payload"]
    irregular_json = valid_json.replace(
        '{"children": [',
        '{"note": 1, "note": 2, "children": [7, [{}], {"standings": []}, ',
    )
    texts = [
        valid_json + '],"x":[1',
        valid_json + '],"complete":true} <html>junk',
        irregular_json,
        valid_json,
    ]
    payloads_df = make_df(
        spark,
        PAYLOADS_SCHEMA,
        [make_payload(payload_id, text) for payload_id, text in enumerate(texts)],
    )
    results = (
        documents.validate_payloads(payloads_df, warehouse.spec)
        .orderBy("payload_id")
        .collect()
    )
    assert [row.accepted for row in results] == [False, False, True, True] and results[
        2
    ].rows == results[3].rows


def is_json_object(text: str) -> bool:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def json_members(values):
    keys = st.sampled_from(
        [
            "children",
            "standings",
            "entries",
            "team",
            "stats",
            "items",
            "_seal",
            "misfit",
        ]
    )
    return (
        st.lists(st.builds('"{}":{}'.format, keys, values), max_size=3)
        .map(",".join)
        .map("{{{}}}".format)
    )


JSON_VALUES = st.recursive(
    st.sampled_from(["1", "-0.5e3", "null", "true", '""', '"é\\n"']),
    lambda inner: json_members(inner)
    | st.lists(inner, max_size=3).map(",".join).map("[{}]".format),
    max_leaves=6,
)
CORRUPTION_FRAGMENTS = st.sampled_from(
    [
        "",
        "",
        "",
        " ",
        ",",
        "]",
        "}",
        "[",
        '"',
        "\\",
        "\n",
        "NaN",
        '],"x":[1',
        '],"items":[{},{}',
    ]
)
CORRUPTED_JSON = st.builds(
    lambda text, position, fragment: text[:position] + fragment + text[position:],
    json_members(JSON_VALUES),
    st.integers(0, 50),
    CORRUPTION_FRAGMENTS,
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(CORRUPTED_JSON, min_size=100, max_size=100))
def test_json_validation_matches_strict_parser(spark, texts):
    payloads_df = make_df(
        spark,
        PAYLOADS_SCHEMA,
        [make_payload(payload_id, text) for payload_id, text in enumerate(texts)],
    )
    validated_df = documents.validate_payloads(
        payloads_df.withColumn("readable", documents.readable())
    )
    results = collect_sorted_rows(
        validated_df,
        "payload_id",
        "readable",
        ~array_contains("violations.rule", "unreadable"),
    )
    assert [(texts[n], *flags) for n, *flags in results] == [
        (t, *[is_json_object(t)] * 2) for t in texts
    ]


def test_custom_spec_overrides_stat_names_and_minimum_total(spark):
    spec = SnapshotSpec(
        expected_teams=1, minimum_total=0, stat_names=("losses", "wins", "winPercent")
    )
    validated_df = documents.validate_payloads(
        make_df(spark, PAYLOADS_SCHEMA, [make_payload(1, [("Ants", 2, 0)])]), spec
    )
    assert collect_sorted_rows(validated_df.select("accepted", inline("rows"))) == [
        (True, "Ants", 0.0, 2.0, 1.0)
    ]


def test_rejected_payload_is_quarantined_intact_with_all_violations(spark, warehouse):
    invalid_payload = make_payload(2, [("Ants", 0, 1), ("Ants", 2, 1), (None, 1, 1)])
    payloads_df = make_df(
        spark,
        PAYLOADS_SCHEMA,
        [
            make_payload(1),
            invalid_payload,
            make_payload(3, http_status=503),
            make_payload(4, "<html>"),
        ],
    )
    for _ in range(2):
        report = ingest(warehouse, payloads_df)
    assert collect_sorted_rows(report.failed_feeds) == [(1, 3)]
    assert collect_sorted_rows(warehouse.raw.read(), "payload_id") == [(1,), (1,)]
    quarantine_df = warehouse.rejected_payloads.read()
    assert collect_sorted_rows(quarantine_df, "payload_id", "violations.rule") == [
        (2, ["team_count", "unnamed_team", "low_wins", "duplicate_team"]),
        (3, ["bad_status"]),
        (4, ["unreadable"]),
    ]
    assert collect_sorted_rows(quarantine_df.filter("payload_id = 2"), "payload") == [
        (invalid_payload["payload"],)
    ]


def test_newer_payload_overwrites_only_its_own_snapshot(spark, warehouse):
    initial_payloads = [
        make_payload(1),
        make_payload(2, day=2),
        *(make_payload(feed, feed_id=feed) for feed in range(3, 8)),
    ]
    assert (
        ingest(
            warehouse, make_df(spark, PAYLOADS_SCHEMA, initial_payloads)
        ).stored_snapshots
        == 7
    )
    files_before = list_parquet_files(warehouse.raw.path)
    assert (
        ingest(
            warehouse,
            make_df(spark, PAYLOADS_SCHEMA, [make_payload(9, REVISED_RECORDS)]),
        ).stored_snapshots
        == 1
    )
    assert collect_sorted_rows(
        warehouse.raw.read().filter("feed_id = 1"),
        "snapshot_date",
        "team",
        "payload_id",
    ) == [
        (july(1), "Ants", 9),
        (july(1), "Cats", 9),
        (july(2), "Ants", 2),
        (july(2), "Bees", 2),
    ]
    assert (warehouse.raw.read().count(), warehouse.catalog.read().count()) == (14, 7)
    assert len(files_before - list_parquet_files(warehouse.raw.path)) == 1


def test_ingest_upserts_catalog_entry_with_new_columns(spark, warehouse):
    tables = [
        {"feed_id": 1, "table_name": name, "column_names": ["team"]}
        for name in (make_snapshot_name(1), "notes")
    ]
    warehouse.catalog.append(make_df(spark, warehouse.catalog.schema, tables))
    ingest(warehouse, make_df(spark, PAYLOADS_SCHEMA, [make_payload(1)]))
    assert collect_sorted_rows(
        warehouse.catalog.read(), "table_name", size("column_names")
    ) == [("notes", 1), (make_snapshot_name(1), 6)]


def test_ingest_is_idempotent_and_ignores_older_payloads(spark, warehouse):
    tied_payloads = [
        make_payload(5, VALID_RECORDS, landed_at=july_hour(9)),
        make_payload(4, REVISED_RECORDS, landed_at=july_hour(9)),
    ]
    ingest(warehouse, make_df(spark, PAYLOADS_SCHEMA, tied_payloads))
    files_before = list_parquet_files(warehouse.raw.path)
    older_payload = make_payload(6, REVISED_RECORDS, landed_at=july_hour(8))
    assert (
        ingest(
            warehouse, make_df(spark, PAYLOADS_SCHEMA, [*tied_payloads, older_payload])
        ).stored_snapshots
        == 0
    )
    assert list_parquet_files(warehouse.raw.path) == files_before
    assert collect_sorted_rows(warehouse.raw.read(), "payload_id") == [(5,), (5,)]


def test_ingest_folder_accepts_season_and_team_count(spark, tmp_path):
    source = str(tmp_path / "landed")
    target = str(tmp_path / "warehouse")
    make_df(
        spark, PAYLOADS_SCHEMA, [make_payload(1, INCOMPLETE_RECORDS)]
    ).write.parquet(source)
    ingest_folder(spark, source, target, season=1999, expected_teams=1)
    assert collect_sorted_rows(
        Warehouse(spark, target).raw.read(), "team", "season"
    ) == [("Ants", 1999)]


def test_fetch_is_idempotent_and_only_http_200_succeeds(spark, warehouse, tmp_path):
    body = make_payload(1)["payload"]

    def fake_http_get(url: str, timeout: float):
        if url.endswith("slow"):
            raise TimeoutError(timeout)
        return int(url[-3:]), body

    urls = [
        "https://a.test/200",
        "https://a.test/200",
        "https://a.test/203",
        "https://a.test/slow",
        None,
    ]
    schema = "feed_id long, league_id long, standings_url string"
    feeds_df = spark.createDataFrame(
        [(feed, 1, url) for feed, url in enumerate(urls)], schema
    )
    landing_dir = str(tmp_path / "landing")
    for _ in range(2):
        results_df = fetch_standings(
            feeds_df, HttpSource(fake_http_get, backoff=0), landing_dir, RUN_TIME
        )
    assert collect_sorted_rows(results_df, "feed_id", "http_status", "succeeded") == [
        (0, 200, True),
        (1, 200, True),
        (2, 203, False),
        (3, None, False),
        (4, None, False),
    ]
    assert ingest(warehouse, read_landed(spark, landing_dir)).stored_snapshots == 2


@pytest.mark.parametrize(
    ("statuses", "final", "tries"),
    [
        ([503, 200], 200, 2),
        ([404, 200], 404, 1),
        ([500, 429, 503, 200], 503, 3),
        ([None, 200], 200, 2),
    ],
)
def test_retries_only_transient_failures(statuses, final, tries):
    remaining_statuses = list(statuses)
    source = HttpSource(
        lambda url, timeout: (remaining_statuses.pop(0), "text"), backoff=0
    )
    assert source.answer("https://a.test/") == (final, "text")
    assert len(statuses) - len(remaining_statuses) == tries


def test_http_get_decodes_error_response_with_declared_charset(monkeypatch):
    def raise_http_error(url: str, timeout: float):
        headers = Message()
        headers["Content-Type"] = "text/html; charset=latin-1"
        raise urllib.error.HTTPError(
            url, 404, "Not Found", headers, io.BytesIO("désolé".encode("latin-1"))
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get("https://a.test/", 1) == (404, "désolé")


def test_http_source_rejects_file_urls():
    assert HttpSource().answer(f"file://{__file__}") == (None, None)
