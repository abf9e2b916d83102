"""Tests for the team dimension build, using stubbed logo hosts, and for team mapping suggestions."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from pennant.plans.dimension.build import rebuild_dimension
from pennant.plans.dimension.logos import fetch_responses
from pennant.plans.dimension.queries import unmapped_team_suggestions
from pennant.schemas import FEEDS_SCHEMA, TEAM_CODES_SCHEMA
from pennant.sources.web import HttpSource
from tests.awkward import write_dataset
from tests.brute_force import edit_distance, read_table_rows
from tests.builders import TWO_TEAM_SPEC, make_history_row
from tests.compare import assert_same_rows, collect_sorted_rows


def run_dimension_rebuild(spark, output_dir, transport):
    feeds_df = spark.createDataFrame(
        [(n, 1, None, f"https://logos.test/{n}") for n in (1, 2, 3)], FEEDS_SCHEMA
    )
    code_rows = [
        (feed_id, team, team.lower())
        for feed_id in (1, 2, 3)
        for team in ("Ants", "Bees")
    ]
    codes_df = spark.createDataFrame(code_rows, TEAM_CODES_SCHEMA)
    source = HttpSource(transport, backoff=0)
    return rebuild_dimension(
        feeds_df,
        codes_df,
        source,
        str(output_dir),
        TWO_TEAM_SPEC,
        cache_path=f"{output_dir}/cache",
    )


def test_rebuild_rejects_incomplete_feeds_and_reuses_cached_logos(spark, tmp_path):
    def faulty_transport(url: str, timeout: float):
        if url.endswith("2/dark/ants_d.svg"):
            raise TimeoutError(timeout)
        return 200, "x" * (32743 if url.endswith("3/light/bees_l.svg") else 32742)

    dimension_path = f"{tmp_path}/team_dimension.parquet"
    spark.range(1).write.parquet(dimension_path)
    result = run_dimension_rebuild(spark, tmp_path, faulty_transport)
    assert collect_sorted_rows(result.teams, "feed_id", "team_code") == [
        (1, "ANTS"),
        (1, "BEES"),
    ]
    assert (
        "id"
        not in spark.read.option("mergeSchema", True).parquet(dimension_path).columns
    )
    assert collect_sorted_rows(result.violations) == [
        (2, "unavailable", "https://logos.test/2/dark/ants_d.svg", None),
        (3, "too_long", "https://logos.test/3/light/bees_l.svg", 32767),
    ]

    teams_df = run_dimension_rebuild(
        spark, tmp_path, lambda url, timeout: (200, "<g/>")
    ).teams
    assert teams_df.count() == 6
    assert collect_sorted_rows(
        teams_df.filter("length(logo_url_dark) < 32766"),
        "feed_id",
        "team",
        "logo_url_dark",
    ) == [(2, "Ants", "data:image/svg+xml;utf8,%3Cg/%3E")]
    assert collect_sorted_rows(
        teams_df.filter("length(logo_url) < 32766"), "feed_id", "team"
    ) == [(3, "Bees")]


def test_cached_logo_is_refetched_after_ttl_expires(spark, tmp_path):
    def fetch_bodies(body: str, ttl: timedelta) -> list[tuple]:
        source = HttpSource(lambda url, timeout: (200, body))
        return collect_sorted_rows(
            fetch_responses(
                spark.sql("SELECT 'u' AS url"), source, f"{tmp_path}/cache", ttl
            ),
            "body",
        )

    one_day = timedelta(days=1)
    bodies = [
        fetch_bodies("a", one_day),
        fetch_bodies("b", one_day),
        fetch_bodies("c", timedelta(0)),
        fetch_bodies("d", one_day),
    ]
    assert bodies == [[("a",)], [("a",)], [("c",)], [("c",)]]


@pytest.fixture
def large_mapping(tmp_path) -> str:
    """Write a dataset with one small feed and one feed whose mapped names far exceed the block size."""
    rng = random.Random(6)

    def generate_names(count: int) -> list[str]:
        return sorted(
            {"".join(rng.choices("aAbé～🔥", k=rng.randrange(9))) for _ in range(count)}
        )

    codes = [
        {"feed_id": 1 + (n < 5), "team": name, "code": str(n)}
        for n, name in enumerate(generate_names(900))
    ]
    history = [
        make_history_row(name, 1, 1, feed_id=feed_id)
        for name in generate_names(150)
        for feed_id in (1, 2)
    ]
    return write_dataset(tmp_path, team_codes=codes, standings_history=history)


@pytest.mark.parametrize("dataset", ["medium_data", "awkward_data", "large_mapping"])
def test_suggestions_match_brute_force(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    codes = read_table_rows(data_dir, "team_codes")
    team_counts = Counter(
        (row["feed_id"], row["team"])
        for row in read_table_rows(data_dir, "standings_history")
    )
    expected = []
    for (feed_id, team), count in team_counts.items():
        mapping = {
            row["team"]: row["code"] for row in codes if row["feed_id"] == feed_id
        }
        if team not in mapping:
            candidates = [
                (edit_distance(team.lower(), name.lower()), name) for name in mapping
            ]
            distance, name = min(candidates, default=(None, None))
            expected.append((feed_id, team, count, name, mapping.get(name), distance))
    assert expected
    assert_same_rows(
        collect_sorted_rows(unmapped_team_suggestions(spark, data_dir)), expected
    )
