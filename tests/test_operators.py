"""Test that the generic operators match reference results regardless of execution plan."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id

from pennant.operators.joins import Lookup, join_lookup
from pennant.operators.nearest import find_nearest_names
from pennant.operators.picks import top_row_per_key, max_rows_per_key
from pennant.operators.ranking import Ranking
from pennant.operators.simplify import simplify_lines
from pennant.operators.skew import adaptive_count_distinct, find_hot_keys
from pennant.session import GROUP_ROWS, session_settings
from tests.brute_force import edit_distance, simplify_line
from tests.builders import july
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, at_any_scale, how):
    keys = [1] * 60 + [2] * 20 + [3, 4, None, None]
    df = spark.createDataFrame(
        [(key, n % 7) for n, key in enumerate(keys)], "key int, value int"
    )
    tags = [(1, "a"), (1, "b"), (3, "c"), (5, "d"), (None, "e")]
    lookup_df = spark.createDataFrame(tags, "key int, tag string")
    assert collect_sorted_rows(
        join_lookup(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        join_lookup(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["different rows", "exact copies"]
)
def test_salting_distributes_hot_key_across_tasks(spark, as_on_a_cluster, columns):
    df = (
        spark.range(4000, numPartitions=100)
        .withColumn("key", lit(0) * col("id"))
        .select(columns)
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(df, spark.range(3).toDF("key"), ["key"])
        rows_per_partition = Counter(
            partition_id
            for (partition_id,) in collect_sorted_rows(
                joined_df.select(spark_partition_id())
            )
        )
    assert rows_per_partition.total() == 4000
    assert max(rows_per_partition.values()) < 1500


def test_lookup_size_depends_on_bytes_not_row_count(spark):
    assert Lookup.of(spark.range(0)).size == 0
    assert Lookup.of(spark.range(10_000)).is_small
    assert not Lookup.of(
        spark.range(40).select(repeat(lit("x"), 1 << 20).alias("text"))
    ).is_small


def test_sampling_detects_hot_key_with_one_third_of_rows(spark):
    df = spark.range(900_000).selectExpr("if(id % 3 = 0, -1, id % 999) AS k")
    assert collect_sorted_rows(find_hot_keys(df, ["k"]), "k") == [(-1,)]


def test_distinct_counts_are_exact(spark, at_any_scale):
    df = spark.createDataFrame(
        [(1, str(n % 25)) for n in range(60)] + [(2, None)], "key int, name string"
    )
    counts_df = df.groupBy("key").agg(adaptive_count_distinct(df, ["key"], "name"))
    assert collect_sorted_rows(counts_df) == [(1, 25), (2, 0)]


@pytest.mark.parametrize("limit", ["3", "100", "50000"])
@pytest.mark.parametrize("descending", [False, True])
def test_ranks_are_exact_regardless_of_group_partitioning(spark, limit, descending):
    rng = random.Random(1)
    rows = [
        (0, n, rng.choice([0.5, 0.5, rng.randrange(-50, 50) / 4])) for n in range(900)
    ]
    rows += [(1, 0, 1.0), (2, 0, 0.0), (2, 1, -0.0)]
    ranking = Ranking(["g"], "value", ["g", "n"], descending, maxima={"last": col("n")})
    with session_settings(spark, {GROUP_ROWS: limit}):
        ranked_rows = collect_sorted_rows(
            ranking.apply(spark.createDataFrame(rows, "g int, n int, value double"))
        )

    def build_expected_row(group: int, row_id: int, value: float) -> tuple:
        values = [other for g, _, other in rows if g == group]
        preceding_count = sum(
            other > value if descending else other < value for other in values
        )
        return group, row_id, value, preceding_count + 1, len(values), len(values) - 1

    assert ranked_rows == [build_expected_row(*row) for row in rows]


def test_per_key_selection_treats_null_as_smallest_and_max_rows_keeps_ties(spark):
    rows = [(1, None, "a"), (1, 5, "b"), (1, 5, "c"), (2, None, "d")]
    df = spark.createDataFrame(rows, "key int, score int, tag string")
    assert collect_sorted_rows(top_row_per_key(df, ["key"], ["score"])) == [
        (1, 5, "c"),
        (2, None, "d"),
    ]
    assert collect_sorted_rows(top_row_per_key(df, ["key"], ["score"], least=True)) == [
        (1, None, "a"),
        (2, None, "d"),
    ]
    assert collect_sorted_rows(max_rows_per_key(df, ["key"], "score")) == [
        (1, 5, "b"),
        (1, 5, "c"),
    ]


@pytest.mark.parametrize("block_size", [1, 4, 1000])
def test_nearest_names_match_brute_force_search(spark, block_size):
    rng = random.Random(2)

    def make_random_name() -> str:
        return "".join(rng.choices("ab é🔥", k=rng.randrange(7)))

    names = {(rng.randrange(3), make_random_name()) for _ in range(300)}
    candidates = [(0, make_random_name(), rng.randrange(1000)) for _ in range(120)] + [
        (1, "ab", 1),
        (1, "", 2),
    ]
    matches_df = find_nearest_names(
        spark.createDataFrame(sorted(names), "g int, text string"),
        spark.createDataFrame(candidates, "g int, text string, choice int"),
        "g",
        block_size,
    )

    def brute_force_nearest(group: int, text: str) -> tuple:
        return min(
            (edit_distance(text, candidate), choice)
            for g, candidate, choice in candidates
            if g == group
        )

    assert collect_sorted_rows(matches_df) == [
        (*name, *brute_force_nearest(*name)) for name in sorted(names) if name[0] != 2
    ]


def test_segment_matching_finds_long_names_with_many_edits(spark):
    rng = random.Random(7)
    candidates = [
        "".join(rng.choices("abcdé🔥", k=rng.randrange(5, 60))) for _ in range(30)
    ]

    def apply_random_edits(name: str) -> str:
        for _ in range(rng.randrange(10)):
            position = rng.randrange(len(name) + 1)
            name = (
                name[:position]
                + rng.choice(["", "a", "🔥"])
                + name[position + rng.randrange(2) :]
            )
        return name

    names = sorted({apply_random_edits(candidate) for candidate in candidates * 6})
    candidates += [apply_random_edits(candidate) for candidate in candidates]
    matches_df = find_nearest_names(
        spark.createDataFrame([(0, name) for name in names], "g int, text string"),
        spark.createDataFrame(
            [(0, candidate, n) for n, candidate in enumerate(candidates)],
            "g int, text string, choice int",
        ),
        "g",
        block_size=1,
    )
    expected_matches = [
        min(
            (edit_distance(name, candidate), n)
            for n, candidate in enumerate(candidates)
        )
        for name in names
    ]
    assert collect_sorted_rows(matches_df) == [
        (0, name, *best_match) for name, best_match in zip(names, expected_matches)
    ]


@pytest.mark.parametrize("unit", [1.0, 0.1, 2.0**60])
def test_simplify_lines_matches_recursive_reference(spark, unit):
    rng = random.Random(3)
    lines = {
        line: [
            (july(1) + timedelta(days=offset), rng.randrange(-40, 40, 10) * unit)
            for offset in sorted(rng.sample(range(60), line % 25 + 1))
        ]
        for line in range(100)
    }
    rows = [(line, *point) for line, points in lines.items() for point in points]
    points_df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "line int, day date, height double"
    )
    expected = [
        (line, *point)
        for line, points in lines.items()
        for point in simplify_line(points, 3)
    ]
    assert (
        collect_sorted_rows(simplify_lines(points_df, ["line"], "day", "height", 3))
        == expected
    )
