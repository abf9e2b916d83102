"""Tests that the threshold algorithm matches brute-force scoring and stops early when possible."""

import duckdb
import numpy as np
import pytest

from pennant.llm import queries
from pennant.llm.sql import NEAREST_EMBEDDINGS
from pennant.llm.top_k import threshold_search, top_k_inner_products
from tests.llm.texts import with_clashing_columns


def create_embeddings_df(spark, rows, element_type="long"):
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")


def brute_force_top_k(query_rows, candidate_rows, k):
    results = []
    for query_id, query in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(("spread", "blocks"), [(2, ()), (50, (7, 300)), (10**9, ())])
def test_matches_brute_force_with_ties_tiling_and_large_values(spark, spread, blocks):
    rows = list(
        enumerate(
            np.random.default_rng(0).integers(-spread, spread, (1500, 3)).tolist(), -10
        )
    )
    result_df = top_k_inner_products(
        create_embeddings_df(spark, rows[::50]),
        create_embeddings_df(spark, rows),
        5,
        *blocks,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(rows[::50], rows, 5)


def test_search_stops_early_on_low_dimensional_vectors():
    vectors = np.random.default_rng(1).normal(size=(20_000, 4))
    ids = np.arange(len(vectors))
    _, neighbor_ids, num_scored = threshold_search(
        -1 - ids[:30], vectors[:30], ids, vectors, 10
    )
    assert (neighbor_ids == np.argsort(-vectors[:30] @ vectors.T)[:, :10]).all()
    assert num_scored < 0.3 * 30 * len(vectors)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (2, [0.5]),
        (3, []),
        (4, [-1.0, 0.0, 9.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [float("nan")]),
        (8, [float("-inf")]),
        (None, [9.0, 9.0]),
    ]
    df = with_clashing_columns(
        create_embeddings_df(spark, valid_rows + invalid_rows, "double")
    ).selectExpr("*", "0 as rank")
    assert sorted(top_k_inner_products(df, df, 20).collect()) == brute_force_top_k(
        dict(valid_rows).items(), valid_rows, 20
    )


def test_handles_empty_input(spark):
    one_row_df = create_embeddings_df(spark, [(1, [1])])
    empty_df = create_embeddings_df(spark, [])
    for queries_df, candidates_df in [
        (one_row_df, empty_df),
        (empty_df, one_row_df),
        (empty_df, empty_df),
        (one_row_df, one_row_df),
    ]:
        assert top_k_inner_products(queries_df, candidates_df, 3).collect() == []


def test_query_matches_reference_sql(spark, medium_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_data}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(NEAREST_EMBEDDINGS).fetchall()
    result_df = queries.nearest_embeddings(spark, medium_data)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert expected and sorted(result_df.collect()) == sorted(expected)
