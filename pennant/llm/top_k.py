"""Exact top-k search by inner product, with Fagin's threshold algorithm (Fagin, Lotem and Naor, 2003).

A block of candidates is sorted once per dimension. The lists are scanned from both ends, as query weights may be
positive or negative, and every candidate seen is scored in full. The values at the current scan depth bound
the score of all unseen candidates, and a query stops once that upper bound falls below its kth best score.

Early termination is common if a few dimensions dominate the score. With many dimensions of equal weight the
bound decreases slowly, and most candidates are scored.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from pennant.llm import arrays

_CANDIDATES_PER_ROUND = 256


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all its components are non-null and finite."""

    def is_finite(component: Column) -> Column:
        return coalesce(F.abs(component.cast("double")) < float("inf"), lit(False))

    return coalesce(forall(vector, is_finite), lit(False))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_rows: int = 4096,
    candidate_rows: int = 16_384,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as query_id, rank (1-based), vec_id and score.

    Both inputs have the columns `vec_id` and `embedding`. Ties go to the smaller id, and a query never matches
    its own id. Rows with a null id or an invalid vector (see `is_valid_vector`) are dropped, and shorter vectors
    are zero-padded. Duplicate candidates are kept; queries are deduplicated by id, keeping the smallest vector.
    Integer vectors get exact integer scores, clamped to the range of a long.

    Every block of about `query_rows` queries is cogrouped with every block of about `candidate_rows` candidates.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, candidates = (
        df.select(col("vec_id").cast("long"), "embedding").filter(
            isnotnull("vec_id") & is_valid_vector("embedding")
        )
        for df in (queries, candidates)
    )
    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    block_counts = {
        "query_block": max(1, ceil(queries.count() / query_rows)),
        "candidate_block": max(1, ceil(candidates.count() / candidate_rows)),
    }

    def group_by_tile(df: DataFrame, hash_col: str, explode_col: str):
        df = df.withColumn(
            hash_col,
            pmod(xxhash64("vec_id", "embedding"), block_counts[hash_col]).cast("int"),
        )
        return df.withColumn(
            explode_col, explode(sequence(lit(0), lit(block_counts[explode_col] - 1)))
        ).groupBy(*block_counts)

    tiles = group_by_tile(queries, *block_counts).cogroup(
        group_by_tile(candidates, *reversed(block_counts))
    )
    schema = f"query_id long, vec_id long, score {'long' if is_integral else 'double'}"
    matches = tiles.applyInArrow(
        lambda query_block, candidate_block: _search_tile(
            query_block, candidate_block, k, is_integral
        ),
        schema,
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def threshold_search(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each query's top k scores (padded with -inf), their candidate ids, and the number of pairs scored."""
    num_candidates = len(candidates)
    sorted_indices = np.argsort(candidates, axis=0)
    sorted_values = np.take_along_axis(candidates, sorted_indices, axis=0)
    min_depths = np.full(num_candidates, num_candidates)
    position_depths = np.minimum(
        np.arange(num_candidates), np.arange(num_candidates)[::-1]
    )
    for dim_order in sorted_indices.T:
        min_depths[dim_order] = np.minimum(min_depths[dim_order], position_depths)
    scan_order = np.argsort(min_depths)

    best_scores = np.full((len(queries), k), -np.inf, candidates.dtype)
    best_ids = np.zeros((len(queries), k), np.int64)
    active_queries = np.arange(len(queries))
    num_scored = 0
    for start in range(0, num_candidates, _CANDIDATES_PER_ROUND):
        batch = scan_order[start : start + _CANDIDATES_PER_ROUND]
        depth = min_depths[batch[0]]
        weights = queries[active_queries]
        upper_bounds = np.maximum(
            weights * sorted_values[depth], weights * sorted_values[-1 - depth]
        ).sum(axis=1)
        # A tied candidate may still win the tie-break on id, so an equal bound doesn't stop a query.
        active_queries = active_queries[upper_bounds >= best_scores[active_queries, -1]]
        if not len(active_queries):
            break
        scores = queries[active_queries] @ candidates[batch].T
        scores[query_ids[active_queries, None] == candidate_ids[batch]] = -np.inf
        _update_top_k(
            best_scores, best_ids, active_queries, scores, candidate_ids[batch]
        )
        num_scored += scores.size
    return best_scores, best_ids, num_scored


def _update_top_k(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    query_indices: np.ndarray,
    scores: np.ndarray,
    candidate_ids: np.ndarray,
) -> None:
    """Merge new scores into the top k results of the given queries, in place."""
    k = best_ids.shape[1]
    kth_score = best_scores[query_indices, -1:]
    kth_id = best_ids[query_indices, -1:]
    rows, columns = np.nonzero(
        (scores > kth_score) | ((scores == kth_score) & (candidate_ids < kth_id))
    )
    improved = query_indices[arrays.distinct(rows)]
    all_query_indices = np.concatenate([np.repeat(improved, k), query_indices[rows]])
    all_scores = np.concatenate([best_scores[improved].ravel(), scores[rows, columns]])
    all_ids = np.concatenate([best_ids[improved].ravel(), candidate_ids[columns]])
    order = np.lexsort((all_ids, -all_scores, all_query_indices))
    top_indices = order[
        np.searchsorted(all_query_indices[order], improved)[:, None] + np.arange(k)
    ]
    best_scores[improved], best_ids[improved] = (
        all_scores[top_indices],
        all_ids[top_indices],
    )


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, is_integral: bool
) -> pa.Table:
    embeddings = [table["embedding"] for table in (queries, candidates)]
    lengths = np.concatenate(
        [pc.list_value_length(column).to_numpy() for column in embeddings]
    )
    components = np.concatenate(
        [pc.list_flatten(column).to_numpy() for column in embeddings]
    )
    num_dims = lengths.max(initial=1)
    max_abs = np.abs(components.astype(np.float64)).max(initial=0)
    # Doubles multiply fastest, and are exact for integers below 2^53.
    dtype = (
        np.longdouble if is_integral and num_dims * max_abs**2 >= 2**53 else np.float64
    )
    vectors = np.zeros((len(lengths), num_dims), dtype)
    vectors[np.arange(num_dims) < lengths[:, None]] = components

    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    scores, best_ids, _ = threshold_search(
        query_ids, vectors[: len(queries)], candidate_ids, vectors[len(queries) :], k
    )
    rows, ranks = np.nonzero(scores > -np.inf)
    scores = scores[rows, ranks]
    if is_integral:
        scores = np.clip(scores, np.int64(-(2**63)), np.int64(2**63 - 1)).astype(
            np.int64
        )
    return pa.table(
        {"query_id": query_ids[rows], "vec_id": best_ids[rows, ranks], "score": scores}
    )
