"""Near-duplicate clustering: Order MinHash generates candidate pairs, and banded alignment verifies them.

A bucket of texts with the same signature may be huge, so it is never expanded into all of its pairs:

1. Exact duplicates are reduced to one representative.
2. Each bucket member is compared with the bucket's pivot (its smallest id), which resolves most buckets.
3. A bucket that still contains several clusters is split into tiles of bounded size, which compare members of
   different clusters. Its largest cluster is not compared with itself.

The resulting clusters are the same as if every pair in every bucket had been verified.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    md5,
    pmod,
    row_number,
    struct,
    unhex,
    when,
    xxhash64,
)

from pennant.llm import arrays
from pennant.llm.alignment import within_edit_distance
from pennant.llm.components import find_component_roots
from pennant.llm.groups import map_groups, aggregate_by_key
from pennant.llm.order_minhash import NearDuplicateRule
from pennant.llm.workspace import Workspace

_TILE_SCHEMA = "struct<key: long, left: long, right: long>"

# Every text, even an empty one, counts as at least this many shingles, which bounds the rows per tile.
_MIN_WEIGHT = 512


def cluster_near_duplicates(
    docs: DataFrame,
    rule: NearDuplicateRule = NearDuplicateRule(),
    tile_shingles: int = 1 << 19,
) -> DataFrame:
    """Return one row per `doc_id` with its `class_id`, the smallest id in its near-duplicate cluster.

    Clusters are connected components. Null, empty and blank texts form one cluster. Rows with a null id are
    ignored. Rows that share an id count as one document, represented by the text with the smallest digest.
    A task holds about twice `tile_shingles` shingles at a time; this setting never affects the result.
    """
    workspace = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.filter(col("doc_id").isNotNull()).select("doc_id", "text")
    sketches = workspace.keep("sketches", _compute_sketches(texts, rule))
    canonical_ids = aggregate_by_key(
        sketches, "digest", F.min("doc_id").alias("class_id")
    )
    exact_clusters = workspace.keep(
        "copies", sketches.join(canonical_ids, "digest").select("doc_id", "class_id")
    )
    representatives = sketches.join(
        exact_clusters.filter("doc_id = class_id"), "doc_id", "left_semi"
    )

    members = workspace.keep("members", _find_shared_buckets(representatives))
    candidate_sketches = sketches.join(members.select("doc_id").distinct(), "doc_id")
    candidates = workspace.keep(
        "candidates",
        _deduplicate_by_id(texts, _digest()).join(candidate_sketches, "doc_id"),
    )

    pivot_roots = find_component_roots(
        _find_verified_links(
            _build_pivot_tiles(members, tile_shingles), candidates, rule
        )
    )
    members = workspace.keep(
        "classed",
        _merge_classes(members.withColumn("class_id", col("doc_id")), pivot_roots),
    )
    final_roots = find_component_roots(
        _find_verified_links(
            _build_class_tiles(members, tile_shingles), candidates, rule
        )
    )
    workspace.release("sketches", "members", "candidates", "classed")
    return _merge_classes(
        _merge_classes(exact_clusters, pivot_roots), final_roots
    ).select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Keep one unchanged row for the smallest `doc_id` in each cluster, plus all rows with a null id."""
    duplicates = cluster_near_duplicates(docs, rule).filter("doc_id != class_id")
    rows = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    deduplicated = _deduplicate_by_id(rows, _digest("row.text")).join(
        duplicates, "doc_id", "left_anti"
    )
    return deduplicated.select("row.*").union(docs.filter(col("doc_id").isNull()))


def _digest(text_col: str = "text") -> Column:
    return unhex(md5(arrays.text_or_empty(text_col)))


def _deduplicate_by_id(df: DataFrame, digest: Column) -> DataFrame:
    """Keep the row with the smallest digest for each `doc_id`.

    Spark also applies the rank limit before the shuffle, so each task shuffles only one row per id.
    """
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy("doc_id").orderBy(digest))
    )
    return ranked.filter("rank = 1").drop("rank")


def _compute_sketches(texts: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    sketches = texts.select(
        "doc_id", _digest().alias("digest"), rule.sketch("text").alias("sketch")
    )
    return _deduplicate_by_id(sketches, col("digest")).select(
        "doc_id", "digest", "sketch.*"
    )


def _merge_classes(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each `class_id` with its connected component's root, if it has one."""
    joined = df.join(roots.withColumnRenamed("node", "class_id"), "class_id", "left")
    return joined.withColumn("class_id", coalesce("root", "class_id")).drop("root")


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return members of multi-document buckets with their weight and the bucket's total weight and pivot."""
    weight = greatest("shingles", lit(_MIN_WEIGHT)).alias("weight")
    members = sketches.select(explode("signatures").alias("bucket"), "doc_id", weight)
    aggregates = (
        F.min("doc_id").alias("pivot"),
        F.sum("weight").alias("total"),
        count("*").alias("members"),
    )
    return members.join(
        aggregate_by_key(members, "bucket", *aggregates)
        .filter("members > 1")
        .drop("members"),
        "bucket",
    )


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks)


def _tile_struct(key_col: str, left: Column, right: Column) -> Column:
    return struct(key_col, left, right).cast(_TILE_SCHEMA).alias("tile")


def _build_pivot_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Build tiles that pair one pivot (left) with a block of the other members of its buckets (right)."""
    non_pivots = (
        members.filter("doc_id != pivot")
        .groupBy("pivot", "doc_id")
        .agg(F.max("total").alias("total"))
    )
    tile = _tile_struct("pivot", lit(-1), _block_id(ceil(col("total") / tile_shingles)))
    assignments = non_pivots.select(
        tile, explode(array("pivot", "doc_id")).alias("doc_id")
    ).distinct()
    is_pivot = col("doc_id") == col("tile.key")
    side_flags = {"on_left": is_pivot, "on_right": ~is_pivot}
    return assignments.withColumns(
        {"class_id": col("doc_id"), "bucket": lit(None).cast("long"), **side_flags}
    )


def _build_class_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Build a tile for each pair of blocks in a bucket, skipping pairs within its largest cluster."""
    cluster_weights = members.groupBy("bucket", "class_id").agg(
        F.sum("weight").alias("weight")
    )
    bucket_stats = aggregate_by_key(
        cluster_weights,
        "bucket",
        F.max(struct("weight", "class_id")).class_id.alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("minor_blocks"),
        ceil(F.max("weight") / tile_shingles).alias("major_blocks"),
    )
    num_minor = col("minor_blocks")
    num_major = col("major_blocks")
    in_largest = expr("class_id = largest")
    assignments = members.join(bucket_stats.filter(num_minor > 0), "bucket").select(
        "bucket",
        "doc_id",
        "class_id",
        when(in_largest, num_minor + _block_id(num_major))
        .otherwise(_block_id(num_minor))
        .alias("own"),
        explode(
            F.sequence(lit(0), num_minor + when(in_largest, 0).otherwise(num_major) - 1)
        ).alias("other"),
    )
    tile = _tile_struct("bucket", least("own", "other"), greatest("own", "other"))
    side_flags = expr("own <= other").alias("on_left"), expr("own >= other").alias(
        "on_right"
    )
    return assignments.select(tile, "bucket", "doc_id", "class_id", *side_flags)


def _find_verified_links(
    tiles: DataFrame, candidates: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Return verified edges between clusters. A text is shuffled only to tiles where its sketch has a match."""
    with_sketches = tiles.join(
        candidates.select("doc_id", "signatures", "minima"), "doc_id"
    )
    schema = f"tile {_TILE_SCHEMA}, doc_id long, class_id long, partners array<long>"
    screened = map_groups(
        with_sketches,
        ["tile"],
        ["on_right", "doc_id"],
        partial(_screen_candidates, rule),
        schema,
    )
    with_texts = screened.join(
        candidates.select("doc_id", arrays.text_or_empty("text").alias("text")),
        "doc_id",
    )
    return map_groups(
        with_texts,
        ["tile"],
        ["doc_id"],
        partial(_align, rule),
        "first long, second long",
    )


def _screen_candidates(rule: NearDuplicateRule, tile: Iterator[dict]) -> Iterator[dict]:
    """Return the tile's rows that need alignment, each listing its earlier candidate matches in `partners`."""
    rows = list(tile)
    doc_ids, class_ids, on_left, signatures = (
        np.array([row[name] for row in rows])
        for name in ("doc_id", "class_id", "on_left", "signatures")
    )
    minhashes = np.array([np.frombuffer(row["minima"], np.uint8) for row in rows])
    needs_alignment = np.zeros(len(rows), bool)
    for i, row in enumerate(rows):
        candidates = np.flatnonzero(
            row["on_right"] & on_left[:i] & (class_ids[:i] != class_ids[i])
        )
        candidates = candidates[rule.may_match(minhashes[i], minhashes[candidates])]
        if row["bucket"] is not None:
            # Two texts may share many buckets, so align them only in the first one.
            first_shared = (signatures[candidates] == signatures[i]).argmax(axis=1)
            candidates = candidates[signatures[i, first_shared] == row["bucket"]]
        row["partners"] = doc_ids[candidates].tolist()
        needs_alignment[candidates] = needs_alignment[i] = len(candidates) > 0
    return (rows[i] for i in np.flatnonzero(needs_alignment))


def _align(rule: NearDuplicateRule, tile: Iterator[dict]) -> Iterator[dict]:
    """Yield the edges of a spanning forest over a tile's near-duplicates.

    Alignment is skipped for pairs that are already connected. It is also skipped for pairs that share too few
    shingles, since each shingle of the longer text that is missing from the other costs an edit.
    """
    rows = list(tile)
    doc_ids, class_ids = (
        np.array([row[name] for row in rows]) for name in ("doc_id", "class_id")
    )
    shingles = list(rule.shingles(pa.array([row["text"] for row in rows])))
    sizes = np.array([len(sequence) for sequence in shingles])
    offsets = arrays.sizes_to_offsets(sizes)
    codes = np.unique(np.concatenate(shingles), return_inverse=True)[1]
    last_seen_row = np.full(len(codes), -1)
    for i, row in enumerate(rows):
        candidates = np.searchsorted(doc_ids, np.array(row["partners"], np.int64))
        last_seen_row[codes[offsets[i] : offsets[i + 1]]] = i
        is_shared = (
            last_seen_row[
                codes[arrays.concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            == i
        )
        shared_counts = np.add.reduceat(
            is_shared, arrays.sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        max_lengths = np.maximum(sizes[candidates], sizes[i])
        edit_budgets = rule.budget(max_lengths)
        within_budget = max_lengths - shared_counts <= edit_budgets
        for candidate, max_edits in zip(
            candidates[within_budget], edit_budgets[within_budget].tolist()
        ):
            first, second = class_ids[[i, candidate]].tolist()
            if first != second and within_edit_distance(
                shingles[i], shingles[candidate], max_edits
            ):
                class_ids[class_ids == first] = second
                yield {"first": first, "second": second}
