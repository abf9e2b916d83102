"""Exact nearest-neighbor search on names by edit distance, within groups of any size."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    collect_list,
    concat,
    explode,
    left,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    transform,
    when,
)

from pennant.operators.joins import Lookup, join_lookup
from pennant.sources.scratch import pin, checkpoint_with_count

BLOCK_SIZE = 256

# Shorter segments occur in nearly every name, and would only generate duplicate candidate pairs.
_MIN_SEGMENT_LENGTH = 2


def find_nearest_names(
    names: DataFrame,
    candidates: DataFrame,
    group_col: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """For each name, find the candidate in its group with the smallest Levenshtein distance.

    `names` has the columns `group_col` and `text`. `candidates` also has `choice`, which is returned and
    breaks ties, smallest first. The result has `group_col`, `text`, `distance` and `choice`, with one row
    per distinct name whose group has a candidate.

    A group of up to `block_size` candidates is collected into one array and searched exhaustively. In larger
    groups, an equi-join matches the names within one edit of a candidate, and further joins double the maximum
    distance each time for the names that are still unmatched.
    """
    names = names.select(group_col, "text").distinct()
    candidates = candidates.groupBy(group_col, col("text").alias("other")).agg(
        F.min("choice").alias("choice")
    )
    large_groups = Lookup.of(
        candidates.groupBy(group_col).count().filter(col("count") > block_size)
    )
    if not large_groups.size:
        return _search_packed(names, candidates, group_col)

    def split_by_group_size(df: DataFrame) -> list[DataFrame]:
        df = pin(df)
        return [
            join_lookup(df, large_groups, [group_col], how)
            for how in ("left_anti", "left_semi")
        ]

    (small_names, large_names), (small_candidates, large_candidates) = (
        split_by_group_size(names),
        split_by_group_size(candidates),
    )
    matches = [pin(_match_within_one_edit(large_names, large_candidates, group_col))]
    unmatched = large_names
    max_distance = 1
    while True:
        unmatched, unmatched_count = checkpoint_with_count(
            unmatched.join(matches[-1], [group_col, "text"], "left_anti")
        )
        if not unmatched_count:
            return reduce(
                DataFrame.unionByName,
                matches,
                _search_packed(small_names, small_candidates, group_col),
            )
        max_distance *= 2
        matches.append(
            pin(
                _match_within_distance(
                    unmatched, large_candidates, group_col, max_distance
                )
            )
        )


def _score_match(candidate_text: Column, choice: Column) -> Column:
    return struct(
        levenshtein("text", candidate_text).cast("long").alias("distance"),
        choice.alias("choice"),
    )


def _select_best_match(candidate_pairs: DataFrame, group_col: str) -> DataFrame:
    """Select the best match for each name from its few (`other`, `choice`) candidates."""
    best = F.min(_score_match(col("other"), col("choice")))
    return (
        candidate_pairs.groupBy(group_col, "text")
        .agg(best.alias("best"))
        .select(group_col, "text", "best.*")
    )


def _search_packed(
    names: DataFrame, candidates: DataFrame, group_col: str
) -> DataFrame:
    candidate_lists = candidates.groupBy(group_col).agg(
        collect_list(struct("other", "choice")).alias("members")
    )
    best = array_min(
        transform(
            "members", lambda member: _score_match(member["other"], member["choice"])
        )
    )
    return (
        join_lookup(names, candidate_lists, [group_col])
        .withColumn("best", best)
        .select(group_col, "text", "best.*")
    )


def _match_within_one_edit(
    names: DataFrame, candidates: DataFrame, group_col: str
) -> DataFrame:
    index = (
        candidates.withColumn("pattern", explode(_wildcard_patterns(col("other"))))
        .groupBy(group_col, "pattern")
        .agg(F.min(struct("choice", "other")).alias("first"))
    )
    probes = names.withColumn("pattern", explode(_wildcard_patterns(col("text"))))
    return _select_best_match(
        join_lookup(probes, index, [group_col, "pattern"]).select(
            group_col, "text", "first.*"
        ),
        group_col,
    )


def _wildcard_patterns(text: Column) -> Column:
    """Return the text itself and each (prefix, suffix) pair around a wildcard that inserts or replaces a character.

    Two texts share a pattern if and only if they are at most one edit apart.
    """

    def split_at_wildcard(width: int) -> Column:
        positions = sequence(lit(0), F.length(text))
        return transform(
            positions, lambda pos: array(left(text, pos), substr(text, pos + 1 + width))
        )

    return concat(array(array(text)), split_at_wildcard(0), split_at_wildcard(1))


def _match_within_distance(
    names: DataFrame, candidates: DataFrame, group_col: str, max_distance: int
) -> DataFrame:
    """Return the best match for each name with a candidate within `max_distance` edits (Li et al., 2011).

    Such a candidate differs in length by at most `max_distance`, and at least one of its `max_distance` + 1
    segments is unedited. That segment also occurs in the name, shifted relative to the start by at most the number
    of preceding segments, and relative to the end by at most the number of following segments.
    """
    length = col("length")
    segment_id = col("part")
    num_segments = max_distance + 1
    is_segmented = length >= _MIN_SEGMENT_LENGTH * num_segments
    start = (segment_id * length / num_segments).cast("int")
    segment_length = when(
        is_segmented, ((segment_id + 1) * length / num_segments).cast("int") - start
    ).otherwise(0)
    segment_ids = explode(
        sequence(lit(0), when(is_segmented, max_distance).otherwise(0))
    )
    index = candidates.withColumn("length", F.length("other")).withColumn(
        "part", segment_ids
    )
    index = index.withColumn("segment", substr("other", start + 1, segment_length))

    name_length = F.length("text")
    shifts = F.filter(
        sequence(-segment_id, segment_id),
        lambda shift: F.abs(name_length - length - shift) <= max_distance - segment_id,
    )
    segments = array_distinct(
        transform(
            shifts, lambda shift: substr("text", start + shift + 1, segment_length)
        )
    )
    # Names are small but expensive to process, so repartition explicitly to stop Spark running them in one task.
    probes = (
        names.repartition(
            4 * names.sparkSession.sparkContext.defaultParallelism, group_col, "text"
        )
        .withColumn(
            "length",
            explode(sequence(name_length - max_distance, name_length + max_distance)),
        )
        .withColumn("part", segment_ids)
        .withColumn("segment", explode(segments))
    )
    candidate_pairs = join_lookup(
        probes, index, [group_col, "length", "part", "segment"]
    )
    return _select_best_match(
        candidate_pairs.filter(levenshtein("text", "other", max_distance) >= 0),
        group_col,
    )
