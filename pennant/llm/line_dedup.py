"""Deduplicate runs of lines across a corpus using winnowing. No Python code runs on the executors.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the line with the minimum hash in every window of
lines. The selection depends only on the window, so two copies of a run that fills a window share a fingerprint.
Only fingerprints are joined across the corpus, and only repeated ones are extended to neighbouring lines.
A single short line does not fill a window, so frequent lines are found by counting their hashes instead.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pennant.llm.groups import aggregate_by_key
from pennant.llm.workspace import Workspace


@dataclass(frozen=True)
class RunRule:
    """Thresholds for removing duplicate lines.

    A run is eligible for removal if it has at least `min_lines` lines or `min_chars` characters. A single line
    of any length is also eligible if it occurs at least `min_copies` times in the corpus; None disables this.

    Leading and trailing spaces, tabs and carriage returns are ignored when comparing lines. Blank lines neither
    count towards a run nor interrupt it; they are removed if the next non-blank line is removed.
    """

    min_lines: int = 3
    min_chars: int = 200
    min_copies: int | None = 7

    def __post_init__(self) -> None:
        if self.min_lines < 1:
            raise ValueError("A run has at least one line.")

    def admits(self, run: Column) -> Column:
        """Return whether an array of lines meets the `min_lines` or `min_chars` threshold."""
        total_chars = aggregate(run, lit(0), lambda acc, line: acc + line.chars)
        return (F.size(run) >= self.min_lines) | (total_chars >= self.min_chars)


def remove_repeated_runs(
    docs: DataFrame,
    rule: RunRule = RunRule(),
    removed_column: str | None = "removed_lines",
) -> DataFrame:
    """Remove eligible runs and frequent lines that duplicate an occurrence starting earlier in the corpus.

    The corpus is ordered by `doc_id`, and duplicates within a document count too. All rows and columns are kept,
    as is the first occurrence of every line. `removed_column` lists the zero-based numbers of the removed lines
    and replaces any existing column of that name. Null text stays null; text with all lines removed becomes empty.

    Rows with the same id and text are treated as one document and get the same result. Null ids sort first, and
    different texts with the same id are ordered by text hash.
    """
    workspace = Workspace(docs.sparkSession, "lines")
    doc_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc")
    hashed_docs = workspace.keep(
        "lines", docs.select(doc_key, _hash_lines(col("text")).alias("lines"))
    )
    runs = workspace.keep(
        "runs",
        _extend_matches(
            hashed_docs, _find_repeated_fingerprints(hashed_docs, rule), rule
        ),
    )
    if rule.min_copies is not None:
        frequent_hashes = workspace.keep(
            "frequent", _find_frequent_hashes(hashed_docs, rule.min_copies)
        )
        runs = runs.unionByName(
            _single_line_runs(hashed_docs).join(frequent_hashes, "hash", "left_semi")
        )

    joined = docs.select(doc_key, struct("*").alias("row")).join(
        _find_lines_to_remove(runs), "doc", "left"
    )
    has_removals = col("removed").isNotNull()
    joined = joined.withColumn("lines", when(has_removals, split("row.text", "\n")))
    retained_line_numbers = array_except(
        sequence(lit(0), F.size("lines") - 1), "removed"
    )
    deduped_text = array_join(
        transform(retained_line_numbers, lambda line_number: get("lines", line_number)),
        "\n",
    )
    row = col("row").withField(
        "text", when(has_removals, deduped_text).otherwise(col("row.text"))
    )
    if removed_column:
        row = row.withField(removed_column, coalesce("removed", array()))
    return joined.select(row.alias("row")).select("row.*")


def _hash_lines(text: Column) -> Column:
    """Return the hash, length and line number of each non-blank line."""
    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\r")))
    line_structs = transform(
        trimmed,
        lambda line, line_number: struct(
            xxhash64(line).alias("hash"),
            length(line).alias("chars"),
            line_number.alias("number"),
        ),
    )
    return F.filter(line_structs, lambda line: line.chars > 0)


def _winnow(lines: Column, rule: RunRule) -> Column:
    """Return the positions of a document's fingerprints: the line with the minimum hash in each window.

    A window is the shortest eligible run starting at a given line, so every eligible run contains a full window.
    """

    def find_min_hash_position(_: Column, start: Column) -> Column:
        runs = (
            F.slice(lines, start + 1, size) for size in range(1, rule.min_lines + 1)
        )
        window = coalesce(*(when(rule.admits(run), run) for run in runs))
        return start + array_position(window, array_min(window)).cast("int") - 1

    return array_distinct(array_compact(transform(lines, find_min_hash_position)))


def _find_repeated_fingerprints(hashed_docs: DataFrame, rule: RunRule) -> DataFrame:
    """Return, per document, the `positions` of fingerprints that occur more than once in the corpus."""
    lines = col("lines")
    fingerprint_structs = transform(
        _winnow(lines, rule),
        lambda position: struct(
            position.alias("position"), lines[position].hash.alias("hash")
        ),
    )
    fingerprints = hashed_docs.select("doc", inline(fingerprint_structs))
    repeated_hashes = aggregate_by_key(
        fingerprints, "hash", count("*").alias("count")
    ).filter(col("count") > 1)
    # A hot fingerprint joins to one aggregated row, not every other occurrence, and Spark splits its skewed partition.
    matches = fingerprints.join(repeated_hashes, "hash", "left_semi")
    return matches.groupBy("doc").agg(collect_set("position").alias("positions"))


def _extend_matches(
    hashed_docs: DataFrame, matches: DataFrame, rule: RunRule
) -> DataFrame:
    """Extend each matched fingerprint backwards and forwards and return the eligible runs.

    Every occurrence is extended the same way and compared by the hash of the resulting run, which avoids
    pairwise comparisons. Extension stops at `min_lines` lines: a longer match is a chain of such runs, each
    with its own fingerprint.
    """

    def build_covering_runs(size: int) -> Column:
        starts = transform(
            "positions", lambda position: sequence(position - size + 1, position)
        )
        starts = array_distinct(flatten(starts))
        starts = F.filter(
            starts, lambda start: (start >= 0) & (start + size <= F.size("lines"))
        )
        return transform(starts, lambda start: build_run(start, size))

    def build_run(start: Column, size: int) -> Column:
        first_line = coalesce(get("lines", start - 1).number + 1, lit(0))
        return struct(
            F.slice("lines", start + 1, size).alias("run"), first_line.alias("first")
        )

    candidates = concat(*map(build_covering_runs, range(1, rule.min_lines + 1)))
    eligible_runs = F.filter(candidates, lambda candidate: rule.admits(candidate.run))
    runs = hashed_docs.join(matches, "doc").select("doc", inline(eligible_runs))
    location = struct("doc", "first", array_max("run.number").alias("last"))
    return runs.select(xxhash64("run.hash").alias("hash"), location.alias("place"))


def _find_frequent_hashes(hashed_docs: DataFrame, min_copies: int) -> DataFrame:
    """Return the line hashes that occur at least `min_copies` times. Duplicate rows of a document count once."""
    hashes = (
        hashed_docs.select("doc", "lines.hash")
        .distinct()
        .select(explode("hash").alias("hash"))
    )
    return (
        hashes.groupBy("hash").count().filter(col("count") >= min_copies).select("hash")
    )


def _single_line_runs(hashed_docs: DataFrame) -> DataFrame:
    """Return one run per non-blank line, including any blank lines directly before it."""

    def build_run(line: Column, position: Column) -> Column:
        first_line = coalesce(get("lines", position - 1).number + 1, lit(0))
        return struct(
            line.hash.alias("hash"),
            first_line.alias("first"),
            line.number.alias("last"),
        )

    lines = hashed_docs.select("doc", inline(transform("lines", build_run)))
    return lines.select("hash", struct("doc", "first", "last").alias("place"))


def _find_lines_to_remove(runs: DataFrame) -> DataFrame:
    """Return, per document, a `removed` array with the line numbers of its duplicate runs."""
    first_occurrences = aggregate_by_key(runs, "hash", F.min("place").alias("original"))
    duplicates = runs.join(first_occurrences, "hash").filter(
        col("place") != col("original")
    )
    line_numbers = duplicates.select(
        "place.doc", explode(sequence("place.first", "place.last")).alias("number")
    )
    return line_numbers.groupBy("doc").agg(
        sort_array(collect_set("number")).alias("removed")
    )
