"""Synthetic documents and a reference edit distance implementation for the corpus tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

# Names that the operators use for their intermediate columns.
CLASHING_COLUMNS = [
    "row",
    "doc",
    "lines",
    "hash",
    "removed",
    "label",
    "features",
    "id",
    "digest",
    "a.b",
]


def generate_words(seed: object, num_words: int) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int) -> str:
    """Generate a single line of random words."""
    return " ".join(generate_words(seed, num_words))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CLASHING_COLUMNS`, using its name as its value."""
    return df.selectExpr("*", *(f"'{name}' as `{name}`" for name in CLASHING_COLUMNS))


def preserves_clashing_columns(rows: Iterable) -> bool:
    """Return whether the columns added by `with_clashing_columns` are unchanged in every row."""
    return all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def edit_distance(pattern: Sequence, text: Sequence, anywhere: bool = False) -> int:
    """Compute Levenshtein distance over the full DP table; with `anywhere`, to the closest substring of `text`."""
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def edited(
    rng: random.Random, symbols: Sequence, num_edits: int, alphabet: Sequence
) -> list:
    """Return a copy of `symbols` with `num_edits` random insertions, deletions or substitutions."""
    symbols = list(symbols)
    for _ in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(symbols)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        symbols[position : position + num_removed] = rng.choices(alphabet, k=num_added)
    return symbols
