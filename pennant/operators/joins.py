"""Joins to a coarser-grained lookup table, such as teams to their league."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    coalesce,
    col,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from pennant.operators.skew import (
    repartition_by_row_count,
    find_hot_keys,
    estimate_row_bytes,
    estimate_count_and_skew,
)
from pennant.session import get_broadcast_bytes
from pennant.sources.scratch import pin, checkpoint_with_metrics

# A hot key's lookup rows are replicated once per salt, and no stage benefits from more partitions than this.
_MAX_SALTS = 65536

# When sizing tasks, this many bytes of lookup data count as one extra row.
_LOOKUP_BYTES_PER_ROW = 100

# The Bloom filter is a table with one 64-bit word per this many lookup bytes. Each key sets a few bits in one word.
_LOOKUP_BYTES_PER_WORD = 128
_WORD_ROW_BYTES = 48
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class Lookup:
    """A checkpointed table and its approximate in-memory size in bytes (0 if empty).

    The size is measured, because Spark's estimate is based on compressed file sizes and can be far too low.
    """

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Checkpoint `df` and measure its size in one pass."""
        checkpointed, size_bytes = checkpoint_with_metrics(
            df, F.sum(estimate_row_bytes(df.columns))
        )
        return cls(checkpointed, size_bytes or 0)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= get_broadcast_bytes(self.rows.sparkSession)

    def hinted(self) -> DataFrame:
        """Return the table with a broadcast join hint if it is small, or a sort-merge join hint otherwise."""
        return self.rows.hint("broadcast" if self.is_small else "merge")


def join_lookup(
    df: DataFrame, lookup: DataFrame | Lookup, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a `lookup` table of any size, handling skewed join keys in `df`.

    A small lookup is broadcast, so `df` isn't shuffled. Otherwise both sides are repartitioned according to
    their size, and hot keys are salted. If the join drops unmatched rows, a Bloom filter removes most of them
    before the shuffle. `how` is inner, left, left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join.")
    if not isinstance(lookup, Lookup):
        lookup = Lookup.of(lookup)
    if lookup.is_small:
        return df.join(lookup.hinted(), list(on), how)
    if how in ("inner", "left_semi"):
        df = _apply_bloom_filter(df, lookup, on)
    row_count, has_hot_keys = estimate_count_and_skew(df, on)
    row_count += lookup.size // _LOOKUP_BYTES_PER_ROW
    if has_hot_keys:
        hot_keys = Lookup.of(find_hot_keys(df, on).withColumnRenamed("tasks", "_salts"))
        return _salted_join(
            df, lookup.rows, hot_keys.hinted(), list(on), how, row_count
        )
    # Spark shuffles `df` to match the repartitioned lookup, and doesn't coalesce the resulting partitions.
    return df.join(
        repartition_by_row_count(lookup.rows, on, row_count).hint("merge"),
        list(on),
        how,
    )


def find_missing_keys(keys: DataFrame, df: DataFrame) -> DataFrame:
    """Return the distinct `keys` absent from `df`. Both sides are aggregated map-side and share one shuffle."""
    tagged = df.select(*keys.columns, lit(True).alias("_found")).union(
        keys.select("*", lit(False))
    )
    return (
        tagged.groupBy(keys.columns)
        .agg(bool_or("_found").alias("_found"))
        .filter("NOT _found")
        .drop("_found")
    )


def _apply_bloom_filter(df: DataFrame, lookup: Lookup, on: Sequence[str]) -> DataFrame:
    """Prefilter `df` with a broadcast Bloom filter, keeping all matching rows and a few false positives."""
    num_words = min(
        get_broadcast_bytes(df.sparkSession) // _WORD_ROW_BYTES,
        lookup.size // _LOOKUP_BYTES_PER_WORD,
    )
    # Equal values of different types have different hashes.
    if num_words < 1 or df.select(*on).dtypes != lookup.rows.select(*on).dtypes:
        return df
    key_hash = xxhash64(*on)
    one = lit(1).cast("long")
    bit_positions = (
        shiftrightunsigned(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, position) for position in bit_positions),
    )
    word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
    bloom_filter = pin(
        lookup.rows.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
    )
    may_match = (word_index == col("_word")) & (
        bitmask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return df.join(bloom_filter.hint("broadcast"), may_match, "left_semi")


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    hot_keys: DataFrame,
    on: list[str],
    how: str,
    row_count: int,
) -> DataFrame:
    num_salts = least(coalesce("_salts", lit(1)), lit(_MAX_SALTS))
    # Hashing the input partition id spreads out exact duplicates. Unlike a random number or a row's position,
    # the partition id and row content are stable across task retries, so the salt is deterministic.
    row_hash = xxhash64(spark_partition_id(), *df.columns)
    has_key = reduce(and_, map(isnotnull, on))
    salt = pmod(row_hash, when(has_key, num_salts).otherwise(_MAX_SALTS))
    salted = df.join(hot_keys, on, "left").withColumn("_salt", salt).drop("_salts")
    replicated = lookup.join(hot_keys, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    join_keys = [*on, "_salt"]
    return salted.join(
        repartition_by_row_count(replicated.drop("_salts"), join_keys, row_count).hint(
            "merge"
        ),
        join_keys,
        how,
    ).drop("_salt")
