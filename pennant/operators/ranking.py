"""Exact ranks within groups of any size.

A window sorts each group in a single task, so the data is first sampled to detect oversized groups. Each of
those is range-partitioned into slices, which are ranked in parallel and then offset by the row count of the
preceding slices. The sample only determines the range boundaries and never affects a rank.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    count,
    desc,
    get,
    lit,
    rank,
    row_number,
    size,
    sort_array,
    when,
    xxhash64,
)

from pennant.operators.joins import Lookup, join_lookup
from pennant.operators.skew import SAMPLES_PER_TASK
from pennant.session import group_rows
from pennant.sources.scratch import pin


@dataclass(frozen=True)
class Ranking:
    """A specification for ranking rows. All the named columns must be non-null.

    Attributes:
        group: The columns within which rows are ranked.
        by: The column to rank by. Ties share a rank and leave a gap after it.
        member: Columns that identify a row within its group. Sampling is based on their hash, so if
            they are the grouping keys of an upstream aggregation, sampling only aggregates the sampled rows.
        maxima: Extra columns to add, each the maximum of an expression over the row's whole group.
    """

    group: Sequence[str]
    by: str
    member: Sequence[str]
    descending: bool = False
    maxima: Mapping[str, Column] = field(default_factory=dict)

    def apply(self, df: DataFrame, *, small_groups: bool = False) -> DataFrame:
        """Add `rank` (1-based), `group_size` and the `maxima` columns.

        Set `small_groups` to skip sampling if oversized groups have already been filtered out.
        """
        if small_groups:
            return self._rank_whole(df)
        boundaries = Lookup.of(self._cuts(df))
        if not boundaries.size:
            return self._rank_whole(df)
        df = pin(df)
        regular_df = df.join(boundaries.hinted(), list(self.group), "left_anti")
        oversized_df = df.join(boundaries.hinted(), list(self.group))
        max_boundaries = boundaries.rows.agg(F.max(size("_cuts"))).first()[0]
        return self._rank_whole(regular_df).unionByName(
            self._rank_sliced(self._with_slice(oversized_df, max_boundaries))
        )

    def _order(self, column: str) -> Column:
        return desc(column) if self.descending else asc(column)

    def _rank_whole(self, df: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy(*self.group).orderBy(self._order(self.by))
        group_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.select(
            "*",
            rank().over(rank_window).cast("long").alias("rank"),
            count("*").over(group_window).alias("group_size"),
            *(
                F.max(value).over(group_window).alias(name)
                for name, value in self.maxima.items()
            ),
        )

    def _cuts(self, df: DataFrame) -> DataFrame:
        """Return the ascending boundaries that split each oversized group into task-sized ranges."""
        max_group_rows = group_rows(df.sparkSession)
        stride = max(1, max_group_rows // SAMPLES_PER_TASK)
        sample = df.filter(xxhash64(*self.member) % stride == 0).select(
            *self.group, self.by
        )
        position = row_number().over(Window.partitionBy(*self.group).orderBy(self.by))
        boundary_rows = sample.withColumn("_position", position).filter(
            col("_position") % (max_group_rows // stride) == 0
        )
        return boundary_rows.groupBy(*self.group).agg(
            sort_array(collect_set(self.by)).alias("_cuts")
        )

    def _with_slice(self, df: DataFrame, max_boundaries: int) -> DataFrame:
        """Add the ordered `_slice` index: even for values between boundaries, odd for values equal to one."""
        value, num_below = col(self.by), col("_below")
        df = df.withColumn("_below", lit(0))
        # Binary search for the number of boundaries below the value.
        for bit in reversed(range(max_boundaries.bit_length())):
            probe = num_below + (1 << bit)
            is_below = get("_cuts", probe - 1) < value
            df = df.withColumn("_below", when(is_below, probe).otherwise(num_below))
        is_boundary = get("_cuts", num_below).eqNullSafe(value)
        return df.withColumn("_slice", 2 * num_below + is_boundary.cast("int")).drop(
            "_cuts", "_below"
        )

    def _rank_sliced(self, df: DataFrame) -> DataFrame:
        slice_key = [*self.group, "_slice"]
        slice_stats = df.groupBy(slice_key).agg(
            count("*").alias("_rows"),
            *(F.max(value).alias(name) for name, value in self.maxima.items()),
        )
        group_window = Window.partitionBy(*self.group)
        offsets = slice_stats.select(
            *slice_key,
            (
                F.sum("_rows").over(group_window.orderBy(self._order("_slice")))
                - col("_rows")
            ).alias("_before"),
            F.sum("_rows").over(group_window).alias("group_size"),
            *(F.max(name).over(group_window).alias(name) for name in self.maxima),
        )
        # A very frequent value becomes a boundary. Its rows all tie, so they can be salted across tasks.
        salt = when(col("_slice") % 2 == 1, xxhash64(*self.member))
        slice_window = Window.partitionBy(*slice_key, salt).orderBy(
            self._order(self.by)
        )
        with_offsets = join_lookup(df, offsets, slice_key)
        return with_offsets.withColumn(
            "rank", col("_before") + rank().over(slice_window)
        ).drop("_slice", "_before")
