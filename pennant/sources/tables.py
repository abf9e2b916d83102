"""File-based tables with a declared schema, written with Spark's built-in writers.

Spark stages a write and commits it once every task has succeeded, so a lost executor leaves no partial
output. Plain files offer no other transactional guarantees: use only one writer per table at a time.
"""

import secrets
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    isnotnull,
    lit,
    pmod,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from pennant.operators.joins import Lookup, join_lookup
from pennant.operators.skew import repartition_by_row_count, estimate_row_bytes
from pennant.session import run_concurrently, get_task_rows
from pennant.sources.dataset import read_files, table_path
from pennant.sources.paths import find_last_glob_match, to_sql_literal
from pennant.sources.releases import LOAD_ID, Release, release_label
from pennant.sources.scratch import checkpoint_with_metrics

STORED_IN = "stored_in"

_ATTEMPT_NUMBER = "mapreduce.job.application.attempt.id"
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partition:
    """A partition column: either a table column or a `derived` expression used only for partitioning.

    For a derived column, `holders` optionally maps a list of partition values to a predicate that can be
    pushed down to file statistics. `per_write` means that all rows in a single write share the same value.
    """

    name: str
    data_type: str
    derived: Column | None = None
    holders: Callable[[list[Column]], Column] | None = None
    per_write: bool = False


def partition_by_date(name: str, derived: Column | None = None) -> Partition:
    """Define a date partition column."""
    return Partition(name, "date", derived)


def partition_by_bucket(column: str, num_buckets: int) -> Partition:
    """Define a partition column that hashes `column` into buckets. Its name includes the bucket count."""
    return Partition(
        f"bucket_of_{num_buckets}", "int", pmod(F.hash(column), lit(num_buckets))
    )


@dataclass(frozen=True)
class LocatedRows(Lookup):
    """A checkpointed DataFrame with its `row_count` and its target partitions, keyed by table path."""

    row_count: int
    folders: Mapping[str, list[str]]


def locate_partitions(df: DataFrame, *tables: "Table") -> LocatedRows:
    """Checkpoint `df` and collect its size, row count and target partitions in one pass.

    The number of partitions per table is bounded by dates times buckets.
    """
    path_aggs = (collect_set(table.folder_of(df)) for table in tables)
    checkpointed_df, size, count, *path_sets = checkpoint_with_metrics(
        df, F.sum(estimate_row_bytes(df.columns)), F.count("*"), *path_aggs
    )
    return LocatedRows(
        checkpointed_df,
        size or 0,
        count or 0,
        {table.path: paths or [] for table, paths in zip(tables, path_sets)},
    )


@dataclass(frozen=True)
class Table:
    """A table stored as a directory of files. It reads as empty until its first write.

    Attributes:
        schema: The schema as a DDL string. Writes are cast to it and extra columns are dropped.
        partitions: The partition columns, which determine how much data a read or a `replace` can skip.
        archive: Read-only Parquet files that hold the table's older rows. They let a job append to a large
            existing table without copying or modifying it.
        release: If set, every write creates its own load subdirectories, labeled with this release. Each is
            committed by a single rename, so all rows that a write adds to a partition appear atomically.
        rebalance: Whether to shuffle rows by partition before writing. Unnecessary if they are already
            ordered by partition.
    """

    spark: SparkSession
    path: str
    schema: str
    partitions: tuple[Partition, ...] = ()
    archive: str | None = None
    format: str = "parquet"
    release: int | None = None
    rebalance: bool = True

    @property
    def columns(self) -> list[str]:
        """The declared column names, in order."""
        return self._fields.fieldNames()

    def own(self) -> "Table":
        """Return this table without its archive."""
        return replace(self, archive=None)

    def published_at_once(self) -> "Table":
        """Return this table configured so that writes are immediately visible to the report."""
        return replace(self, release=self.release and 0)

    def read(self, release: Release | None = None) -> DataFrame:
        """Read all current rows, or only those visible in `release`. The result excludes later appends."""
        stored_df = self._scan()
        if release and stored_df is not None:
            stored_df = release.visible(stored_df)
        return self._combine(stored_df, self._archived()).drop(STORED_IN)

    def has_pending(self) -> bool:
        """Return whether any writes are pending for the table's release."""
        load_glob = (
            f"{'*/' * len(self.partitions)}{LOAD_ID}={release_label(self.release)}*"
        )
        return find_last_glob_match(self.spark, f"{self.path}/{load_glob}") is not None

    def read_pending(self) -> DataFrame:
        """Read the rows that are pending for the table's release."""
        stored_df = self._scan()
        if stored_df is not None:
            stored_df = stored_df.filter(
                col(LOAD_ID).startswith(release_label(self.release))
            )
        return self._combine(stored_df, None).drop(STORED_IN)

    def read_partitions_of(self, keys: DataFrame | LocatedRows) -> DataFrame:
        """Read only the partitions that `keys` map to, with each row's partition path in `stored_in`.

        The result is a superset of the rows that match `keys`.
        """
        if isinstance(keys, LocatedRows):
            partition_paths = keys.folders[self.path]
        else:
            partition_paths = [
                row[0] for row in keys.select(self.folder_of(keys)).distinct().collect()
            ]
        stored_df = self._scan()
        archived_df = self._archived()
        if stored_df is not None:
            stored_df = stored_df.filter(self._within(partition_paths))
        if archived_df is not None:
            archived_df = archived_df.filter(self._may_belong_in(partition_paths))
        return self._combine(stored_df, archived_df)

    def folder_of(self, df: DataFrame) -> Column:
        """Return each row's partition path, using the leading partition columns that `df` determines."""
        levels = takewhile(
            lambda p: p.derived is not None or p.name in df.columns, self.partitions
        )
        return _partition_path(
            {p.name: col(p.name) if p.derived is None else p.derived for p in levels}
        )

    def append(self, df: DataFrame, expected_rows: int = 0) -> int:
        """Append `df` without modifying existing files, and return the number of rows written.

        Each task sorts all the rows it writes. If `expected_rows` exceeds the per-task limit, it determines
        the task count, which Spark would otherwise derive from the compressed size.
        """
        table = self
        df = self._laid_out(df)
        observation = Observation()
        if expected_rows > get_task_rows(self.spark):
            # Hashing colocates each partition's rows and spreads consecutive small partitions across tasks.
            sort_cols = [xxhash64(*self._levels), *self.columns]
            table = replace(self, rebalance=False)
            df = repartition_by_row_count(df, sort_cols, expected_rows, in_order=True)
        writer = table._writer(df, observation, F.count("*").alias("rows"))
        if self.release is None:
            # By default, appends share a staging directory and a commit picks up everything in it, including
            # files left by a killed run. A random attempt ID gives this append its own staging directory.
            writer.option(_ATTEMPT_NUMBER, secrets.randbits(31)).save(
                self.path, mode="append"
            )
        else:
            writer.save(self.path, mode="overwrite", partitionOverwriteMode="dynamic")
        return observation.get["rows"]

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's data and schema with `df`, which must not be read from this table."""
        self._overwrite(self._laid_out(df), "static")

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all others unchanged."""
        self._overwrite(self._laid_out(df), "dynamic")

    def import_files(self, path: str) -> None:
        """Append rows from Parquet files and publish them immediately. Missing columns are filled with null."""
        self.published_at_once().append(read_files(self.spark, path, self.schema))

    def replace(
        self,
        df: DataFrame,
        on: Sequence[str],
        keys: DataFrame | LocatedRows | None = None,
    ) -> None:
        """Delete the stored rows that match `df` on the key columns `on`, and insert `df`.

        If `keys` is given, it must include every key in `df`, and all stored rows with those keys are deleted.
        Only the affected partitions are rewritten, and the operation is idempotent. The `on` columns must be
        non-null and determine the partition. `df` may be evaluated twice.
        """
        df = df.select(self.columns).to(self._fields)
        on = list(on)
        if find_last_glob_match(self.spark, self.path) is None:
            self.overwrite_partitions(df)
            return
        if not isinstance(keys, LocatedRows):
            keys = locate_partitions(
                (df if keys is None else keys).select(on).distinct(), self
            )
        if self.release is None:
            self._rewrite(self._laid_out(df), on, keys, keys.folders[self.path])
            return
        matched_df = join_lookup(
            self.own().read_partitions_of(keys), keys, on, "left_semi"
        )
        key_paths_df, _, existing_keys, partition_paths = (
            _checkpoint_with_existing_keys(
                matched_df.groupBy(on).agg(collect_source_partitions()), on
            )
        )
        df = join_lookup(df, Lookup(key_paths_df, existing_keys.size), on, "left")
        self._rewrite(
            self._laid_out(df, col(STORED_IN)), on, existing_keys, partition_paths
        )

    def upsert(self, df: DataFrame, on: Sequence[str]) -> int:
        """Upsert into a table with releases, like `replace` but with the keys already looked up by the caller.

        The `stored_in` column must hold the `collect_source_partitions` result for each row's key, or null for
        a new key. Only those partitions are rewritten. Returns the row count; nothing is written if it is zero.
        """
        df, count, existing_keys, partition_paths = _checkpoint_with_existing_keys(
            df.select(*self.columns, STORED_IN), list(on)
        )
        if partition_paths:
            self._rewrite(
                self._laid_out(df, col(STORED_IN)), on, existing_keys, partition_paths
            )
        elif count:
            self.append(df)
        return count

    def register(self, name: str) -> None:
        """Register the table, excluding its archive, in the session catalog. Call again to pick up new data."""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self._levels)})" if self._levels else ""
        )
        definition = f"({self._stored_schema}) USING {self.format} {partition_clause} LOCATION {to_sql_literal(self.path)}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {definition}", {"name": name}
        )
        if self._levels and find_last_glob_match(self.spark, self.path):
            self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def _levels(self) -> list[str]:
        return [partition.name for partition in self.partitions] + [LOAD_ID] * (
            self.release is not None
        )

    @property
    def _stored_schema(self) -> str:
        derived = [
            f"{p.name} {p.data_type}" for p in self.partitions if p.derived is not None
        ]
        return ", ".join(
            [self.schema, *derived] + [f"{LOAD_ID} string"] * (self.release is not None)
        )

    def _scan(self) -> DataFrame | None:
        """Read the non-archive files with their partition columns, or return None if the table was never written."""
        if find_last_glob_match(self.spark, self.path) is None:
            return None
        df = self.spark.read.load(self.path, self.format, self._stored_schema)
        if unexpected_cols := set(df.columns) - {*self.columns, *self._levels}:
            raise ValueError(
                f"{self.path} is partitioned by {sorted(unexpected_cols)}, not by {self._levels}."
            )
        return df

    def _archived(self) -> DataFrame | None:
        return (
            read_files(self.spark, self.archive, self.schema) if self.archive else None
        )

    def _combine(
        self, stored_df: DataFrame | None, archived_df: DataFrame | None
    ) -> DataFrame:
        if stored_df is None:
            # limit(0) lets the optimizer treat this as an empty relation.
            stored_df = self.spark.createDataFrame([], self._stored_schema).limit(0)
        stored_df = stored_df.select(
            *self.columns, _partition_path(self._levels).alias(STORED_IN)
        )
        if archived_df is None:
            return stored_df
        return stored_df.unionByName(archived_df, allowMissingColumns=True)

    def _within(self, partition_paths: list[str]) -> Column:
        """Build a filter on literal partition paths, which Spark can use for partition pruning."""
        depth = max((path.count("/") + 1 for path in partition_paths), default=0)
        return _partition_path(self._levels[:depth]).isin(partition_paths)

    def _may_belong_in(self, partition_paths: list[str]) -> Column:
        """Build a filter on the top-level partition values, for files that lack this table's partitioning."""
        level = self.partitions[0]
        raw_values = {path.split("/")[0].partition("=")[2] for path in partition_paths}
        column = col(level.name) if level.derived is None else level.derived
        literals = [
            lit(value).cast(level.data_type)
            for value in sorted(raw_values - {_NULL_PARTITION})
        ]
        return (level.holders or column.isin)(literals) | (
            column.isNull() & (_NULL_PARTITION in raw_values)
        )

    def _laid_out(
        self, df: DataFrame, source_partitions: Column | None = None
    ) -> DataFrame:
        """Cast `df` to the schema and add partition columns. Replacement rows reuse their key's existing load ID."""
        typed_cols = [
            df[field.name].cast(field.dataType).alias(field.name)
            for field in self._fields
        ]
        if self.release is not None:
            load_id = lit(f"{release_label(self.release)}-{secrets.token_hex(6)}")
            if source_partitions is not None:
                load_id = coalesce(
                    substring_index(array_min(source_partitions), "=", -1), load_id
                )
            typed_cols.append(load_id.alias(LOAD_ID))
        return df.select(typed_cols).withColumns(
            {p.name: p.derived for p in self.partitions if p.derived is not None}
        )

    def _rewrite(
        self,
        df: DataFrame,
        on: Sequence[str],
        replaced_keys: Lookup,
        partition_paths: list[str],
    ) -> None:
        """Write `df` together with the rows in `partition_paths` that don't match `replaced_keys`.

        `df` must already have its partition columns.
        """
        retained_df = join_lookup(
            self._scan().filter(self._within(partition_paths)),
            replaced_keys,
            on,
            "left_anti",
        )
        # Spark evaluates observations row by row in interpreted mode, so build paths from distinct values only.
        observation = Observation()
        partition_values = collect_set(struct(*self._levels))
        written_paths = transform(
            partition_values,
            lambda values: _partition_path(
                {name: values[name] for name in self._levels}
            ),
        )
        self._overwrite(
            retained_df.unionByName(df),
            "dynamic",
            observation,
            written_paths.alias("folders"),
        )
        # Dynamic overwrite only replaces partitions that receive rows, so clear the rest with an empty write.
        empty_df = df.drop(*self._levels).limit(0)
        stale_paths = (
            f"{self.path}/{path}"
            for path in set(partition_paths) - set(observation.get["folders"])
        )
        run_concurrently(
            self.spark,
            *(
                partial(empty_df.write.save, path, self.format, "overwrite")
                for path in stale_paths
            ),
        )

    def _overwrite(
        self, df: DataFrame, overwrite_mode: str, *observe_args: Observation | Column
    ) -> None:
        if self.archive:
            raise ValueError(
                f"{self.path} builds on the read-only {self.archive}; it can only be added to."
            )
        if overwrite_mode == "dynamic" and not self.partitions:
            raise ValueError(f"{self.path} has no partitions to replace.")
        self._writer(df, *observe_args).save(
            self.path, mode="overwrite", partitionOverwriteMode=overwrite_mode
        )

    def _writer(
        self, df: DataFrame, *observe_args: Observation | Column
    ) -> DataFrameWriter:
        """Create a writer for `df`, which must already have its partition columns.

        `observe_args` is an optional Observation followed by the metrics to collect.
        """
        if self.rebalance and not all(
            partition.per_write for partition in self.partitions
        ):
            # Write one file per small partition, and split large partitions across as many tasks as needed.
            df = df.hint("rebalance", *self._levels)
        if observe_args:
            df = df.observe(*observe_args)
        return (
            df.write.format(self.format)
            .partitionBy(self._levels)
            .option(_MARK_SUCCESS, True)
        )


def collect_source_partitions() -> Column:
    """Return an aggregate that collects the distinct partition paths of rows from `read_partitions_of`."""
    return collect_set(STORED_IN).alias(STORED_IN)


def overwrite_table(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Write `df` as the table `name` in `base_dir`, replacing its data and schema, and read it back."""
    path = table_path(base_dir, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _partition_path(partition_cols: Sequence[str] | Mapping[str, Column]) -> Column:
    values = (
        partition_cols
        if isinstance(partition_cols, Mapping)
        else {name: col(name) for name in partition_cols}
    )
    str_values = {
        name: coalesce(value.cast("string"), lit(_NULL_PARTITION))
        for name, value in values.items()
    }
    return concat_ws(
        "/", *(concat(lit(f"{name}="), value) for name, value in str_values.items())
    )


def _checkpoint_with_existing_keys(
    df: DataFrame, on: list[str]
) -> tuple[DataFrame, int, Lookup, list[str]]:
    """Return the checkpointed `df`, its row count, and its existing keys and their partition paths, in one pass."""
    is_stored = isnotnull(STORED_IN)
    size = F.sum(when(is_stored, estimate_row_bytes([*on, STORED_IN])))
    checkpointed_df, count, size, path_sets = checkpoint_with_metrics(
        df, F.count("*"), size, collect_set(STORED_IN)
    )
    partition_paths = sorted({path for paths in path_sets or [] for path in paths})
    return (
        checkpointed_df,
        count or 0,
        Lookup(checkpointed_df.filter(is_stored).select(on), size or 0),
        partition_paths,
    )
