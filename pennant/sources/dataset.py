"""Readers for a dataset, such as a warehouse: a directory with one NAME.parquet file or directory per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pennant.schemas import INPUT_TABLES
from pennant.session import create_scan_session
from pennant.sources.releases import LOAD_ID, Release


def table_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    """Return the path of a table in the dataset."""
    return f"{data_dir.rstrip('/')}/{name}.{file_format}"


def read_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read only the columns in `schema`, regardless of partitioning. In a warehouse, read only published rows."""
    struct_type = StructType.fromDDL(schema)
    df = spark.read.schema(struct_type).parquet(path)
    if LOAD_ID in df.columns:
        df = Release.last(spark, path.rstrip("/").rpartition("/")[0]).visible(df)
    return df.select(struct_type.fieldNames())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_files(spark, table_path(data_dir, name), INPUT_TABLES[name])


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the standings history, which normally has one row per feed, team and day.

    Input partitions are capped at about `spark.pennant.scanBytes`. The data compresses so well that a task would
    otherwise get tens of millions of rows, and a task that feeds a wide shuffle holds all its rows in memory.
    """
    history = read_table(create_scan_session(spark), data_dir, "standings_history")
    # Split sizes come from the session that opened the files. An empty union rebinds the scan to `spark`.
    return spark.createDataFrame([], history.schema).limit(0).union(history)


def read_snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the snapshot catalog and the raw snapshot rows."""
    return read_table(spark, data_dir, "snapshot_catalog"), read_table(
        spark, data_dir, "raw_snapshots"
    )


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed standings payloads, partitioned so that parsing uses all cores."""
    return repartition_small_scan(
        read_table(spark, data_dir, "standings_payloads"), "payload_id"
    )


def repartition_small_scan(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan across all cores if it has fewer partitions than cores; otherwise return it unchanged.

    Spark sizes partitions by on-disk bytes. Documents compress so well that a small table would be read
    by a single task, no matter how expensive its rows are to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, unique_key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
