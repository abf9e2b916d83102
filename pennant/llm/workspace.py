"""A job's intermediate tables, written to the cluster's shared storage so that they survive executor loss."""

from pyspark.sql import DataFrame, SparkSession

from pennant.session import session_settings
from pennant.sources.scratch import scratch_folder

_WRITE_CONF = {
    # Upstream shuffle files aren't needed once a table is written, so Spark can delete them immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch is copied off-heap several times on its way to and from Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
}

# Parquet v2 delta-encodes sorted integers. Some tables have rows of many megabytes, so
# the row group size is checked starting from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


class Workspace:
    """A new folder under `spark.checkpoint.dir` that only one run of one job uses."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._folder = scratch_folder(spark, job)

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize `df` as the table `name` and read it back, truncating its lineage."""
        path = f"{self._folder}/{name}"
        with session_settings(self._spark, _WRITE_CONF):
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def release(self, *names: str) -> None:
        """Truncate workspace tables that are no longer needed."""
        for name in names:
            self._spark.range(0, numPartitions=1).write.parquet(
                f"{self._folder}/{name}", mode="overwrite"
            )
