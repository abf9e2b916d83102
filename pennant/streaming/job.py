"""The shared runner for streaming jobs, which read from a landing directory and write to a table."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery

from pennant.session import session_settings
from pennant.sources.scratch import scratch_folder
from pennant.sources.tables import Partition, Table


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that reads Parquet files and writes to a table.

    Attributes:
        schema: The declared schema of the input files.
        transform: The streaming transformation, including any stateful aggregation.
        output_mode: The output mode for the result of `transform`: append, update or complete.
        store_batch: Writes a micro-batch, given its rows and batch ID. Must be idempotent.
        result: The target table that the job maintains.
        state_partitions: The number of state store partitions, by default one per core. Each one adds
            overhead to every batch, and the count is fixed when the checkpoint is first used.
    """

    schema: str
    transform: Callable[[DataFrame], DataFrame]
    output_mode: str
    store_batch: Callable[[DataFrame, int], None]
    result: Table
    state_partitions: int | None = None

    def start(
        self,
        landing_path: str,
        checkpoint_path: str,
        files_per_batch: int = 1000,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query, resuming from the offsets saved in `checkpoint_path`.

        It stops after processing all available files, unless a `trigger_interval` (e.g. "5 minutes") is given.
        """
        spark = self.result.spark
        staging_path = scratch_folder(spark, "stream-batch")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Staging the batch computes it once however often it is read, and lets the merge run in the
            # caller's session, which has adaptive query execution, unlike the stream's session.
            batch_df.write.mode("overwrite").parquet(staging_path)
            self.store_batch(
                spark.read.schema(batch_df.schema).parquet(staging_path), batch_id
            )

        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(reader.parquet(landing_path))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        # A query copies the session configuration when it starts.
        num_partitions = self.state_partitions or spark.sparkContext.defaultParallelism
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return writer.start()

    def catch_up(
        self, landing_path: str, checkpoint_path: str, files_per_batch: int = 1000
    ) -> DataFrame:
        """Process all files that have landed since the last run, then stop and return the target table's rows."""
        query = self.start(landing_path, checkpoint_path, files_per_batch)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result.read()

    def replay(self, df: DataFrame, arrival_order: Column) -> DataFrame:
        """Replay a static DataFrame through the job as a stream, and return the target table's rows.

        The rows are split into terciles by the numeric `arrival_order`. The job processes the first two in
        separate batches and stops, then restarts from its checkpoint to process the last one.
        """
        replay_dir = scratch_folder(self.result.spark, "replay")
        lower, upper = df.agg(
            percentile_approx(arrival_order, [1 / 3, 2 / 3], 100)
        ).first()[0] or (0, 0)
        tercile = Partition(
            "third",
            "int",
            (arrival_order > lower).cast("int") + (arrival_order > upper).cast("int"),
        )
        landing = Table(
            self.result.spark, f"{replay_dir}/landing", self.schema, (tercile,)
        )
        landing.append(df)

        initial_file_count = sum(
            "/third=2/" not in path for path in landing.read().inputFiles()
        )
        self.catch_up(
            f"{landing.path}/third=[01]",
            f"{replay_dir}/checkpoint",
            max(1, math.ceil(initial_file_count / 2)),
        )
        return self.catch_up(f"{landing.path}/third=*", f"{replay_dir}/checkpoint")
