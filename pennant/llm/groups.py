"""Grouped operations for high-cardinality and skewed keys."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROW_BATCH_SIZE = 256


def aggregate_by_key(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Aggregate to one row per key, for joining back to data that may be skewed on that key.

    Spark splits skewed join partitions only if both sides come directly from a shuffle. Passing the key
    through `explode` forces a new shuffle, so the join does not reuse the aggregation's partitioning.
    """
    return df.groupBy(key).agg(*agg_exprs).withColumn(key, explode(array(key)))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply `func` to an iterator over each group's rows, sorted by `order_by`, and return the rows it produces.

    Unlike `applyInArrow`, this has no per-group overhead.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for offset in range(0, len(batch), _ROW_BATCH_SIZE)
            for row in batch.slice(offset, _ROW_BATCH_SIZE).to_pylist()
        )
        output_rows = (
            row
            for _, group in groupby(input_rows, itemgetter(*keys))
            for row in func(group)
        )
        while chunk := list(islice(output_rows, _ROW_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )
