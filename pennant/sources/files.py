"""Sources for standings documents and code mappings supplied as plain files or literals rather than tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, xxhash64
from pyspark.sql.types import StructType

from pennant import schemas
from pennant.functions.times import as_utc
from pennant.sources.listing import list_files

_PARTITION_TYPES = {"league_id": "bigint", "feed_id": "bigint", "snapshot_date": "date"}


def read_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one payload row per file in `folder`/league_id=L/feed_id=F/snapshot_date=YYYY-MM-DD/.

    Each file is treated as a successful fetch, with its modification time as `landed_at`. An empty file yields
    an empty payload, which is quarantined during ingestion.
    """
    read_schema = ", ".join(["value string", *map(" ".join, _PARTITION_TYPES.items())])
    files = spark.read.schema(read_schema).text(folder, wholetext=True)
    landed_at = as_utc(col("_metadata.file_modification_time")).alias("landed_at")
    non_empty_files = files.select(
        "_metadata.file_path",
        landed_at,
        *_PARTITION_TYPES,
        col("value").alias("payload"),
    )
    documents = non_empty_files.unionByName(_list_empty_files(spark, folder))
    payloads = documents.withColumns(
        {"payload_id": xxhash64("file_path"), "http_status": lit(200)}
    )
    return payloads.to(StructType.fromDDL(schemas.PAYLOADS_SCHEMA))


def _list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """List zero-byte files, for which Spark's reader returns no rows. Only file metadata is read."""
    files = list_files(spark, folder, len(_PARTITION_TYPES) + 1).filter(
        col("length") == 0
    )
    landed_at = as_utc(col("modified_at")).alias("landed_at")
    payloads = files.select(
        col("uri").alias("file_path"), landed_at, lit("").alias("payload")
    )
    for name, data_type in _PARTITION_TYPES.items():
        payloads = payloads.withColumn(
            name, regexp_extract("file_path", f".*/{name}=([^/]+)/", 1).cast(data_type)
        )
    return payloads


def create_code_mapping(
    spark: SparkSession, feed_id: int, codes: Mapping[str, str]
) -> DataFrame:
    """Convert a feed's manually maintained {team name: logo code} mapping to `team_codes` rows."""
    return spark.createDataFrame(
        [(feed_id, *entry) for entry in codes.items()], schemas.TEAM_CODES_SCHEMA
    )
