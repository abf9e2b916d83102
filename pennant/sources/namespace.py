"""Read snapshots stored as one catalog table per day into the snapshot catalog and raw rows that jobs expect.

This is the entry point for feeds whose daily snapshots were written with `saveAsTable`. Each table adds a scan
to the query plan, so import the namespace once and run the daily jobs against the warehouse.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pennant import schemas
from pennant.spec import DEFAULT_SPEC, SnapshotSpec


def read_namespace(
    spark: SparkSession,
    database: str,
    feed_id: int,
    league_id: int,
    spec: SnapshotSpec = DEFAULT_SPEC,
) -> tuple[DataFrame, DataFrame]:
    """Return the catalog entries and raw rows of one feed's snapshot tables in `database`.

    Columns are matched by name, ignoring case and underscores, so `WinPct` maps to `win_pct`. Missing columns
    and values that cannot be cast to the target type become null.
    """
    raw_schema = StructType.fromDDL(schemas.RAW_SCHEMA)
    canonical_names = {
        _normalize_column_name(name): name for name in raw_schema.fieldNames()
    }
    all_tables = spark.sql(
        "SHOW TABLES IN IDENTIFIER(:database)", {"database": database}
    )
    snapshot_tables = all_tables.filter(
        ~col("isTemporary") & col("tableName").startswith(spec.prefix)
    )

    catalog_rows = []
    snapshot_dfs = [spark.createDataFrame([], raw_schema)]
    for (name,) in snapshot_tables.select("tableName").orderBy("tableName").collect():
        table = spark.table(f"{database}.`{name}`")
        table = table.toDF(
            *(
                canonical_names.get(_normalize_column_name(column), column)
                for column in table.columns
            )
        )
        catalog_rows.append((feed_id, name, table.columns))
        column_exprs = {
            column: col(column)
            for column in table.columns
            if column in canonical_names.values()
        }
        column_exprs |= {
            "feed_id": lit(feed_id),
            "league_id": lit(league_id),
            "snapshot_name": lit(name),
        }
        columns = (
            column_exprs.get(f.name, lit(None)).try_cast(f.dataType).alias(f.name)
            for f in raw_schema
        )
        snapshot_dfs.append(table.select(*columns))
    return spark.createDataFrame(catalog_rows, schemas.CATALOG_SCHEMA), reduce(
        DataFrame.unionByName, snapshot_dfs
    )


def _normalize_column_name(column: str) -> str:
    return column.replace("_", "").lower()
