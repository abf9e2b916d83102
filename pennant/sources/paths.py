"""Path utilities built on the Hadoop FileSystem API, supporting any path that Spark can read."""

from pyspark.sql import SparkSession


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if nothing matches."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def to_sql_literal(path: str) -> str:
    """Quote and escape a path as a SQL string literal, for clauses that don't support parameter markers."""
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"
