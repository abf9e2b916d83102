"""Distributed file listing through the Hadoop FileSystem API, supporting any path that Spark can read.

Python workers cannot access Hadoop file systems, and Spark's readers return no rows for empty files. The calls
are therefore built from Catalyst object expressions, which are internal to Spark and used only in this module.
"""

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, timestamp_millis

_HADOOP_FS_PACKAGE = "org.apache.hadoop.fs"

# File and directory names that Spark's readers ignore.
_HIDDEN_PATH_PATTERN = r"/(?:\.[^/]*|_[^/=]*|[^/]*\._COPYING_)$"


def list_files(spark: SparkSession, folder: str, max_depth: int) -> DataFrame:
    """List `uri`, `length` and `modified_at` for non-hidden files up to `max_depth` levels below a path or glob."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root_uri = (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toString()
    )
    entries = _get_file_statuses(
        spark.createDataFrame([(root_uri,)], "uri string").repartition(1), "globStatus"
    )
    for _ in range(max_depth):
        uris = entries.select("uri").repartition(
            spark.sparkContext.defaultParallelism, "uri"
        )
        entries = _get_file_statuses(uris, "listStatus").filter(
            ~col("uri").rlike(_HIDDEN_PATH_PATTERN)
        )
    return entries.filter("is_file").select(
        "uri", "length", timestamp_millis("modified").alias("modified_at")
    )


def _get_file_statuses(uris: DataFrame, method_name: str) -> DataFrame:
    """Call a Hadoop `FileSystem` method on each URI in single-column `uris`, returning one row per `FileStatus`."""
    spark = uris.sparkSession
    jvm = spark._jvm
    sql = spark._jvm.org.apache.spark.sql
    scala_none = spark._jvm.scala.Option.empty()
    expressions = sql.catalyst.expressions
    types = sql.types.DataTypes
    to_seq = jvm.PythonUtils.toSeq

    def object_type(class_name: str) -> JavaObject:
        return sql.types.ObjectType(jvm.java.lang.Class.forName(class_name))

    def new_instance(class_name: str, arg: JavaObject) -> JavaObject:
        data_type = object_type(class_name)
        return expressions.objects.NewInstance(
            data_type.cls(), to_seq([arg]), to_seq([]), True, data_type, scala_none
        )

    def call(
        target: JavaObject, name: str, return_type: JavaObject, *args: JavaObject
    ) -> JavaObject:
        return expressions.objects.Invoke(
            target, name, return_type, to_seq(list(args)), to_seq([]), True, True, True
        )

    string_type = object_type("java.lang.String")
    uri_attr = uris._jdf.queryExecution().analyzed().output().head()
    path = new_instance(
        f"{_HADOOP_FS_PACKAGE}.Path",
        new_instance("java.net.URI", call(uri_attr, "toString", string_type)),
    )
    conf = jvm.org.apache.spark.util.SerializableConfiguration(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    conf = expressions.Literal(
        conf, object_type("org.apache.spark.util.SerializableConfiguration")
    )
    conf = call(conf, "value", object_type("org.apache.hadoop.conf.Configuration"))
    fs = call(
        path, "getFileSystem", object_type(f"{_HADOOP_FS_PACKAGE}.FileSystem"), conf
    )
    statuses = call(
        fs, method_name, object_type(f"[L{_HADOOP_FS_PACKAGE}.FileStatus;"), path
    )

    status = expressions.objects.LambdaVariable(
        "status", object_type(f"{_HADOOP_FS_PACKAGE}.FileStatus"), True, 1
    )
    uri = call(
        call(status, "getPath", object_type(f"{_HADOOP_FS_PACKAGE}.Path")),
        "toUri",
        object_type("java.net.URI"),
    )
    fields = {
        "uri": sql.catalyst.SerializerBuildHelper.createSerializerForString(
            call(uri, "toString", string_type)
        ),
        "is_file": call(status, "isFile", types.BooleanType),
        "length": call(status, "getLen", types.LongType),
        "modified": call(status, "getModificationTime", types.LongType),
    }
    status_struct = expressions.CreateStruct.create(to_seq(list(fields.values())))
    status_array = expressions.objects.MapObjects(
        status, status_struct, statuses, scala_none
    )
    return uris.select(
        inline(Column(sql.classic.ExpressionUtils.column(status_array)))
    ).toDF(*fields)
