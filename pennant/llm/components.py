"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from pennant.llm.groups import aggregate_by_key
from pennant.llm.workspace import Workspace


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum id in its component. Roots get no row of their own.

    `edges_df` has two columns of node ids. The edge count never grows, the neighbours of a high-degree node are
    only ever aggregated or joined, and the number of iterations is logarithmic in the longest path.
    """
    workspace = Workspace(edges_df.sparkSession, "components")
    edges = edges_df.select(
        greatest(*edges_df.columns).alias("node"),
        least(*edges_df.columns).alias("root"),
    )
    for iteration in count():
        edges = workspace.keep(
            f"edges-{iteration}", edges.filter(col("node") != col("root")).distinct()
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star_step(_large_star_step(edges))


def _min_root_per_node(edges: DataFrame, join_key: str) -> DataFrame:
    return aggregate_by_key(
        edges, "node", F.min("root").alias("least")
    ).withColumnRenamed("node", join_key)


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum of its root and that root's neighbours."""
    joined = edges.join(_min_root_per_node(edges, "root"), "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to the node's minimum root."""
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        edges.join(_min_root_per_node(edges, "node"), "node")
        .select(node, "least")
        .toDF("node", "root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    is_unresolved = (F.min("side") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
