"""Join-based connected components, with an iteration count logarithmic in the component size.

Two steps alternate until every component is a star (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014). Each consists of a per-node minimum, which Spark pre-aggregates, and a join that Spark can split, so a node's
neighbors never have to be collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from marquee.operators.joins import lookup_join
from marquee.sources.scratch import materialize


def _get_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("least"))


def _jump_to_grandparents(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's minimum parent, if any (pointer jumping)."""
    joined = lookup_join(edges, _get_min_parents(edges, "root"), "root")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Keep each node's minimum parent and attach its other parents to that parent."""
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, _get_min_parents(edges, "node"), "node")
    return joined.select(child.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_child").alias("is_child")
    )
    return degrees.where((col("is_child") == 1) & (col("edges") > 1)).count() == 0


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (`node`, `root`) edges, map each `node` to its component's `root`. Roots get no row of their own."""
    edges = materialize(
        input_edges.where(col("node") != col("root")).select("node", "root").distinct()
    )
    while not _is_star_forest(edges):
        oriented_edges = edges.select(
            greatest("node", "root").alias("node"), least("node", "root").alias("root")
        )
        edges = materialize(_merge_parents(_jump_to_grandparents(oriented_edges)))
    return edges
