"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never
increases, and the number of iterations grows logarithmically rather than linearly with path length.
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

from airskill.operators.relational import lookup_join
from airskill.session import materialize


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its ``high`` to its ``low`` endpoint, and deduplicate."""
    src, dst = edges_df.columns
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return edges_df.filter(col(src) != col(dst)).select(*endpoints).distinct()


def _min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    return (
        edges_df.groupBy(col("high").alias("node"))
        .agg(F.min("low").alias("lowest"))
        .toDF(join_key, "lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(
        edges_df, _min_neighbours(edges_df, "low"), ["low"], "high", "left"
    )
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = lookup_join(
        edges_df, _min_neighbours(edges_df, "high"), ["high"], "low"
    )
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _canonicalize_edges(joined_df.select(source_node.alias("node"), "lowest"))


def _has_converged(edges_df: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has no other edges."""
    endpoints_df = edges_df.select(
        posexplode(array("high", "low")).alias("end", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        ((F.min("end") == 0) & (count("*") > 1)).alias("unsettled")
    )
    return nodes_df.filter("unsettled").isEmpty()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, identified by its minimum node.

    The minimum node of each component is omitted from the output.
    """
    current_df = materialize(_canonicalize_edges(edges_df))
    while not _has_converged(current_df):
        current_df = materialize(_small_star(_large_star(current_df)))
    return current_df.toDF("node", "component")
