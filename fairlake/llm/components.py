"""Connected components by alternating large-star and small-star (Kiveris et al. 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from fairlake.llm.lookups import join_lookup, checkpoint_and_free_shuffle


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``root``, given edges between numeric ids ``left`` and ``right``.

    The root is the smallest node in its component and has no output row of its own. Each iteration
    is checkpointed to shared storage. Neighbours are only aggregated, so there is no limit on node
    degree.
    """
    endpoints = greatest("left", "right").alias("high"), least("left", "right").alias(
        "low"
    )
    edges = checkpoint_and_free_shuffle(
        pairs.filter(col("left") != col("right")).select(*endpoints).distinct()
    )
    for star_step in cycle((_large_star, _small_star)):
        nodes = checkpoint_and_free_shuffle(_nodes_with_lower_neighbours(edges))
        if nodes.filter(col("degree") > 1).isEmpty():
            return edges.select(col("high").alias("node"), col("low").alias("root"))
        edges = checkpoint_and_free_shuffle(
            star_step(edges, nodes.drop("degree")).distinct()
        )


def _nodes_with_lower_neighbours(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("lowest"), count("*").alias("degree")
    )
    return nodes.filter(col("lowest") < col("node"))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_lookup(
        edges, nodes.withColumnRenamed("node", "low"), "low", "high", "left"
    )
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = join_lookup(
        edges, nodes.withColumnRenamed("node", "high"), "high", "low"
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(new_high.alias("high"), col("lowest").alias("low"))
