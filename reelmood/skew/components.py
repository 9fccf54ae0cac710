"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The iteration count is logarithmic in path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from reelmood.runtime.scratch import RollingMaterializer
from reelmood.skew.keyed import join_skewed


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must contain distinct pairs with ``low`` < ``high``. Root nodes have no output row.
    """
    materializer = RollingMaterializer()
    edges = materializer(edges)
    while not _is_star_forest(edges):
        edges = materializer(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbor, if smaller."""
    min_neighbors = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    joined_df = join_skewed(edges, min_neighbors, ["low"], "left")
    return joined_df.select(coalesce("smallest", "low").alias("low"), "high")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined_df = join_skewed(edges, min_neighbors, ["high"])
    return joined_df.select(
        col("smallest").alias("low"), new_high.alias("high")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (count("*") > 1)).alias("inner")
    )
    return nodes.filter(col("inner")).isEmpty()
