"""Connected components of a graph given as an edge list.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): large-star and
small-star steps alternate until every component is a star centered on its minimum node. The number
of iterations grows with the logarithm of a component's size rather than with its diameter, and the
number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from platterwatch.operators.joins import find_hot_keys, salted_join
from platterwatch.scratch import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, hot_keys: dict[int, int]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).toDF("low", "least")
    joined = salted_join(edges, min_neighbours, ["low"], "left", hot_keys)
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame, hot_keys: dict[int, int]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        salted_join(edges, _min_neighbours(edges), ["high"], hot=hot_keys)
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether no node has two smaller neighbours, or both a smaller and a larger one."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
        .groupBy("node")
        .agg(expr("any(is_high) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each node in the edges ``a, b``, except each component's minimum."""
    edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        hot_keys = find_hot_keys(
            edges.selectExpr("explode(array(high, low)) AS node"), ["node"]
        )
        edges = materialize(
            _small_star(materialize(_large_star(edges, hot_keys)), hot_keys)
        )
    return edges.toDF("node", "root")
