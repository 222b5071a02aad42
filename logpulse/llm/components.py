"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.shared import saved


def _toward_minimum(edges: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every node to the smallest node it knows."""
    both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _smaller_side(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them; ``a > b`` in each edge."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    ties = F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
    return edges.join(least, "a").select(F.inline(ties)).where("a != b")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of an edge: the smallest node reachable from it.

    Alternates two star contractions until the edges no longer change, which
    takes a number of turns that grows with the logarithm of the longest path.
    Neighbour lists are never gathered: a node only learns a minimum, so one node
    may have any number of edges.  Edges with a null end and self-links are
    ignored; repeated edges do no harm.
    """
    now = saved(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                .where("a > b").distinct())
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if seen == mark or seen[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        mark = seen
        now = saved(_smaller_side(_toward_minimum(now)).distinct())
