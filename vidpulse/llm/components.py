"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.session import materialize


def _star(links: DataFrame, wide: bool) -> DataFrame:
    """Relinks the neighbours of every node to the smallest node among them.

    ``wide``: all neighbours, of which the larger ones move; else only the smaller ones.
    The smallest neighbour is a partial aggregate and the join is on the node, so a node
    with very many links is neither gathered in one row nor bound to one task.
    """
    both = links.select(F.col("high").alias("node"), F.col("low").alias("near"))
    if wide:
        both = both.unionByName(links.select(F.col("low").alias("node"), F.col("high").alias("near")))
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = both.join(least, "node")
    if wide:
        found = moved.where(F.col("near") > F.col("node")).select(
            F.col("near").alias("high"), F.col("least").alias("low"))
    else:
        found = moved.select(F.col("near").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return found.where(F.col("high") != F.col("low")).distinct()


def components(links: DataFrame, a: str, b: str, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every linked node.

    Alternates the two star operations until every node links straight to the smallest
    of its component; rounds grow with the logarithm of the longest path.  Links of a
    node with itself and links holding null are ignored.
    """
    links = materialize(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    seen = None
    for _ in range(max_rounds):
        mark = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))"),
                         F.sum(F.pmod(F.xxhash64("low", "high"), F.lit(1 << 30)))).first()
        if mark == seen or not mark[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        seen = mark
        links = materialize(_star(_star(links, wide=True), wide=False), "links")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
