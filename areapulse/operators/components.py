"""Connected components of a graph that may hold very large components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapulse.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = links.select("high", "low").union(links.select("low", "high")).toDF("node", "other")
    least = materialize(both.groupBy("node").agg(F.min("other").alias("least")))
    return (
        both.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = materialize(links.groupBy("high").agg(F.min("low").alias("least")))
    around = links.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return around.where("high != low").union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node with a link.

    ``links`` has two columns of one orderable type.  Its direction, repeats,
    self-links and links to null have no effect.  The two star steps alternate
    until nothing changes, which takes a number of rounds that grows with the
    logarithm of the graph, however long its chains are.  Minima are combined
    before they are shuffled, so no node's neighbours are gathered in one task.
    """
    a, b = links.columns
    now = materialize(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == mark:
            return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                now.select("low", "low").distinct()
            )
        mark = seen
        now = materialize(_small_star(materialize(_large_star(now))))
