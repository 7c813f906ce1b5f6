"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.tables import saved


def _hook(links: DataFrame, *, upward: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    ``links`` holds ``(a, b)`` with a > b. ``upward`` looks at both directions and moves
    the larger neighbours; otherwise only smaller neighbours and the node itself move.
    Either way the components stay the same and the links get closer to a star.
    """
    near = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if upward:
        near = near.unionAll(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = near.groupBy("node").agg(F.min("other").alias("low"))
    least = least.select("node", F.least("node", "low").alias("low"))
    moved = near.join(least, "node")
    if upward:
        moved = moved.where(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("low").alias("b")).unionAll(
            least.select(F.col("node").alias("a"), F.col("low").alias("b"))
        )
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that ``links`` (two columns of one ordered type) names.

    ``root`` is the smallest node reachable. Alternates the two hooking steps until every
    component is a star, about log(longest path) times; each round is a few shuffles of the
    links and is written to the shared folder. Links to itself and repeated links do nothing;
    a node with no other link is absent.
    """
    a, b = links.columns[:2]
    current = saved(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links"
    )
    before = None
    while True:
        after = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == before or after[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = after
        current = saved(_hook(_hook(current, upward=True), upward=False), "links")
