"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvina.llm.staging import staged


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of every node on the smallest node among it and them:
    its larger neighbours, or itself and its smaller ones."""
    toward = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    back = edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
    seen = toward.union(back) if larger else back
    least = seen.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    hung = seen.join(least, "node")
    if larger:
        hung = hung.where("other > node").select("other", "least")
    else:
        hung = hung.select("other", "least").union(least.select("node", "least"))
    return (hung.where("other <> least")
            .select(F.col("least").alias("a"), F.col("other").alias("b")).distinct())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node
    of ``edges``, whose rows link ``a`` and ``b``.

    Rounds of linking all neighbours to the smallest one go on until each
    component is a star; their number grows with the logarithm of the
    component's size. Loops and repeated edges change nothing. No edges give
    no rows."""
    ends = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    edges = staged(ends.where("a <> b").distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        edges = staged(_star(_star(edges, larger=True), larger=False))
    stars = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return stars.union(edges.select("a", "a").distinct())
