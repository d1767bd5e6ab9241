"""Connected components of a graph given as links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _link(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b); root is the smallest node of its component.

    A round has two steps. First every node links its larger neighbours to the smallest it knows, then
    its smaller ones and itself. Links are replaced, never added, and the rounds end when each component
    is a star around its root. A node's neighbours are sorted and streamed, so a node with very many needs
    no more memory. Every round is one short plan and is checkpointed: a lost executor costs one round.
    """
    a, b = F.col("a"), F.col("b")
    known = Window.partitionBy("a").orderBy("b")

    def neighbours(links: DataFrame) -> DataFrame:
        """Each different link once, with the link of `a` before it and the smallest b."""
        seen = links.select("a", "b", F.lag("b").over(known).alias("before"), F.min("b").over(known).alias("least"))
        return seen.where("before IS NULL OR before <> b")

    links = links.where("a <> b")
    while True:
        both = neighbours(links.select(F.inline(F.array(_link(a, b), _link(b, a)))))
        linked = both.where("b > a OR before IS NOT NULL").select(
            F.greatest(a, b).alias("a"), F.least(a, "least").alias("b"),
            F.col("before").isNull().alias("is_first"), (F.col("least") < a).alias("is_open")).checkpoint()
        if linked.where("is_open").isEmpty():  # only roots have several neighbours
            own = F.when(F.col("is_first"), _link(b, b))
            return linked.select(F.inline(F.array_compact(F.array(_link(a, b), own)))).toDF("node", "root")
        links = neighbours(linked).select(F.when(F.col("before").isNull(), a).otherwise(b).alias("a"), F.col("least").alias("b"))
