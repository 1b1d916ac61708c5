"""Connected components of a graph given by its edges."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import cut_lineage

# Edges that one task joins into trees by itself, which bounds its memory.
TASK_EDGES = 500_000


class Forest(dict):
    """Trees of joined nodes; the root of a tree is its smallest node."""

    def root(self, x: int) -> int:
        while (above := self.setdefault(x, x)) != x:
            self[x] = x = self[above]
        return x

    def join(self, a: int, b: int) -> bool:
        """Joins the trees of two nodes; false if they were one already."""
        a, b = self.root(a), self.root(b)
        self[max(a, b)] = min(a, b)
        return a != b


def _joined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edges of a task as stars: each node with the smallest one that it hangs together with there."""
    forest = Forest()
    for frame in frames:
        for u, v in zip(frame["u"].tolist(), frame["v"].tolist()):
            forest.join(u, v)
    stars = [(x, forest.root(x)) for x in list(forest)]
    yield pd.DataFrame([(x, low) for x, low in stars if x != low], columns=["u", "v"], dtype="int64")


def _content(links: DataFrame) -> tuple:
    """Number and hash sums of the distinct rows, which tell whether a turn has changed any."""
    mark = F.xxhash64("u", "v")
    return tuple(links.agg(F.count("*"), F.bit_xor(mark), F.sum(F.shiftright(mark, 24))).first())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of the edges (a, b) that is not itself the smallest.

    Tasks first join the edges they hold.  If it took several tasks, turns follow:
    each hangs all larger neighbours of a node, and then the node with its smaller
    neighbours, on the smallest one among them, until every node hangs on the
    smallest of its component.  The number of edges never grows, and a hot node's
    neighbours are only ever reduced to their minimum.
    """
    links = cut_lineage(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v"))
    tasks = links.count() // TASK_EDGES + 1
    links = links.coalesce(tasks).mapInPandas(_joined, "u long, v long")
    if tasks > 1:
        links = cut_lineage(links.distinct())
        before = None
        while (now := _content(links)) != before:
            before = now
            both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
            low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
            large = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            large = large.distinct()
            least = large.groupBy("u").agg(F.min("v").alias("m"))
            small = large.join(least, "u")
            hung = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v")))
            links = cut_lineage(hung.filter("u <> v").distinct())
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
