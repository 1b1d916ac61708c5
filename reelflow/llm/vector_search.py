"""Exact nearest vectors by integer inner product, pruned block by block.

Vectors are rounded to integers and stored in blocks of neighbouring ids.  A
block knows the largest and smallest value of each component; the sum of the
larger products with a query bounds every score in the block.  Each query visits
the blocks of a shard in falling order of that bound, scores a block from its
stored vectors, and stops as soon as the bound falls below its k-th best score.
Queries travel in groups of bounded size to every shard, and the best k of all
shards are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 64  # vectors in a block
SHARD = 8192  # vectors that one task holds at a time
QUERIES = 256  # queries in a group


def quantise(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``v``: floor(scale * x) of every component.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.filter(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda c: F.floor(c * scale).cast("long")).alias("v")
    )


def _matrix(vectors: list, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros; float64 where every product sum is exact in it."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def best_in_shard(query_ids, queries, ids, vectors, k: int) -> pd.DataFrame:
    """The k best of ``vectors`` for each query, its own id left out; ties go to the smaller id."""
    width = max(map(len, [*queries, *vectors]), default=0)
    q, c = _matrix(queries, width), _matrix(vectors, width)
    order = np.argsort(ids, kind="stable")
    ids, c = np.asarray(ids)[order], c[order]
    if float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * width < 2**53:
        q, c = q.astype(np.float64), c.astype(np.float64)
    starts = np.arange(0, len(ids), BLOCK)
    high, low = np.maximum.reduceat(c, starts), np.minimum.reduceat(c, starts)
    bounds = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in query_ids]
    open_ = np.arange(len(query_ids))
    for turn in range(len(starts)):
        block = visits[open_, turn]
        # A bound equal to the k-th score may still hide a tie with a smaller id.
        kth = np.array([best[i][0][-1] if len(best[i][0]) == k else np.iinfo(np.int64).min for i in open_], np.float64)
        going = bounds[open_, block] >= kth
        open_, block = open_[going], block[going]
        if not len(open_):
            break
        for b in np.unique(block):
            at = slice(starts[b], starts[b] + BLOCK)
            members = open_[block == b]
            for i, scores in zip(members, (q[members] @ c[at].T).astype(np.int64)):
                other = ids[at] != query_ids[i]
                s = np.concatenate([best[i][0], scores[other]])
                v = np.concatenate([best[i][1], ids[at][other]])
                top = np.lexsort((v, -s))[:k]
                best[i] = (s[top], v[top])
    return pd.DataFrame(
        {
            "query_id": np.repeat(np.asarray(query_ids, np.int64), [len(s) for s, _ in best]),
            "vec_id": np.concatenate([v for _, v in best]) if best else [],
            "score": np.concatenate([s for s, _ in best]) if best else [],
        }
    ).astype("int64")


def search(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: query_id, rank (from 1), vec_id, score.

    Both tables hold ``vec_id`` and an integer array ``v``.  A query's own id is
    no candidate; ties go to the smaller id; rows repeated with the same id and
    vector count once.  With fewer than k candidates all are returned.
    """
    queries, vectors = queries.distinct(), vectors.distinct()
    n = vectors.count()
    shards, groups = max(1, -(-n // SHARD)), max(1, -(-queries.count() // QUERIES))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    group = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int")
    every = lambda size: F.explode(F.sequence(F.lit(0), F.lit(size - 1)))
    asked = queries.withColumn("group", group).withColumn("shard", every(shards))
    held = vectors.withColumn("shard", shard).withColumn("group", every(groups))

    def run(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        return best_in_shard(q["vec_id"].tolist(), q["v"].tolist(), c["vec_id"].tolist(), c["v"].tolist(), k)

    found = (
        asked.groupBy("group", "shard")
        .cogroup(held.groupBy("group", "shard"))
        .applyInPandas(run, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
