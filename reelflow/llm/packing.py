"""Best-fit packing of tokenised documents into training sequences of a fixed length.

Documents are tokenised and cut into pieces of at most ``capacity`` tokens.  The
packing then works in bulk steps, from the longest pieces to the shortest: all
pieces of one length are matched at once with the smallest gaps that hold them
(the successor of the length among the sorted gaps), the pieces and the
sequences that compete for each other are paired by rank, the gaps shrink, and
the next length follows.  Pieces that no gap holds open new sequences.  The
result is that of best-fit decreasing over single pieces.

Pieces of equal length and gaps of equal size are interchangeable, so a sweep
only needs how many there are of each: at most ``capacity`` numbers for the
pieces, whatever the size of the corpus.  Ranking the pieces and putting them
into their places is done by Spark, partition by partition.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bpe import KNOWN, encoder
from .rows import cut_lineage, slices, texts

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, part int, nth long"


def token_pieces(docs: DataFrame, path: str, end_id: int = 0, capacity: int = 2048, known: int = KNOWN) -> DataFrame:
    """The pieces of every document: its token ids and a closing ``end_id``, cut every ``capacity`` tokens.

    ``part`` and ``nth`` number the pieces of each length within the partition
    that made them.  A null or empty text is one piece holding ``end_id`` alone;
    repeated rows are packed each for itself.  A worker remembers the ids of about
    ``known`` words: fewer take less memory and more time.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, part = encoder(path, known), TaskContext.get().partitionId()
        end, size = np.array([end_id], "<u4").tobytes(), 4 * capacity
        seen: dict[int, int] = defaultdict(int)
        for frame in frames:
            for some in slices(frame):
                rows = []
                for doc_id, text in zip(some["doc_id"], some["text"]):
                    ids = codes.encode(text) + end
                    for at in range(0, len(ids), size):
                        cut = ids[at : at + size]
                        length = len(cut) // 4
                        rows.append((doc_id, at // size, at // 4, length, zlib.crc32(cut), part, seen[length]))
                        seen[length] += 1
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    return texts(docs).mapInPandas(run, PIECES)


def sweep(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of every length, as runs (length, first rank, first sequence, pieces in each sequence, offset).

    A run places the pieces from its first rank on, up to the next run of the
    same length: so many side by side in each of consecutive sequences, the
    first one at the offset.
    """
    runs = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # size of the gap -> (first sequence, number of sequences)
    sizes: list[int] = []
    opened = 0

    def leave(size: int, first: int, n: int) -> None:
        if n and size:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, n = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[at]
            else:
                size, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = size // length
            full = min(n, left // each)
            if full:
                runs.append((length, rank, first, each, capacity - size))
                rank, left = rank + full * each, left - full * each
                leave(size - each * length, first, full)
            if full < n and left:  # fewer than one sequence could take
                runs.append((length, rank, first + full, left, capacity - size))
                leave(size - left * length, first + full, 1)
                full, left = full + 1, 0
            leave(size, first + full, n - full)
    return runs


def pack(docs: DataFrame, path: str, end_id: int = 0, capacity: int = 2048, known: int = KNOWN) -> DataFrame:
    """Every piece with its sequence and its offset there: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    The pieces of a sequence follow each other from 0 without gaps.  An empty
    table gives no rows.  ``known`` is that of ``token_pieces``.
    """
    spark = docs.sparkSession
    pieces = cut_lineage(token_pieces(docs, path, end_id, capacity, known))
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    # At most one row for each of the capacity lengths.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = sorted(sweep(counts, capacity))
    places = spark.sparkContext.broadcast(np.array(runs or [(0, 0, 0, 1, 0)], np.int64).T)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lengths, ranks, first, each, offsets = places.value
        keys = (lengths << 48) + ranks
        for frame in frames:
            length = frame["length"].to_numpy(np.int64)
            rank = (frame["before"] + frame["nth"]).to_numpy(np.int64)
            run = np.searchsorted(keys, (length << 48) + rank, side="right") - 1
            nth = rank - ranks[run]
            yield frame[["doc_id", "piece", "start", "length", "ids_crc32"]].assign(
                sequence_id=first[run] + nth // each[run], offset=offsets[run] + nth % each[run] * length
            )

    return pieces.join(before, ["length", "part"]).mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
