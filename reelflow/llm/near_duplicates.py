"""Near-duplicate documents by the Jaccard similarity of their five-word shingles.

Each document keeps the ``SKETCH`` smallest hashes of its shingle set, all from
one hash function.  Lists of the documents that hold a retained value lead to
pairs with overlapping sketches; the smallest values of both sketches together
are a sample of the union and estimate the similarity; pairs that may reach the
threshold are confirmed on the full sets.

Documents with equal sets are one class from the start.  Two similar classes
share many retained values, so each may leave out those that are most common in
the corpus and still meets the other in a list.  In a list, all classes are first
compared with one central member only; those found similar form a component.
Where a list still spans several components, its members are compared block by
block within tasks, which return only the links that join components.  No step
puts out all pairs of a group or gathers a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import Forest, components
from .rows import cut_lineage, slices, texts

WORDS = 5
SKETCH = 64
# Chance that a similar pair's sketches agree less than assumed.
MISS = 1e-9
# Members of a list in a block; a task compares two blocks at a time.
BLOCK = 4096
# Members and shingles that are compared at once within a task, which bounds its memory.
ROWS = 1024
COLUMNS = 2048
KNOWN_WORDS = 400_000
# Document ids that are sent to every task; above it documents and ids are joined by a shuffle.
SENT_IDS = 1_000_000


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_words = WordHashes()


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; of the whole sequence, if it is shorter; none without words.

    Words are what stands between ASCII white space, with A-Z lower-cased.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    n = min(WORDS, len(words))
    h = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    out = np.full(len(h) - n + 1, n, np.uint64)
    for i in range(n):
        out = (out ^ h[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(out ^ (out >> np.uint64(32)))


def least_overlap(similarity: int) -> int:
    """Values that the sketches of two documents at the threshold share at least, but for a chance of ``MISS``."""
    p, total = similarity / 100, 0.0
    for n in range(SKETCH + 1):
        total += comb(SKETCH, n) * p**n * (1 - p) ** (SKETCH - n)
        if total > MISS:
            return max(1, n)
    return SKETCH


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit digest ``set_id`` of the shingle set and its smallest hashes ``sketch``."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for some in slices(frame):
                sets = [shingles(t) for t in some["text"]]
                yield pd.DataFrame(
                    {
                        "doc_id": some["doc_id"].to_numpy(),
                        "n_shingles": [len(s) for s in sets],
                        "set_id": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                        "sketch": [s[:SKETCH].view(np.int64) for s in sets],
                    }
                )

    return docs.mapInPandas(run, "doc_id long, n_shingles long, set_id binary, sketch array<long>")


def shared_values(classes: DataFrame, similarity: int) -> DataFrame:
    """Inverted lists: ``value`` and the ``doc_id`` of the classes that need to be found by it, with how many values each has in common with others (``shared``).

    Of its values a class takes the rarest, as many as guarantee that it meets
    every similar class in one of them; values of one class alone lead nowhere.
    """
    least = least_overlap(similarity)
    # Up to this size the sketches of both hold their whole sets, and the overlap follows from the similarity.
    whole = SKETCH * similarity // 100
    needed = F.when(F.col("n") <= whole, F.ceil(F.col("n") * similarity / 100)).otherwise(least)
    held = classes.select("doc_id", F.size("sketch").alias("n"), F.explode("sketch").alias("value"))
    common = held.groupBy("value").agg(F.count("*").alias("df")).filter("df > 1")
    mine = held.join(common, "value").groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("df", "value"))).alias("v"))
    take = F.col("n") - needed + 1 - (F.col("n") - F.size("v"))
    return (
        mine.withColumn("take", take.cast("int"))
        .filter("take > 0")
        .select("doc_id", F.size("v").alias("shared"), F.explode(F.slice("v", 1, F.col("take"))).alias("v"))
        .select(F.col("v.value").alias("value"), "doc_id", "shared")
    )


class Verifier:
    """Confirms pairs of classes: an estimate from both sketches first, then the similarity of the full sets."""

    def __init__(self, docs: DataFrame, classes: DataFrame, needed: DataFrame, similarity: int):
        self.similarity = similarity
        self.sketches = classes.select("doc_id", "sketch")
        if needed.count() <= SENT_IDS:
            needed = F.broadcast(needed)

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for some in slices(frame):
                    yield pd.DataFrame({"doc_id": some["doc_id"], "whole": [shingles(t).tobytes() for t in some["text"]]})

        self.sets = cut_lineage(docs.join(needed, "doc_id", "left_semi").mapInPandas(run, "doc_id long, whole binary").dropDuplicates(["doc_id"]))

    def _both(self, pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(table.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return pairs

    def __call__(self, pairs: DataFrame) -> DataFrame:
        least, similarity = least_overlap(self.similarity), self.similarity
        union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
        likely = self._both(pairs, self.sketches, "sketch").filter(
            F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
            >= F.when(F.size(union) == SKETCH, least).otherwise(F.size(union) * similarity / 100)
        )

        @F.pandas_udf("boolean")
        def similar(a: pd.Series, b: pd.Series) -> pd.Series:
            out = []
            for x, y in zip(a, b):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                out.append(100 * both >= similarity * (len(x) + len(y) - both))
            return pd.Series(out, dtype=bool)

        full = self._both(likely.select("a", "b"), self.sets, "whole")
        return full.filter(similar("whole_a", "whole_b")).select("a", "b")


def similar_in_block(cell: pd.DataFrame, similarity: int) -> pd.DataFrame:
    """Links (a, b) that join different components of the classes in ``cell``: a spanning forest of all similar pairs.

    ``cell`` has doc_id, component, the number of the ``block`` and the ``whole``
    set.  Of two blocks only pairs across them are compared, as each also meets itself.
    """
    forest = Forest()
    ids, component, block = (cell[c].to_numpy() for c in ("doc_id", "component", "block"))
    sets = [np.frombuffer(w, np.uint64) for w in cell["whole"]]
    sizes = np.array([len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    # Only shingles of several members count for an intersection; they are numbered anew.
    number = np.cumsum(times > 1) - 1
    row, column = row[times[column] > 1], number[column[times[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    # The largest component is not compared with itself.
    names, count = np.unique(component, return_counts=True)
    others = np.flatnonzero(component != names[count.argmax()])
    out = []
    for few in np.split(others, range(ROWS, len(others), ROWS)):
        both = np.zeros((len(few), len(sets)), np.float32)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            lo, hi = np.searchsorted(column, [start, start + COLUMNS])
            held = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - start)), np.float32)
            held[row[lo:hi], column[lo:hi] - start] = 1
            both += held[few] @ held.T
        alike = 100 * both >= similarity * (sizes[few][:, None] + sizes[None, :] - both)
        if block.min() != block.max():
            alike &= block[few][:, None] != block[None, :]
        for i, j in zip(*np.nonzero(alike)):
            if forest.join(component[few[i]], component[j]):
                out.append((ids[few[i]], ids[j]))
    return pd.DataFrame(out, columns=["a", "b"], dtype="int64")


def compare_blocks(left: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links between different components within the lists ``left`` (value, doc_id, component)."""
    mark = F.xxhash64("doc_id")
    lists = left.groupBy("value").agg(F.count("*").alias("n"), F.bit_xor(mark).alias("x"), F.sum(F.shiftright(mark, 24)).alias("y"))
    # Lists of the same members lead to the same links.
    lists = lists.groupBy("n", "x", "y").agg(F.min("value").alias("value")).select("value", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    cells = (
        left.join(lists, "value")
        .withColumn("block", F.pmod(mark, F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("value", F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"), "doc_id", "component", "block")
    )
    return cells.join(sets, "doc_id").groupBy("value", "p", "q").applyInPandas(
        lambda cell: similar_in_block(cell, similarity), "a long, b long"
    )


def links(docs: DataFrame, classes: DataFrame, similarity: int) -> DataFrame:
    """``node`` and ``component`` of all classes that hang together with a smaller one."""
    lists = cut_lineage(shared_values(classes, similarity))
    verify = Verifier(docs, classes, lists.select("doc_id").distinct(), similarity)
    # The most central member has the fewest values of its own.
    central = F.struct(-F.col("shared"), F.xxhash64("doc_id"), "doc_id")
    centres = lists.groupBy("value").agg(F.min(central)["doc_id"].alias("centre"), F.count("*").alias("n")).filter("n > 1").drop("n")
    pairs = lists.join(centres, "value").filter("doc_id <> centre")
    pairs = pairs.select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()
    near = cut_lineage(components(verify(pairs)))
    labelled = lists.join(near, lists["doc_id"] == near["node"], "left").select("value", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    # Lists whose members all hang together already have nothing left to compare.
    spread = labelled.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    more = compare_blocks(labelled.join(spread.select("value"), "value"), verify.sets, similarity)
    # A component found so far is one link for each further member.
    return cut_lineage(components(near.select(F.col("component").alias("a"), F.col("node").alias("b")).union(more)))


def near_duplicates(docs: DataFrame, similarity: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked if their shingle sets have at least ``similarity``
    percent of their union in common; a component is named by its smallest id,
    whose document is the one to keep.  Documents without words (null or empty
    texts) are linked with nothing.  Rows must differ by id; rows that repeat id
    and text give equal results.
    """
    docs = texts(docs)
    made = cut_lineage(sketches(docs))
    worded = made.filter("n_shingles > 0")
    classes = cut_lineage(worded.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")))
    nodes = links(docs, classes, similarity)
    named = classes.select("set_id", "doc_id").join(nodes, F.col("doc_id") == F.col("node"), "left").select(
        "set_id", F.coalesce("component", "doc_id").alias("component")
    )
    # Only classes with several documents or in a larger component need a look-up; most documents are alone.
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (
        made.select("doc_id", "n_shingles", "set_id")
        .join(named, "set_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
