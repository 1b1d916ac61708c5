"""Benchmark passages inside training texts, found through an index of each shard of the corpus.

Every run of ten words of a benchmark item is a phrase.  A task takes its
documents in shards of bounded size, indexes a shard's words as numbers and
searches all phrases in it backwards; what the occurrences cover is merged into
the spans to remove.  Words that no item has end a stretch, and stretches shorter
than the shortest phrase can hold none, so the index leaves both out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .phrase_index import PhraseIndex
from .rows import portions, texts

# Words of a phrase.
WINDOW = 10
# Characters of benchmark items that go to every task at once; more items are searched in several turns.
SENT = 2**24

# Bytes of words: letters (A-Z as a-z), digits and all that is not ASCII.
WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()

FOUND = "doc_id long, text string, n_words long, spans array<struct<start:int,end:int>>, items array<string>"


def words(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


class Phrases:
    """All runs of ``window`` words of the items (id, text), each with the items that have it."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.codes: dict[bytes, int] = {}
        owners = defaultdict(set)
        self.items = sorted({i for i, _ in items if i is not None})
        number = {item: n for n, item in enumerate(self.items)}
        for item, text in items:
            codes = [self.codes.setdefault(w, len(self.codes) + 1) for w in words(text)]
            for start in range(max(1, len(codes) - window + 1) if codes else 0):
                owners[tuple(codes[start : start + window])].add(number.get(item, -1))
        self.rows = np.array([(0,) * (window - len(p)) + p for p in owners], np.int64).reshape(-1, window)
        self.lengths = (self.rows > 0).sum(1)
        self.owners = [sorted(o - {-1}) for o in owners.values()]


def _ranges(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its stop."""
    n = stop - start
    return np.repeat(start - (np.cumsum(n) - n), n) + np.arange(n.sum())


def search_shard(shard: list[str], phrases: Phrases) -> Iterator[tuple[int, list[tuple[int, int]], set[int]]]:
    """For each text its number of words, the merged spans of words that phrases cover, and the numbers of their items."""
    found = [words(t) for t in shard]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    # A 0 after each text keeps phrases from reaching into the next one.
    all_words = chain.from_iterable(chain(w, (b"",)) for w in found)
    codes = np.fromiter(map(phrases.codes.get, all_words, repeat(0)), np.int64, int(sizes.sum()) + len(found))
    begin = np.cumsum(sizes + 1) - sizes - 1
    edges = np.flatnonzero(np.diff(codes > 0, prepend=False))
    start, stop = edges[::2], edges[1::2]
    enough = stop - start >= phrases.lengths.min(initial=1)
    places = _ranges(start[enough], stop[enough] + 1)
    spans, items = defaultdict(list), defaultdict(set)
    if len(places) and len(phrases.rows):
        phrase, at = PhraseIndex(codes[places]).find(phrases.rows)
        at = places[at]
        change = np.bincount(at, minlength=len(codes) + 1) - np.bincount(at + phrases.lengths[phrase], minlength=len(codes) + 1)
        edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
        inside = np.searchsorted(begin, edges[::2], side="right") - 1
        for doc, a, b in zip(inside.tolist(), (edges[::2] - begin[inside]).tolist(), (edges[1::2] - begin[inside]).tolist()):
            spans[doc].append((a, b))
        held = np.unique(np.stack([np.searchsorted(begin, at, side="right") - 1, phrase], 1), axis=0)
        for doc, p in held.tolist():
            items[doc].update(phrases.owners[p])
    for doc, n in enumerate(sizes.tolist()):
        yield n, spans[doc], items[doc]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``spans`` and ``items`` of every document.

    ``spans`` are the stretches of words (start, end; from 0, end excluded) that
    runs of ``window`` words of an item cover, ``items`` the ``item_id`` of all
    items that have such a run, as strings.  An item of fewer words is one run.
    One row per input row, repeated rows included.  Null and empty texts have no
    words; an item without an id covers words but is not listed.
    """
    asked = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("item")).filter("item IS NOT NULL").distinct()
    turns = (asked.agg(F.sum(F.length("item").cast("long"))).first()[0] or 0) // SENT + 1
    found = texts(docs).select("*", F.lit(0).cast("long").alias("n_words"), F.expr("CAST(array() AS array<struct<start:int,end:int>>)").alias("spans"), F.expr("CAST(array() AS array<string>)").alias("items"))
    for turn in range(turns):
        rows = asked.filter(F.pmod(F.xxhash64("item_id", "item"), F.lit(turns)) == turn).collect()
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases([tuple(r) for r in rows], window))
        found = found.mapInPandas(_searcher(phrases, last=turn == turns - 1), FOUND)
    return found.drop("text")


def _searcher(phrases, last: bool):
    """Adds what one broadcast set of phrases finds to the rows; the texts go on only if another turn follows."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = phrases.value.items
        for frame in frames:
            for some in portions(frame):
                rows = [
                    (n, merged([*((s["start"], s["end"]) for s in old), *spans]), sorted({*known, *(names[i] for i in items)}))
                    for old, known, (n, spans, items) in zip(some["spans"], some["items"], search_shard(some["text"].tolist(), phrases.value))
                ]
                n_words, spans, items = zip(*rows)
                yield pd.DataFrame(
                    {
                        "doc_id": some["doc_id"].to_numpy(),
                        "text": None if last else some["text"].to_numpy(),
                        "n_words": n_words,
                        "spans": [[{"start": a, "end": b} for a, b in s] for s in spans],
                        "items": items,
                    }
                )

    return run
