"""Removal of passages that occur more than once in a corpus, found by sliding spans of sentences.

From every sentence a span runs over the following ones until it has enough
words, and another one back over the earlier ones, so that spans within a
repeated passage cover it to both ends.  Spans are hashed and grouped over the whole corpus; of every span that
occurs several times all but the first occurrence (smallest document id, then
position) are repeats, and the sentences that a repeat covers are cut out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import slices, stored

# Words that a span must reach.
SPAN_WORDS = 25

# A sentence begins after a stop and white space, on a new line, and at a capital after white space: texts stitched
# together from others often lack the stop in between.
BREAK = re.compile(r"\s(?:(?<=[.!?]\s)|(?<=\n)|(?=[A-ZÀ-ÖØ-ÞΑ-ΩА-Я])|(?=\n))\s*")


def spans(text: str, least: int = SPAN_WORDS) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and 128-bit hash of the shortest runs of sentences from and up to each sentence that have ``least`` words.

    The end is where the next sentence begins.  Runs that the text is too short for are left out.
    """
    starts = [0, *(m.end() for m in BREAK.finditer(text))]
    if starts[-1] != len(text):
        starts.append(len(text))
    words = [0]
    for a, b in zip(starts, starts[1:]):
        words.append(words[-1] + len(text[a:b].split()))
    runs, last = set(), 0
    for first in range(len(starts) - 1):
        while last < len(words) and words[last] - words[first] < least:
            last += 1
        if last == len(words):
            break
        runs.add((starts[first], starts[last]))
    first = 0
    for last in range(1, len(starts)):
        while first + 1 < last and words[last] - words[first + 1] >= least:
            first += 1
        if words[last] - words[first] >= least:
            runs.add((starts[first], starts[last]))
    for start, end in sorted(runs):
        yield start, end, xxhash.xxh3_128_digest(text[start:end].strip().encode())


def without(text: str, ranges) -> str:
    """The text without the given ranges, which may overlap."""
    kept, at = [], 0
    for start, end in sorted(ranges):
        if start > at:
            kept.append(text[at:start])
        at = max(at, end)
    return "".join([*kept, text[at:]]).rstrip()


def repeated_ranges(docs: DataFrame, least: int = SPAN_WORDS) -> DataFrame:
    """``doc_id``, ``digest`` and the ``ranges`` (start, end) of each document that earlier text of the corpus repeats.

    ``docs`` has doc_id, digest (a hash of the text) and text.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for some in slices(frame):
                rows = [
                    (digest_of, doc_id, digest, start, end)
                    for doc_id, digest, text in zip(some["doc_id"], some["digest"], some["text"])
                    for start, end, digest_of in spans(text, least)
                ]
                yield pd.DataFrame(rows, columns=["span", "doc_id", "digest", "start", "end"]).astype({"doc_id": "Int64"})

    found = docs.mapInPandas(run, "span binary, doc_id long, digest int, start int, end int")
    place = F.struct("doc_id", "digest", "start")
    # Read back from a table, the join has a plain shuffle on both sides.  Only then can Spark split the partition of a
    # span that very many documents share; straight after the aggregation by span it could not.
    first = stored(found.groupBy("span").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    repeats = found.join(first, "span").filter(~place.eqNullSafe(F.col("first")))
    return repeats.groupBy("doc_id", "digest").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))


def remove_repeats(docs: DataFrame, least: int = SPAN_WORDS) -> DataFrame:
    """All rows and columns of ``docs`` with repeated passages cut out of ``text``.

    The first occurrence stays, so do passages shorter than ``least`` words.  A
    text without repeats stays as it is (null stays null); a whole copy of an
    earlier text with at least ``least`` words becomes empty.  Rows that
    repeat both id and text count as one document and stay equal.
    """

    @F.pandas_udf("string")
    def cut(text: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([t if r is None else without(t, [(x["start"], x["end"]) for x in r]) for t, r in zip(text, ranges)], dtype=object)

    # The row travels as one column, so that no column of the caller can clash with those made here.
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash(F.coalesce("text", F.lit(""))).alias("digest"),
    )
    plain = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.hash(F.coalesce("text", F.lit(""))).alias("digest"), F.coalesce("text", F.lit("")).alias("text")
    )
    ranges = repeated_ranges(plain, least).withColumnsRenamed({"doc_id": "cut_id", "digest": "cut_digest"})
    joined = rows.join(ranges, F.col("doc_id").eqNullSafe(F.col("cut_id")) & (F.col("digest") == F.col("cut_digest")), "left")
    return joined.withColumn("text", cut(F.col("row.text"), F.col("ranges"))).select(
        *[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]
    )
