"""Token counts of whole texts without keeping any token ids.

A text is a sequence of pre-tokens, across whose borders no token reaches.  The
tokenizer counts the pieces of each distinct pre-token of the corpus once; a
document's count is the sum over its pre-tokens, times how often each occurs.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .rows import BATCH_ROWS, stored, texts

# The most frequent pre-tokens, which every task looks up by itself: a bound on what is collected and broadcast.
COMMON = 250_000
# Distinct pre-tokens that a Python worker gathers before it hands them to Spark, which adds them up within the task.
HELD = 100_000

FREQUENCIES = pa.schema(
    [("doc_id", pa.int64()), ("digest", pa.int64()), ("word", pa.string()), ("n", pa.int64()), ("n_bytes", pa.int64()), ("copies", pa.int64())]
)

LONG_SPACE = re.compile(r"\s\s")
PRE_TOKENS = re.compile(r"\s*\S+|\s+")


def pre_tokens(text: str) -> list[str]:
    """The text cut before white space that follows other characters.

    Byte-level tokenizers split there first, so each part can be counted alone.
    """
    if LONG_SPACE.search(text):
        return PRE_TOKENS.findall(text)
    first, *rest = text.split(" ")
    return [first, *[" " + w for w in rest]] if first else [" " + w for w in rest]


def rows_of(batch: pa.RecordBatch) -> Iterator[dict[str, list]]:
    """The columns of a batch as Python values, for a bounded number of rows at a time."""
    for start in range(0, batch.num_rows, BATCH_ROWS):
        yield batch.slice(start, BATCH_ROWS).to_pydict()


def piece_counts(docs: DataFrame, path: str) -> DataFrame:
    """Every distinct pre-token of the corpus with its occurrences ``n`` and the number of its ``pieces``."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = lambda: pa.RecordBatch.from_pydict({"word": pa.array(seen, pa.string()), "n": pa.array(seen.values(), pa.int64())})
        for batch in batches:
            seen: Counter[str] = Counter()
            for some in rows_of(batch):
                for text in some["text"]:
                    seen.update(pre_tokens(text))
                    if len(seen) > HELD:
                        yield gathered()
                        seen.clear()
            yield gathered()

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(path)
        for frame in frames:
            found = tokenizer.encode_batch_fast(frame["word"].tolist(), add_special_tokens=False)
            yield frame.assign(pieces=[len(x) for x in found])

    distinct = docs.select("text").mapInArrow(words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return distinct.mapInPandas(count, "word string, n long, pieces long")


def _tokenizer(path: str) -> Tokenizer:
    # Spark already runs a task on every core; threads of the tokenizer would only hold memory of their own.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _most_common(pieces: DataFrame) -> dict[str, int]:
    """Pieces of the most frequent pre-tokens, ``COMMON`` at most: all from the lowest frequency on that keeps the bound."""
    step = F.floor(8 * F.log2("n"))
    least, total = None, 0
    for row in pieces.groupBy(step.alias("step")).agg(F.count("*").alias("n")).orderBy(F.desc("step")).collect():
        total += row["n"]
        if total > COMMON:
            break
        least = row["step"]
    if least is None:
        return {}
    return dict(pieces.filter(step >= least).select("word", "pieces").toPandas().itertuples(index=False, name=None))


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every document's whole text, as the byte-level tokenizer in ``path`` counts them.

    A null text counts as empty: no bytes and no tokens.  Rows that repeat both
    id and text give one row; rows that repeat the id with another text one each.
    """
    docs = texts(docs)
    pieces = stored(piece_counts(docs, path))
    common = docs.sparkSession.sparkContext.broadcast(_most_common(pieces))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = common.value
        for batch in batches:
            for some in rows_of(batch):
                rows = []
                for doc_id, text, digest in zip(some["doc_id"], some["text"], some["digest"]):
                    total = 0
                    for word, n in Counter(pre_tokens(text)).items():
                        if word in known:
                            total += n * known[word]
                        else:
                            rows.append((doc_id, digest, word, n, 0, 0))
                    rows.append((doc_id, digest, f"sum {doc_id}", total, len(text.encode()), 1))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), FREQUENCIES.types)], schema=FREQUENCIES)

    # One more row for each document carries the tokens of its common pre-tokens and its size.  Its word is
    # no pre-token, as white space follows a letter, and differs by document, so that the join spreads it.
    rows = docs.withColumn("digest", F.xxhash64("text")).mapInArrow(
        frequencies, "doc_id long, digest long, word string, n long, n_bytes long, copies long"
    )
    return (
        rows.join(pieces.select("word", "pieces"), "word", "left")
        .groupBy("doc_id", "digest")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.sum(F.col("n") * F.coalesce("pieces", F.lit(1))).alias("tokens"),
            F.sum("copies").alias("copies"),
        )
        .select("doc_id", "n_bytes", F.expr("tokens DIV copies").alias("n_tokens"))
    )
