"""Spelling variants: words one edit away from a much more frequent one.

An edit adds, drops or replaces one letter, so it changes the letter counts of a
word by a squared distance of one or two.  NumPy products of blocks of letter
counts (Gram matrices) give all these distances at once; only close pairs in
adjacent lengths are compared letter by letter.

Blocks hold words that agree in half of the alphabet.  It is split into four
groups, and an edit touches two of them at most, so that two words one edit apart
agree in some two groups entirely.  Each pair of groups gives one set of blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations, repeat
from math import ceil, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import cut_lineage, portions, texts

# Distinct words that a Python worker gathers before it hands them to Spark.
HELD = 200_000
# Words of a block that are compared at once; larger blocks are compared part by part.
BLOCK = 2048
# Rows that are compared in one task, and those that enter one product.
TASK_ROWS = 50_000
PRODUCT = 256
# Columns of the letter counts; letters that share one only make the first filter weaker.
COLUMNS = 32
GROUPS = 4
# The pairs of groups in which two words can agree.
AGREED = list(combinations(range(GROUPS), 2))

# Latin-1 bytes of words: letters as they are (A-Z as a-z) and U+00C0 to U+00FF.
WORD_BYTES = bytes(c if c >= 0xC0 or chr(c).isascii() and chr(c).isalpha() else 32 for c in range(256)).lower()

# Odd numbers that turn letter counts into the name of a block, one column for each pair of groups.
_mix = np.random.default_rng(11).integers(1, 2**62, (COLUMNS, len(AGREED)), dtype=np.int64).astype(np.uint64) | np.uint64(1)
_mix *= np.array([[c % GROUPS in pair for pair in AGREED] for c in range(COLUMNS)], np.uint64)


def words(text: str) -> list[bytes]:
    """All runs of letters, in Latin-1."""
    return text.encode("latin-1", "replace").translate(WORD_BYTES).split()


def misspelt(found: list[bytes], doc_id, every: int) -> Iterator[tuple[bytes, bytes]]:
    """The words of a document from which a letter is taken, and what is left of them.

    The checksum of document and word decides, so that the choice is the same in every run.
    """
    start = crc32(b"" if pd.isna(doc_id) else b"%d" % doc_id)
    start = crc32(b":", start)
    utf8 = (w if w.isascii() else w.decode("latin-1").encode() for w in found)
    h = np.fromiter(map(crc32, utf8, repeat(start)), np.int64, len(found))
    for i in np.flatnonzero(h % every == 0).tolist():
        at = int(h[i]) % len(found[i])
        yield found[i], found[i][:at] + found[i][at + 1 :]


def word_counts(docs: DataFrame, shortest: int, least: int, every: int | None) -> DataFrame:
    """``word`` (Latin-1 bytes) and its occurrences ``n``, for words of at least ``shortest`` letters and ``least`` occurrences.

    With ``every``, about one in so many words of a document first loses a letter.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for frame in frames:
            for some in portions(frame):
                for doc_id, text in zip(some["doc_id"], some["text"]):
                    found = words(text)
                    seen.update(found)
                    if every:
                        for word, left in misspelt(found, doc_id, every):
                            seen[word] -= 1
                            seen[left] += 1
                    if len(seen) > HELD:
                        yield _long(seen, shortest)
                        seen.clear()
        yield _long(seen, shortest)

    counted = texts(docs).mapInPandas(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.filter(F.col("n") >= least)


def _long(seen: Counter[bytes], shortest: int) -> pd.DataFrame:
    rows = [(w, n) for w, n in seen.items() if len(w) >= shortest]
    return pd.DataFrame(rows, columns=["word", "n"]).astype({"n": "int64"})


def letter_counts(found: list[bytes]) -> np.ndarray:
    """One row for each word."""
    letters = np.frombuffer(b"".join(found), np.uint8).astype(np.int64) % COLUMNS
    row = np.repeat(np.arange(len(found)), list(map(len, found)))
    return np.bincount(row * COLUMNS + letters, minlength=len(found) * COLUMNS).reshape(-1, COLUMNS)


def in_blocks(counted: DataFrame) -> DataFrame:
    """Every word once in each set of blocks: ``agreed`` (its number), ``block``, ``word`` and ``n``."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            names = letter_counts(frame["word"].tolist()).astype(np.uint64) @ _mix
            for agreed in range(len(AGREED)):
                yield frame.assign(agreed=agreed, block=names[:, agreed].view(np.int64))

    return counted.mapInPandas(run, "agreed int, block long, word binary, n long")


def padded(found: list[bytes]) -> np.ndarray:
    """The letters of each word in a row, filled up with zeros."""
    return np.array(found).view(np.uint8).reshape(len(found), -1)


def close_pairs(found: list[bytes], reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs i < j < ``reach[i]`` of different words that one letter added, dropped or replaced makes equal."""
    counts = letter_counts(found).astype(np.float32)
    size, one = (counts**2).sum(1, keepdims=True), np.ones((len(found), 1), np.float32)
    # One product gives |a|^2 + |b|^2 - 2ab for all pairs.
    left, right = np.hstack([-2 * counts, size, one]), np.hstack([counts, one, size])
    ahead, back = padded(found), padded([w[::-1] for w in found])
    length = np.fromiter(map(len, found), np.int64, len(found))
    pairs = []
    for start in range(0, len(found), PRODUCT):
        stop = min(start + PRODUCT, len(found))
        i, j = np.stack(np.nonzero(left[start:stop] @ right[start : reach[stop - 1]].T <= 2)) + start
        fit = (j > i) & (j < reach[i])
        i, j = i[fit], j[fit]
        # Letters in common before the first difference, from either end.
        common = (ahead[i] != ahead[j]).argmax(1) + (back[i] != back[j]).argmax(1)
        fit = common >= np.maximum(length[i], length[j]) - 1
        pairs.append((i[fit], j[fit]))
    i, j = zip(*pairs)
    return np.concatenate(i), np.concatenate(j)


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """All pairs of words one edit apart in the cells of a task, from both sides.

    A pair counts only in the first set of blocks in which both words meet; cells
    that compare two parts of a block (``split``) leave out pairs within a part.
    """
    rows = rows.assign(size=rows["word"].str.len()).sort_values(["cell", "size"], ignore_index=True)
    # In the order of cells and lengths, a word is compared up to the end of the next length in its cell.
    cell = np.cumsum(np.diff(rows["cell"], prepend=rows["cell"][0]) != 0)
    order = cell * (rows["size"].max() + 2) + rows["size"].to_numpy()
    found = rows["word"].tolist()
    i, j = close_pairs(found, np.searchsorted(order, order + 1, side="right"))
    agreed, part, split = (rows[c].to_numpy() for c in ("agreed", "part", "split"))
    fit = ~split[i] | (part[i] != part[j])
    i, j = i[fit], j[fit]
    counts = letter_counts(found)
    same = (counts[i] == counts[j]).reshape(-1, COLUMNS // GROUPS, GROUPS).all(1)
    first = np.stack([same[:, a] & same[:, b] for a, b in AGREED], 1).argmax(1)
    i, j = i[first == agreed[i]], j[first == agreed[i]]
    i, j = np.concatenate([i, j]), np.concatenate([j, i])
    return pd.DataFrame({"word": rows["word"].to_numpy()[i], "near": rows["word"].to_numpy()[j], "n": rows["n"].to_numpy()[j]})


def near_words(counted: DataFrame) -> DataFrame:
    """Every pair of words one edit apart, from both sides: ``word``, ``near`` and the occurrences ``n`` of ``near``."""
    rows = cut_lineage(in_blocks(counted))
    sizes = rows.groupBy("agreed", "block").count().filter(F.col("count") > BLOCK)
    large = sizes.select("agreed", "block", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts"))
    # The parts of a large block meet in pairs, each pair in a cell of its own.
    parts = F.coalesce("parts", F.lit(1))
    cells = (
        rows.join(large, ["agreed", "block"], "left")
        .withColumn("part", F.pmod(F.xxhash64("word"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(
            F.xxhash64("agreed", "block", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
            "agreed", "part", "word", "n",
            F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        )
        .withColumn("split", F.col("low") < F.col("high"))
        .drop("low", "high")
    )
    tasks = rows.count() // TASK_ROWS + 1
    cells = cells.withColumn("task", F.pmod("cell", F.lit(tasks))).repartition(tasks, "task")
    return cells.groupBy("task").applyInPandas(_compare, "word binary, near binary, n long")


def roots(forms: DataFrame, largest: int, factor: int) -> DataFrame:
    """``word`` and the ``root`` that its ``form`` leads to.

    Each form is ``factor`` times as frequent as its word, so chains are short;
    every turn doubles the steps taken.
    """
    steps = log(max(largest, 2), factor) + 1
    at = forms.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log(steps, 2))):
        ahead = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        at = cut_lineage(at.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return at


def group_variants(docs: DataFrame, shortest: int = 6, least: int = 5, factor: int = 5, every: int | None = None) -> DataFrame:
    """Every word of the corpus with the more frequent spelling that it may be a variant of.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z as a-z,
    that have at least ``shortest`` letters and ``least`` occurrences.

    Columns: word, form (the most frequent word one edit away, ties going to the
    first by code points, if it occurs at least ``factor`` times as often; else
    null), root (where the forms lead in the end; the word itself without a form),
    n (occurrences), n_near (words one edit away), form_n (occurrences of form).

    Every row counts, repeated ones included; null and empty texts have no words.
    With ``every``, about one word in so many loses a letter before it is counted,
    chosen by document and word, to test how well variants are found.
    """
    counted = cut_lineage(word_counts(docs, shortest, least, every))
    text = lambda c: F.decode(c, "ISO-8859-1")
    best = F.min(F.struct((-F.col("n")).alias("n"), text("near").alias("form")))
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= factor * F.col("n")
    table = cut_lineage(
        counted.join(near, "word", "left").select(
            text("word").alias("word"),
            F.when(is_form, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, -F.col("best.n")).alias("form_n"),
        )
    )
    largest = table.agg(F.max("n")).first()[0] or 1
    ends = roots(table.filter("form IS NOT NULL"), largest, factor)
    return table.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
