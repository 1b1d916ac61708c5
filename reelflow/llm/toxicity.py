"""Toxicity of texts from their nearest labelled examples by TF-IDF cosine.

The terms are words and the beginnings of words, so that inflected forms count
together; all that occur unevenly among toxic and other examples are kept, where
copies of a text count once.
The empty beginning, which all words share, is always among them: its frequency is
the length of the text, so that one harsh word in a long text weighs less.
Examples are stored in blocks, with the largest weight of every term in each
block.  For a text, the block maxima bound the cosine with any example of a
block; blocks are scored in falling order of that bound until it falls below the
k-th best.  The k nearest examples vote, weighted by their cosine, and a logistic
curve fitted on the examples' own leave-one-out votes turns votes into
probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import cut_lineage, slices, texts

# Labelled documents to learn from; of more, those with the smallest hash of their id are taken.
MOST_EXAMPLES = 16_384
# A term needs this many examples with different texts and this many standard deviations between the classes.
LEAST_EXAMPLES = 10
LEAST_DEVIATION = 8.0
PREFIXES = (4, 5, 6)
NEIGHBOURS = 15
BLOCK = 64
KNOWN_WORDS = 400_000
# Cosines this close count as equal.
ROUNDING = 1e-6

LETTERS = re.compile(r"[^\W\d_]+")


def terms(word: str) -> set[str]:
    """The words in a piece of text without white space, lower-cased, and their beginnings (marked by a star)."""
    found = LETTERS.findall(word.lower())
    return {"", *found, *(w[:n] + "*" for w in found for n in PREFIXES if len(w) >= n)}


def weigh(found, times, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Term numbers and their TF-IDF weights, scaled to length 1."""
    at = np.asarray(found, np.int64)
    w = (1 + np.log(np.asarray(times, np.float64))) * idf[at]
    return at, w / np.sqrt((w**2).sum())


@dataclass
class Model:
    """Examples as blocks of term weights with their maxima, and the calibration of votes."""

    numbers: dict[str, int]  # term -> number
    idf: np.ndarray
    found: list[np.ndarray]  # for each example the numbers of its terms, at least one; then all in one array
    weights: list[np.ndarray]  # their weights, likewise
    toxic: np.ndarray
    ids: np.ndarray
    prior: float
    slope: float = 1.0
    shift: float = 0.0

    def __post_init__(self) -> None:
        # Examples with the same strongest terms stand together, which keeps the block maxima tight.
        strongest = np.full((len(self.ids), 4), -1)
        for row, at, w in zip(strongest, self.found, self.weights):
            top = at[np.argsort(-w, kind="stable")[:4]]
            row[: len(top)] = top
        order = np.lexsort(strongest.T[::-1])
        self.toxic, self.ids = self.toxic[order], self.ids[order]
        sizes = np.array([len(self.found[i]) for i in order], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.found = np.concatenate([np.empty(0, np.int32), *(self.found[i] for i in order)]).astype(np.int32)
        self.weights = np.concatenate([np.empty(0, np.float32), *(self.weights[i] for i in order)]).astype(np.float32)
        self.maxima = np.zeros((len(self.idf), -(-len(order) // BLOCK)), np.float32)
        np.maximum.at(self.maxima, (self.found, np.repeat(np.arange(len(order)) // BLOCK, sizes)), self.weights)

    def nearest(self, at: np.ndarray, w: np.ndarray, leave: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the nearest examples; of equally near ones those in blocks with the higher bound, then by row."""
        bounds = w @ self.maxima[at]
        text = np.zeros(len(self.idf))
        text[at] = w
        rows, scores = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if len(rows) == NEIGHBOURS and bounds[block] < scores[-1] + ROUNDING:
                break
            own = np.arange(block * BLOCK, min((block + 1) * BLOCK, len(self.ids)))
            a, b = self.starts[own[0]], self.starts[own[-1] + 1]
            s = np.add.reduceat(self.weights[a:b] * text[self.found[a:b]], self.starts[own] - a)
            rows, scores = np.concatenate([rows, own[own != leave]]), np.concatenate([scores, s[own != leave]])
            top = np.lexsort((rows, -scores))[:NEIGHBOURS]
            rows, scores = rows[top], scores[top]
        return rows, scores

    def vote(self, rows: np.ndarray, scores: np.ndarray) -> float:
        """Weighted share of toxic neighbours; missing ones count as one neighbour at the prior."""
        return float(((self.toxic[rows] * scores).sum() + self.prior) / (scores.sum() + 1))

    def probability(self, vote: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * vote + self.shift, -30, 30))))

    def calibrate(self) -> None:
        """Fits slope and shift on the examples, each judged by the others."""
        votes = np.empty(len(self.ids))
        for i, (a, b) in enumerate(zip(self.starts, self.starts[1:])):
            votes[i] = self.vote(*self.nearest(self.found[a:b], self.weights[a:b].astype(float), i))
        x = np.column_stack([votes, np.ones(len(votes))])
        # One more example of either class at the extremes keeps the curve finite where the votes separate the classes.
        x, y = np.vstack([x, [[0, 1], [1, 1]]]), np.append(self.toxic, [0.0, 1.0])
        c = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ c, -30, 30)))
            penalty = np.diag([1e-2, 1e-4])
            c += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ c)
        self.slope, self.shift = c


class KnownTerms(dict):
    """For each piece of text without white space the numbers of the model's terms in it."""

    def __init__(self, numbers: dict[str, int]):
        super().__init__()
        self.numbers = numbers

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        found = self[word] = tuple(self.numbers[t] for t in terms(word) if t in self.numbers)
        return found

    def counts(self, text: str) -> Counter:
        """How often each term occurs in the text."""
        found = Counter()
        for word, n in Counter(text.split()).items():
            for i in self[word]:
                found[i] += n
        return found


def _term_counts(docs: DataFrame, numbers: dict[str, int]) -> DataFrame:
    """``doc_id`` with the numbers of its terms and how often each occurs."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = KnownTerms(numbers)
        for frame in frames:
            for some in slices(frame):
                found = [sorted(known.counts(t).items()) for t in some["text"]]
                yield pd.DataFrame(
                    {"doc_id": some["doc_id"], "terms": [[i for i, _ in f] for f in found], "counts": [[n for _, n in f] for f in found]}
                )

    return docs.mapInPandas(run, "doc_id long, terms array<int>, counts array<int>")


def select_terms(examples: DataFrame) -> dict[str, int]:
    """The terms that tell toxic examples from others, numbered; ``examples`` has text and toxic.

    Copies count as one example, a toxic one if any of them is: the words of a text
    are no more telling for being copied.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(frame["text"], frame["toxic"]):
                seen[toxic].update({"", *(t for w in set(text.split()) for t in terms(w))})
            yield pd.DataFrame([(t, k, n) for k, c in seen.items() for t, n in c.items()], columns=["term", "toxic", "n"])

    counts = (
        examples.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .mapInPandas(run, "term string, toxic int, n long")
        .groupBy("term")
        .agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good"))
    )
    # The empty term is in every example.
    whole = counts.filter("term = ''").first()
    if whole is None or not whole["bad"] or not whole["good"]:
        return {"": 0}
    bad, good = whole["bad"], whole["good"]
    share = (F.col("bad") + F.col("good") + 1) / (bad + good + 2)
    deviation = (F.col("bad") / bad - F.col("good") / good) / F.sqrt(share * (1 - share) * (1 / bad + 1 / good))
    best = (
        counts.filter(F.col("term") != "")
        .filter(F.col("bad") + F.col("good") >= LEAST_EXAMPLES)
        .withColumn("deviation", F.abs(deviation))
        .filter(F.col("deviation") >= LEAST_DEVIATION)
        .orderBy(F.desc("deviation"), "term")
        .collect()
    )
    return {"": 0, **{r["term"]: i for i, r in enumerate(best, 1)}}


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, toxicity ``score`` from 0 to 1 and ``evidence`` (ids of the nearest toxic examples) for every document.

    ``labels`` (doc_id, toxic) says which documents to learn from; null labels
    are left out.  Only the text counts for a score: null and empty texts and
    those without any known term get that of examples without one.  Without
    labels of both kinds every score is the share of toxic ones (0 without any).
    """
    docs = texts(docs)
    taught = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MOST_EXAMPLES)
    )
    examples = cut_lineage(docs.join(F.broadcast(taught), "doc_id").dropDuplicates(["doc_id"]))
    numbers = select_terms(examples)
    counted = cut_lineage(_term_counts(docs, numbers))
    df = {r["t"]: r["n"] for r in counted.select(F.explode("terms").alias("t")).groupBy("t").agg(F.count("*").alias("n")).collect()}
    n = counted.count()
    idf = np.array([np.log((n + 1) / (df.get(i, 0) + 1)) + 1 for i in range(len(numbers))], np.float64)
    # At most MOST_EXAMPLES short rows of term counts.
    rows = _term_counts(examples, numbers).join(F.broadcast(taught), "doc_id").orderBy("doc_id").toPandas()
    toxic = rows["toxic"].to_numpy(np.float64)
    known = rows["terms"].map(len).to_numpy() > 1
    plain = toxic[~known] if not known.all() else toxic
    weighed = [weigh(found, times, idf) for found, times in zip(rows["terms"][known], rows["counts"][known])]
    model = Model(numbers, idf, [at for at, _ in weighed], [w for _, w in weighed], toxic[known], rows["doc_id"].to_numpy()[known], float(plain.mean()) if len(plain) else 0.0)
    if len(model.toxic):
        model.calibrate()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for frame in frames:
            scores, evidence = [], []
            for found, times in zip(frame["terms"], frame["counts"]):
                if len(found) < 2 or not len(model.toxic):  # nothing but its length is known
                    scores.append(model.prior)
                    evidence.append([])
                    continue
                near, cosines = model.nearest(*weigh(found, times, model.idf))
                scores.append(model.probability(model.vote(near, cosines)))
                evidence.append(model.ids[near[model.toxic[near] == 1]][:3])
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": scores, "evidence": evidence})

    return counted.mapInPandas(run, "doc_id long, score double, evidence array<long>")
