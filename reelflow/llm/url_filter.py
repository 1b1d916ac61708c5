"""URL rules answered by a cascade of Bloom filters, exactly and without joins.

Rules name a host and the start of a path.  The keys of a page's address that a
rule could name are its host and every parent domain no longer than theirs, each with every start of
its path that has the length of some rule's path.  A Bloom filter alone would
take some keys for listed ones by chance.  But all keys of the corpus are known,
so a second filter lists those false positives, a third the listed keys that the
second takes by chance, and so on until no key is left over.  The first level
that does not hold a key decides: an even one says listed, an odd one not.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import cut_lineage

BITS_A_KEY = 10
HASHES = 4
# The filters travel to every task; a longer list needs to be split by host first.
MOST_FILTER_BYTES = 256 * 1024 * 1024


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest.substr(F.length(host) + 1, F.length(rest) + 1), r"^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def keys(host: Column, path: Column, path_lengths: list[int], most_labels: int) -> Column:
    """All rules with a host of at most ``most_labels`` labels that could fit the address, the longest first; of equally long ones that with the longer host."""
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.greatest(F.lit(1), F.size(labels) - (most_labels - 1)), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    starts = F.filter(
        F.array(*[F.when(F.length(path) >= n, path.substr(1, n)) for n in path_lengths]), lambda p: p.isNotNull()
    )
    pairs = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.struct(
        (-F.length(d) - F.length(p)).alias("a"), (-F.length(d)).alias("b"), F.concat(d, p).alias("key")
    ))))
    return F.transform(F.array_sort(pairs), lambda x: x["key"])


class Bloom:
    """One level: a bit array and the number of its bits."""

    def __init__(self, words: np.ndarray):
        self.words = words

    @staticmethod
    def size(n: int) -> int:
        return max(64, -(-n * BITS_A_KEY // 64) * 64)

    @staticmethod
    def places(hashes: np.ndarray, level: int, bits: int) -> np.ndarray:
        """Bit numbers of each key, one row for each hash function; every level has functions of its own."""
        h = hashes.astype(np.uint64)
        with np.errstate(over="ignore"):
            out = []
            for i in range(HASHES):
                x = (h + np.uint64(level * HASHES + i + 1) * np.uint64(0x9E3779B97F4A7C15)).astype(np.uint64)
                x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
                x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
                out.append((x ^ (x >> np.uint64(31))) % np.uint64(bits))
        return np.array(out)

    def holds(self, hashes: np.ndarray, level: int) -> np.ndarray:
        at = self.places(hashes, level, len(self.words) * 64)
        return ((self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=0)


def listed(levels: list[Bloom], hashes: np.ndarray) -> np.ndarray:
    """Whether each key is on the list that the cascade was built for; exact for the keys of its universe."""
    out = np.zeros(len(hashes), bool)
    left = np.arange(len(hashes))
    for level, bloom in enumerate(levels):
        inside = bloom.holds(hashes[left], level)
        out[left[~inside]] = level % 2 == 1
        left = left[inside]
    out[left] = len(levels) % 2 == 1
    return out


def _level(members: DataFrame, n: int, level: int) -> Bloom:
    """The filter of the ``key_hash`` column: bits set in every partition, joined word by word in Spark."""
    bits = Bloom.size(n)
    if bits > MOST_FILTER_BYTES * 8:
        raise ValueError(f"a filter for {n} keys exceeds {MOST_FILTER_BYTES} bytes")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = np.unique(Bloom.places(frame["key_hash"].to_numpy(), level, bits))
            word = (at >> np.uint64(6)).astype(np.int64)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            value = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), first) if len(at) else at
            yield pd.DataFrame({"word": word[first], "bits": value.view(np.int64)})

    found = members.mapInPandas(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    words = np.zeros(bits // 64, np.uint64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return Bloom(words)


def cascade(members: DataFrame, universe: DataFrame) -> list[Bloom]:
    """Filters that tell the ``key_hash`` values of ``members`` from all others of ``universe``."""
    levels: list[Bloom] = []
    inside, outside = members, universe.join(members, "key_hash", "left_anti")
    n = inside.count()
    while n:
        bloom = _level(inside, n, len(levels))
        levels.append(bloom)
        number, shared = len(levels) - 1, universe.sparkSession.sparkContext.broadcast(bloom)

        def taken(frames: Iterator[pd.DataFrame], number=number, shared=shared) -> Iterator[pd.DataFrame]:
            for frame in frames:
                yield frame[shared.value.holds(frame["key_hash"].to_numpy(), number)]

        # What this level takes by chance is what the next one lists.
        inside, outside = cut_lineage(outside.mapInPandas(taken, "key_hash long")), inside
        n = inside.count()
    return levels


def judge(pages: DataFrame, rules: list[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the fitting ``rule`` and the ``verdict`` for every page address.

    ``rules`` are (verdict, host, path).  A rule fits its host and all
    subdomains, if the path starts with the rule's; the longest one wins, and of
    equally long ones that with the longer host.  Addresses that no rule fits get
    the default verdict, null ones and those without a host among them.
    """
    spark = pages.sparkSession
    lengths = sorted({len(path) for _, _, path in rules}) or [0]
    most_labels = max((host.count(".") + 1 for _, host, _ in rules), default=1)
    verdicts = sorted({verdict for verdict, _, _ in rules})
    host, path = host_and_path(F.col("url"))
    addressed = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "keys", keys(F.col("host"), F.col("path"), lengths, most_labels)
    )
    universe = cut_lineage(addressed.select(F.explode("keys").alias("key")).select(F.xxhash64("key").alias("key_hash")).distinct())
    listing = spark.createDataFrame([(v, h + p) for v, h, p in rules], "verdict string, key string").select(
        "verdict", F.xxhash64("key").alias("key_hash")
    )
    found = spark.sparkContext.broadcast(
        {v: cascade(listing.filter(F.col("verdict") == v).select("key_hash").distinct(), universe) for v in verdicts}
    )

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            n = frame["keys"].map(len).to_numpy()
            row, hashes = np.repeat(np.arange(len(frame)), n), np.concatenate([np.empty(0, np.int64), *frame["hashes"]])
            rule, verdict = np.full(len(frame), None, object), np.full(len(frame), default, object)
            at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            best = np.full(len(frame), np.iinfo(np.int64).max)
            for name, levels in found.value.items():
                hit = listed(levels, hashes.astype(np.int64))
                for i, place in zip(row[hit], at[hit]):
                    if place < best[i]:
                        best[i], rule[i], verdict[i] = place, frame["keys"].iloc[i][place], name
            yield frame[["page_id", "host", "path"]].assign(rule=rule, verdict=verdict)

    hashed = addressed.withColumn("hashes", F.transform("keys", lambda k: F.xxhash64(k)))
    return hashed.mapInPandas(run, "page_id long, host string, path string, rule string, verdict string")
