"""Document fingerprints by one-permutation MinHash, made of DataFrame functions only.

Every run of five words is hashed once.  Part of the hash picks one of ``BINS``
bins, and each bin keeps its smallest hash.  A bin that stays empty borrows from
another one: a fixed sequence of trials, the same for all documents, leads each
bin to the first filled one (optimal densification).  Only the low eight bits of
each bin are stored, packed as two hexadecimal digits; two fingerprints agree in
a bin by chance once in 256, which the similarity estimate takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import let, texts

WORDS = 5
BINS = 128
# Trials of an empty bin by hashing; a bin that found none filled goes on in the order of one more hash over all bins.
TRIALS = 6


def shingle_hashes(text: Column) -> Column:
    """Sorted hashes of all runs of five lower-cased words; of the whole sequence, if it is shorter; none without words."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    # Each word is hashed once; a run is hashed from the hashes of its words.
    return let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.when(F.size(h) == 0, F.array().cast("array<bigint>"))
        .when(F.size(h) < WORDS, F.array(F.xxhash64(h)))
        .otherwise(
            F.sort_array(
                F.transform(
                    F.sequence(F.lit(0), F.size(h) - WORDS),
                    lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(WORDS)]),
                )
            )
        ),
    )


def _bin(h: Column) -> Column:
    """The bin of a hash: its top seven bits, rising with the hash."""
    return F.shiftright(h, 57) + BINS // 2


def _low(h: Column) -> Column:
    return h.bitwiseAND(F.lit(255))


def _trial(b: Column, j: int) -> Column:
    return F.pmod(F.xxhash64(b, F.lit(j)), F.lit(BINS)).cast("int")


def _hex(codes: Column) -> Column:
    """The low bytes of all bins in order, eight to a 64-bit number."""

    def word(i: Column) -> Column:
        out = F.lit(0).cast("long")
        for j in range(8):
            out = F.shiftleft(out, 8).bitwiseOR(_low(F.get(codes, i * 8 + j)))
        return F.lpad(F.lower(F.hex(out)), 16, "0")

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(BINS // 8 - 1)), word), "")


def fingerprint(text: Column) -> Column:
    """The packed fingerprint of a text, two hexadecimal digits for each bin; the empty string for a text without words."""

    def pack(smallest: Column) -> Column:
        return let(F.transform(smallest, lambda h: _bin(h).cast("int")), lambda bins: fill(smallest, bins))

    def fill(smallest: Column, bins: Column) -> Column:
        def borrow(b: Column) -> Column:
            tries = [F.get(smallest, F.array_position(bins, _trial(b, j)).cast("int") - 1) for j in range(TRIALS)]
            order = F.array_min(F.transform(smallest, lambda h: F.struct(F.xxhash64(b, _bin(h)).alias("o"), h.alias("h"))))
            return F.coalesce(*tries, order["h"])

        empty = F.array_except(F.sequence(F.lit(0), F.lit(BINS - 1)), bins)
        codes = F.concat(
            F.transform(smallest, lambda h: _bin(h) * 256 + _low(h)),
            F.transform(empty, lambda b: b * 256 + _low(borrow(b))),
        )
        return let(F.sort_array(codes), _hex)

    return let(
        shingle_hashes(text),
        lambda hashes: F.when(F.size(hashes) == 0, F.lit("")).otherwise(
            let(
                F.filter(hashes, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(hashes, i - 1)))),
                pack,
            )
        ),
    )


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of five-word runs that two fingerprinted texts have in common, from 0 to 1.

    Two texts without words are alike (1); one without words is unlike any other (0).
    """
    same = F.aggregate(
        F.sequence(F.lit(0), F.lit(BINS - 1)),
        F.lit(0),
        lambda n, i: n + (a.substr(2 * i + 1, F.lit(2)) == b.substr(2 * i + 1, F.lit(2))).cast("int"),
    )
    chance = 1 / 256
    return (
        F.when(a == b, 1.0)
        .when((a == "") | (b == ""), 0.0)
        .otherwise(F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance)))
    )


def fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row's whole text; a null text counts as empty, repeated rows stay."""
    return texts(docs, text).select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))
