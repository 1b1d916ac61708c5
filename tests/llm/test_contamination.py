"""Benchmark passages in made-up texts, against comparing every run of words."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from reelflow.llm import contamination
from reelflow.llm.phrase_index import PhraseIndex, suffix_order

DOCS = "doc_id long, text string, items string, spans int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def tokens(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain(docs, items, window):
    out = []
    for i, text in docs:
        doc, hit, names = tokens(text), set(), set()
        for item, phrase in items:
            p = tokens(phrase)
            for a in range(max(1, len(p) - window + 1) if p else 0):
                run = p[a : a + window]
                for b in range(len(doc) - len(run) + 1):
                    if doc[b : b + len(run)] == run:
                        hit.update(range(b, b + len(run)))
                        names.add(item)
        out.append((i, len(doc), sorted(hit), sorted(str(n) for n in names if n is not None)))
    return out


def prose(rng, n, letters="abcdefgh"):
    return " ".join(rng.choice(letters) for _ in range(n))


@pytest.mark.parametrize("window, sent", [(10, 2**24), (4, 2**24), (4, 40)])
def test_equals_comparing_every_run(spark, monkeypatch, window, sent):
    # A small bound on what is sent makes the items go in several turns.
    monkeypatch.setattr(contamination, "SENT", sent)
    rng = random.Random(window)
    items = [(n, prose(rng, rng.randint(1, 14), "abcde")) for n in range(12)]
    items += [(12, None), (13, "..."), (None, "Zu Zweit"), (3, "é Ü1 x"), (14, items[0][1]), items[1]]
    docs = [(i, prose(rng, rng.randint(0, 60), "abcdef")) for i in range(60)]
    docs += [(100 + i, f"Foo! {items[i][1].upper()}, bar {items[i][1]}") for i in range(12)]
    docs += [(200, None), (201, ""), (202, "a" * 5000), (203, "zu-zweit   É é ü1 X"), (204, "é Ü1. x\n" * 300), docs[70], docs[70]]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS)
    rows = contamination.find_passages(frame, spark.createDataFrame(items, "item_id long, text string"), window).collect()
    got = [(r["doc_id"], r["n_words"], [w for s in r["spans"] for w in range(s["start"], s["end"])], r["items"]) for r in rows]
    assert sorted(got) == sorted(plain(docs, items, window))


def test_no_documents_and_no_items(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 1)], DOCS)
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert contamination.find_passages(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in contamination.find_passages(docs, items.limit(0)).collect()] == [(1, 2, [], [])]


@pytest.mark.parametrize("numbers, size", [(2, 400), (9, 3000), (5000, 3000), (1, 300)])
def test_index_finds_every_occurrence(numbers, size):
    rng = np.random.default_rng(size)
    text = np.append(rng.integers(0, numbers + 1, size), 0)
    text[size // 2 : size // 2 + size // 4] = text[: size // 4]
    order = suffix_order(text)
    key = lambda i: (text[i : i + int(np.argmin(text[i:] > 0))].tolist(), i)
    assert order.tolist() == sorted(range(len(text)), key=key)
    starts = [i for i in range(size - 3) if (text[i : i + 3] > 0).all()][:200]
    phrases = np.unique(np.array([[0, *text[i : i + 3]] for i in starts] + [[0, 0, 0, 1], [numbers + 9] * 4]), axis=0)
    got = sorted(zip(*map(np.ndarray.tolist, PhraseIndex(text).find(phrases))))
    want = []
    for n, p in enumerate(phrases):
        p = p[p > 0]
        want += [(n, i) for i in range(size) if text[i : i + len(p)].tolist() == p.tolist()]
    assert got == want
