"""Spelling variants in made-up texts, against comparing every word with every other."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from reelflow.llm import spelling

DOCS = "doc_id long, text string, word string, n int"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(docs, shortest, least, factor, every):
    seen = Counter()
    for i, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{i}:{run}".encode())
            if every and h % every == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            seen[run] += 1
    n = {w: k for w, k in seen.items() if k >= least and len(w) >= shortest}
    form, rows = {}, []
    for w in n:
        near = [v for v in n if one_edit(w, v)]
        best = min(near, key=lambda v: (-n[v], v), default=None)
        form[w] = best if near and n[best] >= factor * n[w] else None
        rows.append([w, form[w], w, n[w], len(near), n.get(form[w])])
    for row in rows:
        while form[row[2]]:
            row[2] = form[row[2]]
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("every, block", [(None, 2048), (7, 2048), (7, 3)])
def test_equals_comparing_every_pair(spark, monkeypatch, every, block):
    # A small bound splits the blocks into parts.
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "TASK_ROWS", 500)
    rng = random.Random(3)
    words = ["Straßenbau", "Étésétés", "étésétés", "aaaaaa", "aaaaaaa", "aaaaaaaa", "abcdefgh", "bacdefgh"]
    words += ["".join(rng.choice("abcde") for _ in range(rng.randint(5, 8))) for _ in range(60)]
    docs = []
    for i in range(150):
        text = []
        for _ in range(60):
            w = words[int(len(words) * rng.random() ** 4)]
            if rng.random() < 0.1:
                at = rng.randrange(len(w))
                w = w[:at] + rng.choice(["", "x", w[at] * 2]) + w[at + 1 :]
            text.append(w)
        docs.append((i, rng.choice([" ", "-", " 中", "1"]).join(text)))
    docs += [(900, None), (901, ""), (902, "z" * 5000 + " " + "z" * 4999), docs[0], docs[0]] + [(903, "z" * 5000)] * 6
    got = spelling.group_variants(spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS), shortest=5, least=3, factor=2, every=every)
    assert sorted(map(tuple, got.collect()), key=repr) == plain(docs, 5, 3, 2, every)


def test_no_documents(spark):
    assert spelling.group_variants(spark.createDataFrame([], DOCS)).count() == 0
