"""The corpus operators on small made-up tables, odd rows included, each against a plain computation."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelflow.llm import (
    bpe, fingerprints, html_text, near_duplicates, packing, passages, token_counts, toxicity, url_filter, vector_search,
)
from reelflow.llm.queries import BYTE_BPE, URL_RULES, WORD_BPE
from reelflow.llm.rows import tokenizer_path

DOCS = "doc_id long, text string, n_chars long, start int, value string"
WORDS = [a + b for a in ("lo", "ka", "mi", "tu", "re", "so") for b in ("na", "pel", "rist", "va", "do", "quen")]


def sentence(seed: int, words: int = 9) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words)).capitalize() + "."


def prose(seed: int, sentences: int = 8) -> str:
    return " ".join(sentence(1000 * seed + i) for i in range(sentences))


# Made-up texts with everything that tends to break a tokenizer or a splitter.
ODD = [
    None, "", " ", "\n\n", "a", "Don't  stop it's 12345 <|endoftext|>x", "é İ ΣΑΣ \x1c \x00 中文 \U0001f44d\U0001f3fd",
    "x" * 5000, "word " * 3000, "  lead and trail \t\n", "a\r\n b   c\n\n\nd ", prose(1), prose(1),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, len(t or ""), 0, "x") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[-1]], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_token_counts_equal_the_tokenizer(docs, no_docs):
    path = tokenizer_path(BYTE_BPE)
    tokenizer = Tokenizer.from_file(path)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, path).collect()}
    want = {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(ODD)}
    assert got == want
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_encoding_and_decoding_equal_the_tokenizer(docs, no_docs):
    path = tokenizer_path(WORD_BPE)
    tokenizer = Tokenizer.from_file(path)
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    assert len(rows) == len(ODD) + 1
    for r in rows:
        want = tokenizer.encode(ODD[r["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == want
        assert r["decoded"] == tokenizer.decode(want, skip_special_tokens=False)
    for r in bpe.encoded_digests(docs, path).collect():
        want = tokenizer.encode(ODD[r["doc_id"]] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(want, skip_special_tokens=False)
        assert r["n_tokens"] == len(want)
        assert r["ids_sha256"] == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()
    assert bpe.encoded_digests(no_docs, path).count() == 0


def test_encoding_takes_any_number_of_special_strings():
    path = tokenizer_path(WORD_BPE)
    text = "a b<|endoftext|> <|startoftext|>" * 50_000
    assert np.frombuffer(bpe.Encoder(path).encode(text), "<u4").tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_encoding_remembers_no_more_words_than_asked():
    path = tokenizer_path(WORD_BPE)
    codes, text = bpe.Encoder(path, known=5), " ".join([*WORDS, *WORDS])
    assert np.frombuffer(codes.encode(text), "<u4").tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert max(map(len, (codes.words, codes.words.before, codes.parts, codes.parts.before))) == 5


def test_packing_is_gapless_and_as_short_as_best_fit(docs, no_docs):
    path = tokenizer_path(WORD_BPE)
    rows = packing.pack(docs, path, capacity=256).collect()
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in places.values():
        ends = list(itertools.accumulate(n for _, n in sorted(pieces)))
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
    gaps: list[int] = []
    for n in sorted((r["length"] for r in rows), reverse=True):  # best-fit decreasing, piece by piece
        fit = min((g for g in gaps if g >= n), default=None)
        if fit is not None:
            gaps.remove(fit)
        gaps.append((256 if fit is None else fit) - n)
    assert len(places) == len(gaps)
    assert packing.pack(no_docs, path).count() == 0


def test_fingerprints_estimate_the_shared_share(spark, docs, no_docs):
    prints = [(r["doc_id"], r["fingerprint"]) for r in fingerprints.fingerprints(docs).collect()]
    assert len({p for i, p in prints if ODD[i] == prose(1)}) == 1
    text = [sentence(i, 40) for i in range(20)]
    for kept in (0, 10, 18, 20):
        other = text[:kept] + [sentence(100 + i, 40) for i in range(20 - kept)]
        pair = spark.createDataFrame([(" ".join(text), " ".join(other))], "a string, b string")
        got = pair.select(fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))).first()[0]
        assert abs(got - kept / (40 - kept)) < 0.15
    assert fingerprints.fingerprints(no_docs).count() == 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(300)]
    # Made-up odd vectors: null, a null component, not finite, too short, and ties.
    rows += [(400, None), (401, [1.0, None]), (402, [float("nan")] * 8), (403, [float("inf")] * 8), (404, [9.0]), (405, rows[7][1]), (405, rows[7][1])]
    vectors = vector_search.quantise(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    whole = {r["vec_id"]: np.pad(r["v"], (0, 8 - len(r["v"]))) for r in vectors.collect()}
    assert not {400, 401, 402, 403} & set(whole)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in vector_search.search(vectors.filter("vec_id % 50 = 0"), vectors).collect()}
    want = {}
    for q in [i for i in whole if i % 50 == 0]:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, n): (i, -s) for n, (s, i) in enumerate(best, 1)}
    assert got == want
    assert vector_search.search(vectors.limit(0), vectors).count() == 0


def test_url_verdicts_equal_trying_every_rule(spark):
    rng = random.Random(4)
    labels, starts = ["com", "net", "a", "b", "example"], ["/", "/x/", "/x/y", "/é"]
    domain = lambda: ".".join(rng.choice(labels) for _ in range(rng.randint(1, 4)))
    rules = list({(h, p): (rng.choice(["allow", "block"]), h, p) for h, p in ((domain(), rng.choice(starts)) for _ in range(40))}.values())
    urls = [f"http://{domain()}{rng.choice(['', *starts])}{rng.choice(['', 'z', '?q=/x/'])}" for _ in range(400)]
    urls += [None, "", "a.com/x/", "http://" + "a." * 100_000 + "COM/x/y"]
    rows = url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert len(rows) == len(urls)
    for r in rows:
        fits = [
            (len(h + p), len(h), h + p, v) for v, h, p in rules
            if (r["host"] == h or r["host"].endswith("." + h)) and r["path"].startswith(p)
        ]
        *_, rule, verdict = max(fits, default=(None, "allow"))
        assert (r["rule"], r["verdict"]) == (rule, verdict), urls[r["page_id"]][:80]


def test_the_longest_url_rule_wins(spark):
    cases = {
        "http://WWW.Example.com/en/1?x": ("www.example.com/en/", "allow"), "https://m.example.com/en/": ("example.com/en/", "block"),
        "http://example.com/EN/": ("com/", "allow"), "http://a.net/es/x": ("net/es/", "block"), "http://a.net/de/": (None, "allow"),
        "http://com": (None, "allow"), "http://xcom/": (None, "allow"), "no address": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, rule string")
    rows = url_filter.judge(pages, URL_RULES).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in rows] == list(cases.values())
    assert url_filter.judge(pages.limit(0), URL_RULES).count() == 0


def test_a_cascade_knows_every_key_of_its_universe(spark):
    universe = spark.range(20_000).select(F.xxhash64("id").alias("key_hash"))
    members = spark.range(0, 20_000, 7).select(F.xxhash64("id").alias("key_hash"))
    levels = url_filter.cascade(members, universe)
    keys = np.array([r[0] for r in universe.collect()])
    assert set(keys[url_filter.listed(levels, keys)]) == {r[0] for r in members.collect()}


def test_repeated_passages_stay_once(spark, docs, no_docs):
    passage = " ".join(sentence(i) for i in range(70, 77))
    texts = [prose(11), prose(12) + "\n" + passage + "\n" + prose(13), prose(14), prose(15) + " " + passage, passage, None, ""]
    rows = spark.createDataFrame([(i, t, 0, 0, "x") for i, t in enumerate(texts)], DOCS)
    got = {r["doc_id"]: r["text"] for r in passages.remove_repeats(rows).collect()}
    assert got == {**dict(enumerate(texts)), 3: prose(15), 4: ""}
    assert passages.remove_repeats(docs).columns == docs.columns and passages.remove_repeats(docs).count() == len(ODD) + 1
    assert passages.remove_repeats(no_docs).count() == 0


def test_repeated_passages_go_to_their_last_sentence(spark):
    passage = " ".join(sentence(80 + i, n) for i, n in enumerate((30, 6, 5, 4)))  # the last three are too short for a span
    texts = [f"{prose(21)}\n{passage}\n{prose(22)}", f"{prose(23)}\n{passage}\n{prose(24)}"]
    rows = spark.createDataFrame([(i, t, 0, 0, "x") for i, t in enumerate(texts)], DOCS)
    got = {r["doc_id"]: r["text"] for r in passages.remove_repeats(rows).collect()}
    assert got == {0: texts[0], 1: f"{prose(23)}\n{prose(24)}"}


def test_a_passage_of_most_documents_is_split_over_tasks(spark):
    passage = " ".join(sentence(i) for i in range(70, 74))
    rows = spark.createDataFrame([(i, i, f"{prose(100 + i, 4)}\n{passage}") for i in range(3000)], "doc_id long, digest int, text string")
    small = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    }
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        ranges = passages.repeated_ranges(rows.repartition(16))
        assert {r["doc_id"] for r in ranges.collect()} == set(range(1, 3000))
        assert "skew=true" in ranges._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_near_duplicates_equal_all_pairs(spark, docs, no_docs):
    rng = random.Random(3)
    texts = [prose(i % 4, 30) for i in range(60)]
    for i, t in enumerate(texts):  # edited copies on both sides of the threshold
        words = t.split()
        for _ in range(rng.choice([0, 1, 2, 4, 8])):
            words[rng.randrange(len(words))] = f"edit{rng.random()}"
        texts[i] = " ".join(words)
    texts += [prose(50), prose(50).upper(), "one two", "One  two", "", None]
    rows = spark.createDataFrame([(i, t, 0, 0, "x") for i, t in enumerate(texts)], DOCS)
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    component = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = sorted((component[a], component[b]), reverse=True)
            component = [new if c == old else c for c in component]
    got = near_duplicates.near_duplicates(rows, similarity=85).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"], r["kept"]) for r in got] == [(len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, component))]
    assert near_duplicates.near_duplicates(docs).count() == len(ODD) + 1
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_page_text_is_the_article(spark):
    menu = "<nav><ul><li><a href=/a>Menu {0}</a></ul></nav><div class='ad box'>Buy {0}</div><div><a>Follow</a> <a>us {0}</a></div>"
    page = "<html><head><title>T</title><script>if (a<b) '</p>'</script></head><body>" + menu + "<article><h1>Head {0}</h1><p>One &amp; <b>two\n  {0}<p>Three<br></article><footer>&copy;</footer>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(12)]
    # Made-up odd pages: without html, without tags, cut off, and without an article on a host with a template.
    rows += [(20, "http://b/", None), (21, None, "plain  text"), (22, "http://b/", "<p>cut <!-- off"), (23, "http://a.example/x", menu.format(9) + "<div><p>Text</p></div>")]
    got = {r["page_id"]: r["text"] for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {i: f"Head {i}\nOne & two {i}\nThree" for i in range(12)}
    assert got == {**want, 20: "", 21: "plain text", 22: "cut", 23: "Text"}


def page_texts(spark, pages):
    """Main texts of (url, html) pairs, in their order."""
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r["text"] for r in html_text.extract(rows).orderBy("page_id").collect()]


def test_lists_of_sources_are_no_menus(spark):
    menu = "<nav><ul><li><a>Home {0}</a></li></ul></nav>"
    sources = "<p>Text {0}</p><ul><li><a>Source {0}</a></li></ul>"
    for tag in ("article", "div"):
        pages = [("http://a/", f"{menu}<{tag}>{sources if i < 6 or tag == 'article' else '<p>Text {0}</p>'}</{tag}>".format(i)) for i in range(12)]
        assert page_texts(spark, pages)[:6] == [f"Text {i}\nSource {i}" for i in range(6)]


def test_copies_of_a_page_are_no_template(spark):
    copy = "<div><p>Often copied</p></div>"
    for url in ("http://a/{}", None):
        pages = [(url and url.format(i), copy if i < 15 else f"<div><p>Text {i}</p></div>") for i in range(20)]
        assert page_texts(spark, pages) == ["Often copied"] * 15 + [f"Text {i}" for i in range(15, 20)]


def test_names_do_not_remove_the_text(spark):
    pages = [
        '<body class="page has-sidebar search"><div class="content with-sidebar"><p>Text</p></div><div class="sidebar">Ad</div></body>',
        '<div class="widget"><p>A longer text</p></div><div class="cookie">Notice</div>',
        '<article><p>Text</p><div class="related-work">Earlier work</div><section id="comment-on-the-law">The law</section></article>',
    ]
    assert page_texts(spark, [("http://a/", p) for p in pages]) == ["Text", "A longer text", "Text\nEarlier work\nThe law"]


def test_toxicity_on_held_out_texts(spark, no_docs):
    # Made-up harsh words in a quarter of the texts.
    texts = [prose(i, 4) + (" Gruntbag snarlface." if i % 4 == 0 else "") for i in range(400)]
    rows = spark.createDataFrame([(i, t, 0, 0, "x") for i, t in enumerate([*texts, None, ""])], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity.score(rows, labels).collect()}
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert got[400] == got[401] < 0.5
    assert toxicity.score(no_docs, labels).count() == 0
    assert {r["score"] for r in toxicity.score(rows, labels.limit(0)).collect()} == {0.0}


def test_copies_of_one_text_do_not_crowd_out_telling_terms(spark):
    # Made-up harsh words in a quarter of the texts, and a long toxic text with many copies.
    rows = [(prose(i, 4) + (" Gruntbag snarlface." if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    long = " ".join("".join(p) for p in itertools.product("bdfgklmn", "aeiou", "prst", "aeiou"))
    known = toxicity.select_terms(spark.createDataFrame([*rows, *[(long, 1)] * 300], "text string, toxic int"))
    assert {"gruntbag", "snarlface"} <= set(known) and not set(long.split()) & set(known)


def test_terms_count_as_often_as_they_occur():
    known = toxicity.KnownTerms({"": 0, "gruntbag": 1})  # a made-up harsh word
    assert known.counts("Gruntbag, gruntbag you gruntbag gruntbag") == {0: 5, 1: 4}


def test_digests_of_the_empty_text(spark):
    row = bpe.encoded_digests(spark.createDataFrame([(1, None, 0, 0, "")], DOCS), tokenizer_path(WORD_BPE)).first()
    assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == (0, *[hashlib.sha256(b"").hexdigest()] * 2)


def test_page_text_of_deeply_nested_elements():
    for tag in ("div", "font", "b"):
        deep = f"<{tag}>a " * 100_000
        assert html_text.main_text(f"<p>before</p>{deep}", frozenset({1})).split() == ["before", *["a"] * 100_000]
        closed = f"<main>{deep}{f'</{tag}>' * 100_000}<p>end</p></main><p>outside</p>"
        assert html_text.main_text(closed).split() == [*["a"] * 100_000, "end"]
