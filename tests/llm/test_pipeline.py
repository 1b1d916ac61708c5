"""The stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import corpus_pipeline

from .test_corpus import prose, sentence

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents_and_their_columns(spark):
    shared = " ".join(sentence(7_000 + i, 12) for i in range(6))
    texts = {1: prose(1), 2: prose(2), 3: prose(1), 4: f"{prose(4)} {shared}", 5: f"{prose(5)} {shared} {prose(6)}", 6: None}
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], COLUMNS)

    unique = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert unique.columns == docs.columns
    assert {r.doc_id: r.text for r in unique.collect()} == {i: t for i, t in texts.items() if i != 3}

    cut = corpus_pipeline.cut_repeated_passages(spark, unique, "")
    rows = {r.doc_id: r for r in cut.collect()}
    assert cut.columns == docs.columns and rows.keys() == texts.keys() - {3}
    assert all(rows[i].text == texts[i] for i in (1, 2, 4, 6))
    assert shared not in rows[5].text and rows[5].text.startswith(prose(5)) and rows[5].text.endswith(prose(6))
    assert rows[5].n_chars == len(rows[5].text)

    packed = corpus_pipeline.pack(spark, cut, "").collect()
    assert {r.doc_id for r in packed} == rows.keys()
