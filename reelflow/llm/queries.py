"""The corpus operators over a folder of tables, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    bpe, clustering, contamination, html_text, near_duplicates, packing, passages, spelling, token_counts, toxicity, url_filter,
    vector_search,
)
from .rows import read, tokenizer_path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

# Documents with more tokens do not fit the context of the small models.
TOKEN_LIMIT = 1024

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size and token count of every document, and whether it is over the limit."""
    counts = token_counts.count_tokens(read(spark, folder, "documents"), tokenizer_path(BYTE_BPE))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best other vectors for every fiftieth embedding, by inner product of the rounded vectors."""
    vectors = vector_search.quantise(read(spark, folder, "embeddings"))
    return vector_search.search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The crawl rule that fits each page's address, and whether the page may be used."""
    return url_filter.judge(read(spark, folder, "pages"), URL_RULES)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents (or itself) already have."""
    return passages.remove_repeats(read(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, at a similarity of 85 percent."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), similarity=85)


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encoded_digests(read(spark, folder, "documents"), tokenizer_path(WORD_BPE))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048 tokens."""
    return packing.pack(read(spark, folder, "documents"), tokenizer_path(WORD_BPE))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract(read(spark, folder, "pages"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; the others are held out for testing."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity.score(read(spark, folder, "documents"), read(spark, folder, "labels").filter(~held_out))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def cluster_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster around 40 centroids after five rounds."""
    return clustering.cluster(read(spark, folder, "embeddings"), k=40, rounds=5, width=64)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents with their more frequent spellings; one word in 199 loses a letter first, as a test."""
    return spelling.group_variants(read(spark, folder, "documents"), shortest=6, least=5, factor=5, every=199)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is taken from benchmark items, and from which."""
    found = contamination.find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )
