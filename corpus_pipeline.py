"""The corpus pipeline: toxic documents go, then near duplicates, then repeated passages; the rest is packed for training.

Each stage takes (spark, docs, folder) and works on all documents its
predecessor kept.  ``run`` applies the stages to the documents of a folder and
writes every stage's result before the next one starts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm import near_duplicates, packing, passages, toxicity
from reelflow.llm.queries import WORD_BPE
from reelflow.llm.rows import read, tokenizer_path
from reelflow.session import warehouse_root


# Words that a worker remembers while packing: few, as the stages before it still hold memory of the executors.
PACKING_WORDS = 200_000


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is among ``ids``, with their own columns only."""
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"))
    wanted = ids.select(F.col("doc_id").alias("wanted")).distinct()
    return rows.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    return _keep(docs, toxicity.score(docs, read(spark, folder, "labels")).filter("score < 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest id."""
    return _keep(docs, near_duplicates.near_duplicates(docs, similarity=80).filter("kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that an earlier one already has; their length follows."""
    cut = passages.remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token pieces, packed into training sequences."""
    return packing.pack(docs, tokenizer_path(WORD_BPE), known=PACKING_WORDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage over ``documents``; all stages are kept as tables under the warehouse."""
    out = f"{warehouse_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
