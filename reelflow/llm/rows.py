"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root

# Rows a Python step hands back at once, so that long texts never pile up in one Arrow batch.
BATCH_ROWS = 512


def texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and whole text of every row; a null text is the empty text."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there, so that a lost executor costs no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``cut_lineage``, but as a compressed table, which takes a fraction of the disk where rows are mostly text.

    Checkpoints go once nothing refers to them; these tables stay until the checkpoint folder is cleared.
    """
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def slices(frame, rows: int = BATCH_ROWS):
    """The pandas frame in pieces of a bounded number of rows."""
    for start in range(0, len(frame), rows):
        yield frame.iloc[start : start + rows]


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def portions(frame, column: str = "text", size: int = 2**23):
    """The pandas frame in pieces of consecutive rows whose texts have about ``size`` characters together; a longer text stands alone."""
    part = frame[column].str.len().cumsum().floordiv(size)
    for _, some in frame.groupby(part, sort=False):
        yield some
