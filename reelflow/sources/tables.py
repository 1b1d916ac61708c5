"""Typed readers for the service tables.

A table named ``t`` is stored as Parquet at ``<root>/t.parquet`` (a file or a
directory of part files).  ``read_table`` compares the stored schema with the
declared one and refuses a missing column or a different type, so no job ever
computes on silently cast or null-filled data.
"""

from __future__ import annotations

from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def arrivals_path(root: str, name: str) -> str:
    """Where a stream finds the files of a table, whether it is one file or a folder of part files.

    A stream takes a plain path for a folder, so the table is named by a pattern that only it matches.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType(
            [T.StructField(f.name, _strip_nullability(f.dataType)) for f in dtype.fields]
        )
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType))
    if isinstance(dtype, T.MapType):
        return T.MapType(_strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType))
    return dtype


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is stored with its type."""
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
            continue
        want = _strip_nullability(field.dataType)
        got = _strip_nullability(found[field.name])
        if want != got:
            problems.append(f"{field.name}: stored {got.simpleString()}, declared {want.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def check_parts(spark: SparkSession, root: str, name: str) -> None:
    """Raise ``SchemaMismatch`` if a part file of the table lacks a declared column.

    Spark reads a column that a file lacks as nulls.  One distributed pass finds
    the files in which some column has no value at all; only their own schemas
    are then compared.  A file without rows adds nothing and is not compared.
    """
    declared = SCHEMAS[name]
    rows = spark.read.schema(declared).parquet(table_path(root, name))
    values = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.array(*[F.count(c) for c in declared.names]).alias("n"))
    for part in values.where(F.array_min("n") == 0).select("file").toLocalIterator():
        check_schema(name, spark.read.parquet(unquote(part["file"])).schema, declared)


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read one table with its declared schema.

    The stored schema is taken from the Parquet footers (no data is scanned);
    the data itself is then read with the declared schema, which lets Spark
    push filters and prune columns at the scan.
    """
    declared = SCHEMAS[name]
    path = table_path(root, name)
    if check:
        check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


class Tables:
    """Lazily read bundle of the service tables under one root folder.

    Attributes are the table names (``tables.playbacks`` ...).  A table can be
    overridden with an in-memory or freshly computed DataFrame via ``replace``,
    which is how jobs hand a new snapshot of one table to the next step.
    """

    def __init__(self, spark: SparkSession, root: str, check: bool = True):
        self.spark = spark
        self.root = root
        self.check = check
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name, self.check)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy of this bundle in which the given tables are replaced."""
        other = Tables(self.spark, self.root, self.check)
        other._frames = dict(self._frames)
        for name, frame in frames.items():
            if name not in SCHEMAS:
                raise KeyError(name)
            other._frames[name] = frame
        return other

    @cached_property
    def names(self) -> tuple[str, ...]:
        return tuple(SCHEMAS)
