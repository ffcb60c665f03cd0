"""Small helpers shared by the operators of this package."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docingest.llm import tokens
from docingest.session import checkpoint_dir, ship_package, small_batches


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``tables_dir``; any file system that Spark can open."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text of ``docs``, as ``doc_id`` and ``text``; null texts become empty."""
    return docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    with small_batches(df.sparkSession):
        return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, by which groups of rows are sized."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def on_workers(df: DataFrame) -> DataFrame:
    """Make this package importable by the Python workers before ``df`` runs Python code."""
    ship_package(df.sparkSession)
    return df


def release_memory() -> None:
    """Give back what earlier tasks left in this Python worker, which Spark uses again for other jobs.

    That is a tokenizer with the words it knows, and freed memory that Arrow and the C library (where it is glibc) keep.
    """
    tokens.encoder.cache_clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
