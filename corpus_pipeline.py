"""From raw documents to packed training sequences.

``STAGES`` run in order. Each takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with the columns of the
documents table; the last returns token pieces with their places in sequences. :func:`run` writes each stage's result to the
shared checkpoint folder and reads it back for the next one, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docingest.llm import contamination, language, packing, phrases, simhash
from docingest.llm.common import read
from docingest.llm.jobs import END_ID, SEQUENCE
from docingest.llm.tokens import tokenizer_path
from docingest.session import run_dir


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language, named in ``lang`` where it was null; those without a letter, and so without a language, go.

    Without labelled texts to learn from, no language has a name, and every text with a letter stays as it is.
    """
    model = language.train(docs, F.lit(True))
    if not model.langs:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model, *docs.columns).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    groups = simhash.near_duplicates(docs, shingle=4, max_bits=4)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the passages of 50 bytes or more that an earlier document holds; emptied documents go."""
    cleaned = phrases.remove_repeats(docs, window=50).where("n_removed < n_bytes").select("doc_id", "text", F.length("text").cast("bigint").alias("n_chars"))
    return docs.drop("text", "n_chars").join(cleaned, "doc_id").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark items."""
    judged = contamination.decontaminate(docs, read(spark, tables_dir, "benchmark"), length=13, min_share=0.05)
    return docs.join(judged.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences."""
    return packing.pack(packing.pieces(docs, tokenizer_path(), END_ID, SEQUENCE), SEQUENCE)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeats),
    ("benchmark_matches", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``tables_dir``."""
    docs, folder = read(spark, tables_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
