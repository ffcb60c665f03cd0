"""Whole cases as text files: which documents belong to a case, and the pieces of its file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docingest.operators import catalog as C
from docingest.operators import stored_parts as SP

# The order of a case file's pieces.
PIECE_ORDER = ["FileID", "n", "part_key"]


def case_path(case_id: str = "CaseID") -> Column:
    """Name of a case's text file."""
    return F.concat(F.col(case_id).cast("string"), F.lit(".txt"))


def case_documents(catalog: DataFrame, stored: DataFrame) -> DataFrame:
    """Every document of every case: ``CaseID, FileID, parts``, with null ``parts`` if it is not stored completely.

    A document belongs to the least case of its catalog rows; without one it is left out.
    """
    known = C.distinct_metadata(catalog).where(F.col("CaseID").isNotNull()).select("CaseID", "FileID")
    complete = SP.complete_documents(stored).withColumnRenamed("DocumentID", "FileID")
    return known.join(complete, "FileID", "left").select("CaseID", "FileID", "parts")


def case_pieces(documents: DataFrame, stored: DataFrame) -> DataFrame:
    """The texts that make up the case files: ``path``, the columns of :data:`PIECE_ORDER` and ``piece``.

    For each stored document of ``documents`` (:func:`case_documents`), a line with its key, its parts in order, and a
    final newline. No document or case is put together in one value.
    """
    held = documents.where(F.col("parts").isNotNull()).select(case_path().alias("path"), "FileID", "parts")
    texts = SP.numbered(stored).select(F.col("DocumentID").alias("FileID"), F.col("n").cast("bigint").alias("n"), "part_key", "text")
    parts = texts.join(held, "FileID").where("n BETWEEN 1 AND parts").select("path", *PIECE_ORDER, F.col("text").alias("piece"))
    ends = F.array(
        F.struct(F.lit(0).cast("bigint").alias("n"), F.concat("FileID", F.lit("\n")).alias("piece")),
        F.struct((F.col("parts") + F.lit(1).cast("bigint")).alias("n"), F.lit("\n").alias("piece")))
    return parts.unionByName(held.withColumn("end", F.explode(ends)).select(
        "path", "FileID", "end.n", F.lit("").alias("part_key"), "end.piece"))


def case_summary(documents: DataFrame) -> DataFrame:
    """Per case with a stored document: ``CaseID, path, n_documents`` (stored ones) and the ``missing`` keys, ascending."""
    lost = F.when(F.col("parts").isNull(), F.col("FileID"))
    return documents.groupBy("CaseID").agg(
        F.count("parts").alias("n_documents"), F.array_sort(F.collect_list(lost)).alias("missing"),
    ).where("n_documents > 0").select("CaseID", case_path().alias("path"), "n_documents", "missing")
