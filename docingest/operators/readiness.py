"""How far the documents of each case have come: stored, ready, waiting for OCR or absent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docingest.operators import catalog as C
from docingest.operators import routing as R

# A part key as it is written: the document's key, then the part number without leading zeros.
_PART_KEY = r"(?s)^(.*)_part_([1-9][0-9]{0,9})$"


def stored_documents(stored: DataFrame) -> DataFrame:
    """Documents whose stored parts are complete: ``file_id`` and ``n_chars``; reads no text.

    Complete means that part 1 and every part up to its part count exist; parts beyond it are ignored.
    """
    rows = stored.select(
        F.regexp_extract("part_key", _PART_KEY, 1).alias("file_id"),
        F.expr("try_cast(regexp_extract(part_key, r'{}', 2) AS bigint)".format(_PART_KEY)).alias("n"),
        "Parts", "CharsCount",
    ).where(F.col("n").isNotNull())
    first = rows.where("n = 1").groupBy("file_id").agg(
        F.max("Parts").alias("of"), F.sum("CharsCount").alias("n_chars"))
    present = rows.select("file_id", "n").join(first, "file_id").where("n <= of").groupBy("file_id").agg(
        F.count_distinct("n").alias("present"))
    return first.join(present, "file_id", "left").where(
        F.coalesce("present", F.lit(0)) >= F.greatest("of", F.lit(0))).select("file_id", "n_chars")


def case_readiness(catalog: DataFrame, stored: DataFrame, docs: DataFrame, pdf_info: DataFrame) -> DataFrame:
    """Per case: its documents counted by state, the stored characters, and whether all are stored.

    A document belongs to the least case of its catalog rows; without one it is left out. ``docs`` lists the decoded
    files (``bucket, name``), several of which can belong to one document.
    """
    routes = C.with_file_id(R.route_documents(docs, pdf_info)).groupBy("file_id").agg(
        F.max(F.col("route") == "extract").alias("ready"), F.max(F.col("route") == "ocr").alias("ocr"))
    known = C.distinct_metadata(catalog).where(F.col("CaseID").isNotNull()).select(F.col("FileID").alias("file_id"), "CaseID")
    done = stored_documents(stored).withColumn("stored", F.lit(True))
    state = F.when(F.col("stored"), "stored").when(F.col("ready"), "ready").when(F.col("ocr"), "ocr").otherwise("absent")
    each = known.join(done, "file_id", "left").join(routes, "file_id", "left").select("CaseID", "n_chars", state.alias("state"))
    counts = [F.count_if(F.col("state") == s).alias(f"n_{s}") for s in ("stored", "ready", "ocr", "absent")]
    return each.groupBy("CaseID").agg(
        F.count("*").alias("n_documents"), *counts, F.coalesce(F.sum("n_chars"), F.lit(0).cast("bigint")).alias("n_chars"),
    ).withColumn("complete", F.col("n_stored") == F.col("n_documents"))
