"""Checks and repairs over the stored part records.

A part's number is the integer after the last ``_part_`` of its key; rows
without one are ignored by these operators. Part keys carry no zero padding,
so numbers are compared as integers (``10`` after ``9``).

Per-document facts (the current part count, completeness) are computed
with aggregations, which combine partially before shuffling, and joined back
on ``DocumentID``; no document's rows are gathered into one value except
where the output is the whole document (:func:`reassemble_documents`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docingest.functions import parts as PF
from docingest.functions import text as T
from docingest.operators import catalog as C
from docingest.operators import ordering as ORD
from docingest.operators import parts as OP

PART_COLUMNS = [
    "part_key", "Path", "CaseID", "DocumentID", "CharsCount", "DocumentTypeID", "FileID", "Parts", "text",
]


def numbered(stored: DataFrame) -> DataFrame:
    """Stored rows that carry a part number, with it as ``n``."""
    return stored.withColumn("n", PF.part_number_of("part_key")).where(F.col("n").isNotNull())


def number_parts(stored: DataFrame) -> DataFrame:
    """Each part's rank within its document: 1 + the parts with a smaller number.

    Ranked block by block (see ``operators.ordering``), so a document with a
    very large number of parts is not sorted in one task.
    """
    ranked = ORD.blocked_rank(numbered(stored), ["DocumentID"], "n", "rank")
    return ranked.select("part_key", "DocumentID", F.col("n").alias("part_number"), "rank")


def current_part_counts(stored: DataFrame) -> DataFrame:
    """``Parts`` of each document's part 1, as ``current_parts``."""
    return (
        numbered(stored).where(F.col("n") == 1)
        .groupBy("DocumentID").agg(F.max("Parts").alias("current_parts"))
    )


def complete_documents(stored: DataFrame) -> DataFrame:
    """Documents with a row for every part up to their part count: ``DocumentID, parts``; reads no text."""
    counts = current_part_counts(stored)
    present = numbered(stored).select("DocumentID", "n").join(counts, "DocumentID").where("n BETWEEN 1 AND current_parts")
    present = present.groupBy("DocumentID").agg(F.count_distinct("n").alias("present"))
    return counts.join(present, "DocumentID", "left").where(F.coalesce("present", F.lit(0)) == F.col("current_parts")).select(
        "DocumentID", F.col("current_parts").alias("parts"))


def stale_parts(stored: DataFrame) -> DataFrame:
    """Parts numbered beyond the part count of the document's part 1.

    They are left behind when a document is re-ingested with fewer parts.
    """
    rows = numbered(stored)
    return rows.join(current_part_counts(stored), "DocumentID").where(
        F.col("n") > F.col("current_parts")
    ).select("part_key", "DocumentID", F.col("n").alias("part_number"), "Parts", "current_parts")


def part_keys(stored: DataFrame) -> DataFrame:
    """Recompute key, ``FileID`` and ``Path`` of each stored part and compare."""
    n = PF.part_number_of("part_key")
    suffix = F.concat(F.lit(PF.PART_SEP), n.cast("string"), F.lit(".txt"))
    path = F.col("Path")
    stem = F.when(
        path.endswith(suffix), F.substring(path, F.lit(1), F.length(path) - F.length(suffix))
    )
    key = PF.part_key("DocumentID", n)
    file_id = PF.part_file_id(stem, n)
    return stored.select(
        "part_key",
        key.alias("key"),
        file_id.alias("file_id"),
        PF.part_path(stem, n).alias("path"),
        F.coalesce((key == F.col("part_key")) & (file_id == F.col("FileID")), F.lit(False)).alias(
            "consistent"
        ),
    )


def parts_integrity_check(stored: DataFrame, max_bytes: int = PF.DEFAULT_MAX_BYTES) -> DataFrame:
    """Per document: numbering gaps, part-count and length agreement, size and keys."""
    rows = numbered(stored)
    n = F.col("n")
    per_doc = rows.groupBy("DocumentID").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(n).cast("int").alias("max_part"),
        F.count_distinct("Parts").alias("n_parts_values"),
        F.count_distinct(F.when(n >= 1, n)).alias("_present"),
        F.sum((T.utf8_length("text") > max_bytes).cast("bigint")).alias("over_limit"),
        F.sum((F.col("part_key") != PF.part_key("DocumentID", n)).cast("bigint")).alias("bad_keys"),
        F.count_distinct("CharsCount").alias("chars_values"),
    )
    missing = (F.greatest(F.col("max_part"), F.lit(0)) - F.col("_present")).cast("bigint")
    out = per_doc.withColumn("missing", missing).drop("_present")
    ok = (
        (F.col("missing") == 0) & (F.col("over_limit") == 0) & (F.col("bad_keys") == 0)
        & (F.col("n_parts_values") == 1) & (F.col("chars_values") == 1)
    )
    return out.select(
        "DocumentID", "n_rows", "max_part", "n_parts_values", "missing", "over_limit", "bad_keys",
        "chars_values", ok.alias("ok"),
    )


def reassemble_documents(stored: DataFrame) -> DataFrame:
    """Each document's text from its parts 1..p, where p is the count on part 1.

    A document is complete when a row exists for every number in 1..p; only
    then is its text given. Rows numbered beyond p (stale) are ignored.
    """
    rows = numbered(stored)
    counts = current_part_counts(stored)
    j = rows.join(counts, "DocumentID", "left")
    in_range = (F.col("n") >= 1) & (F.col("n") <= F.col("current_parts"))
    per_doc = j.groupBy("DocumentID").agg(
        F.max("current_parts").alias("parts"),
        F.count_distinct(F.when(in_range, F.col("n"))).alias("_have"),
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.when(in_range, F.struct(
                    F.col("n").alias("o"), F.col("part_key").alias("k"), F.col("text").alias("t"))))),
                lambda x: x["t"],
            ),
            "",
        ).alias("_text"),
    )
    complete = F.coalesce(F.col("_have") == F.col("parts"), F.lit(False))
    text = F.when(complete, F.col("_text"))
    return per_doc.select(
        "DocumentID",
        F.col("parts").cast("int").alias("parts"),
        complete.alias("complete"),
        text.alias("text"),
        T.char_count(text).alias("n_chars"),
    )


# Most document keys of a run that are broadcast to the stored table; more
# are joined with a shuffle of both sides.
BROADCAST_KEYS = 200_000


def _small_side(keys: DataFrame) -> DataFrame:
    """``keys``, marked for broadcast when a count shows it is small.

    A run usually touches far fewer documents than are stored: broadcasting
    their keys lets the stored table be filtered where it is read instead of
    shuffled whole. ``keys`` should be cheap to count (one row per document
    of a run, not its parts).
    """
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def upsert_parts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert new part records, or wholly replace the stored record with the same key.

    Returns the new table: stored rows whose key is not in the batch, plus
    every batch row. The caller writes it to a new location.
    """
    keys = batch.select("part_key")
    kept = stored.join(keys, "part_key", "left_anti")
    return kept.select(*PART_COLUMNS).unionByName(batch.select(*PART_COLUMNS))


def replace_documents(stored: DataFrame, new_parts: DataFrame, documents: DataFrame) -> DataFrame:
    """Like :func:`upsert_parts`, also dropping every older part of re-ingested documents.

    ``documents`` lists, as ``DocumentID``, every document of the run, also
    those whose new text is empty and so has no parts.
    """
    return upsert_parts(without_documents(stored, documents), new_parts)


def without_documents(stored: DataFrame, documents: DataFrame) -> DataFrame:
    """The stored rows of all documents but ``documents`` (``DocumentID``)."""
    return stored.join(_small_side(documents.select("DocumentID").distinct()), "DocumentID", "left_anti").select(*PART_COLUMNS)


def refresh_metadata(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every stored part with the case and document type that its document has in the catalog now.

    Both are chosen as in a new ingestion, so a value that is null in all catalog rows becomes null. Parts of
    documents without a catalog row stay as they are.
    """
    meta = C.distinct_metadata(catalog).select(
        F.col("FileID").alias("_id"), F.col("CaseID").alias("_CaseID"), F.col("DocumentTypeID").alias("_DocumentTypeID"))
    joined = stored.join(meta, F.col("DocumentID") == F.col("_id"), "left")
    return joined.withColumns({
        c: F.when(F.col("_id").isNotNull(), F.col("_" + c)).otherwise(F.col(c)) for c in ("CaseID", "DocumentTypeID")
    }).select(*PART_COLUMNS)


def rebuild_from_parts(stored: DataFrame, max_bytes: int, boundary: str = "drop") -> DataFrame:
    """Re-cut the stored documents at a new size, rebuilding every stored field.

    Each document having a part 1 is taken as its parts' texts in number
    order; its name is part 1's ``Path`` with ``_part_1.txt`` replaced by
    ``.pdf``, and ``CaseID``/``DocumentTypeID`` come from part 1. The texts are
    used as pieces, so no document is assembled into one value.
    """
    rows = numbered(stored)
    first = rows.where(F.col("n") == 1).groupBy("DocumentID").agg(
        F.max(F.struct("part_key", "Path", "CaseID", "DocumentTypeID")).alias("p1")
    )
    name = F.regexp_replace(F.col("p1.Path"), r"_part_1\.txt$", ".pdf")
    docs_head = first.select(
        "DocumentID",
        F.substring_index(name, ".", 1).alias("stem"),
        F.col("p1.CaseID").alias("CaseID"),
        F.col("p1.DocumentTypeID").alias("DocumentTypeID"),
    )
    pieces = rows.join(first.select("DocumentID"), "DocumentID", "left_semi").select(
        "DocumentID", F.struct("n", "part_key").alias("seq"), F.col("text").alias("piece")
    )
    cut = OP.cut_parts(pieces, ["DocumentID"], max_bytes, boundary, blocked=True)
    sizes = OP.document_sizes(pieces, ["DocumentID"], max_bytes, boundary)
    docs = docs_head.join(sizes, "DocumentID")
    k = F.col("part_number")
    return cut.join(docs, "DocumentID").select(
        PF.part_key("DocumentID", k).alias("part_key"),
        PF.part_path("stem", k).alias("Path"),
        "CaseID",
        "DocumentID",
        F.col("n_chars").cast("bigint").alias("CharsCount"),
        "DocumentTypeID",
        PF.part_file_id("stem", k).alias("FileID"),
        F.col("parts").cast("int").alias("Parts"),
        "text",
    )
