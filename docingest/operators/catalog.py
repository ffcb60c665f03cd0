"""The document catalog: lookups, conflicts and set-based updates.

The catalog is keyed by ``FileID`` but not unique: rows repeat, and a key can
carry conflicting rows. Lookups reduce it to one row per key first, taking
the least non-null value of each column independently (always a value some
row holds), so a join never multiplies documents.

Updates never modify a table in place. They return the new catalog, with
the same rows in the same number; a sink writes it to a new location or
merges it into a table that supports merging.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docingest.functions import names as N

CATALOG_COLUMNS = ["FileID", "CaseID", "DocumentTypeID", "Path", "POCCreateDate", "CharsCount"]
STAMPS = ["Path", "POCCreateDate", "CharsCount"]


def distinct_metadata(catalog: DataFrame) -> DataFrame:
    """One row per ``FileID``: least non-null ``CaseID`` and ``DocumentTypeID``, row count.

    ``min`` and ``count`` aggregate partially on the map side, so a key held
    by a large share of the rows does not overload one task.
    """
    return catalog.groupBy("FileID").agg(
        F.min("CaseID").alias("CaseID"),
        F.min("DocumentTypeID").alias("DocumentTypeID"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def last_ingested(catalog: DataFrame) -> DataFrame:
    """The latest run date of each key's rows: ``file_id, last_ingested``, null if no run has stamped any."""
    return catalog.groupBy(F.col("FileID").alias("file_id")).agg(F.max("POCCreateDate").alias("last_ingested"))


def clear_stamps(catalog: DataFrame, keys: DataFrame) -> DataFrame:
    """The catalog with what ingestions have stamped removed from all rows of ``keys`` (``file_id``)."""
    gone = keys.select(F.col("file_id").alias("_gone")).distinct()
    joined = catalog.join(gone, F.col("FileID") == F.col("_gone"), "left")
    return joined.withColumns({c: F.when(F.col("_gone").isNull(), F.col(c)) for c in STAMPS}).select(*CATALOG_COLUMNS)


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Keys whose rows repeat or disagree on ``CaseID`` or ``DocumentTypeID``."""
    stats = catalog.groupBy("FileID").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("CaseID").alias("n_case_ids"),
        F.count_distinct("DocumentTypeID").alias("n_type_ids"),
        F.min("CaseID").alias("chosen_case_id"),
        F.min("DocumentTypeID").alias("chosen_type_id"),
    )
    return stats.where(
        (F.col("n_rows") > 1) | (F.col("n_case_ids") > 1) | (F.col("n_type_ids") > 1)
    )


def with_file_id(docs: DataFrame, rule: str = "full") -> DataFrame:
    """``docs`` with ``file_id`` derived from ``name``."""
    return docs.withColumn("file_id", N.file_id("name", rule))


def lookup_metadata(docs: DataFrame, catalog: DataFrame, rule: str = "full") -> DataFrame:
    """Documents that have a catalog row, with one ``CaseID`` and ``DocumentTypeID`` each.

    Matching is exact on the key. Documents without a row are dropped; a row
    holding nulls still counts as found.
    """
    meta = distinct_metadata(catalog).select(
        F.col("FileID").alias("file_id"), "CaseID", "DocumentTypeID"
    )
    return with_file_id(docs, rule).join(meta, "file_id")


def lookup_case_id(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """One ``CaseID`` per catalogued document."""
    return lookup_metadata(docs, catalog).select("bucket", "name", "file_id", "CaseID")


def lookup_document_type(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """One ``DocumentTypeID`` per catalogued document."""
    return lookup_metadata(docs, catalog).select("bucket", "name", "file_id", "DocumentTypeID")


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """Distinct keys of the catalog as ``file_id``."""
    return catalog.select(F.col("FileID").alias("file_id")).distinct()


def missing_metadata(docs: DataFrame, catalog: DataFrame, rule: str = "full") -> DataFrame:
    """Documents whose key has no catalog row; they must not produce parts."""
    return (
        with_file_id(docs, rule)
        .join(catalog_keys(catalog), "file_id", "left_anti")
        .select("bucket", "name", "file_id", F.lit("missing_metadata").alias("reason"))
    )


def document_numbers(text: str) -> Column:
    """The distinct document numbers in a text, sorted: runs of exactly 7 or 8 digits, compared as strings."""
    runs = F.regexp_extract_all(text, F.lit("[0-9]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.filter(runs, lambda run: F.length(run).between(7, 8))))


def match_uncatalogued(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog entries of the documents of :func:`missing_metadata`, found by document number instead of the exact key.

    A candidate is a catalog key that shares a document number with the document's whole name. ``n_candidates`` counts
    them; if there is exactly one, ``catalog_id``, ``CaseID`` and ``DocumentTypeID`` are its values, else null.

    Names and keys with the same numbers have the same candidates, so both sides are reduced to their distinct sets of
    numbers before they are joined: a number in very many names and keys is compared once.
    """
    missing = missing_metadata(docs, catalog).withColumn("numbers", document_numbers("name"))
    meta = distinct_metadata(catalog)
    keys = meta.groupBy(document_numbers("FileID").alias("key_numbers")).agg(
        F.count("*").alias("n"), F.min("FileID").alias("catalog_id"))
    wanted = missing.select("numbers").distinct()
    shared = wanted.withColumn("number", F.explode("numbers")).join(
        keys.withColumn("number", F.explode("key_numbers")), "number").drop("number").distinct()
    found = shared.groupBy("numbers").agg(F.sum("n").alias("n_candidates"), F.min("catalog_id").alias("catalog_id"))
    one = F.when(F.col("n_candidates") == 1, F.col("catalog_id"))
    matched = missing.join(found, "numbers", "left").withColumn("catalog_id", one)
    values = meta.select(F.col("FileID").alias("catalog_id"), "CaseID", "DocumentTypeID")
    return matched.join(values, "catalog_id", "left").select(
        "bucket", "name", "file_id", F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"),
        "catalog_id", "CaseID", "DocumentTypeID")


def scan_catalog(catalog: DataFrame, keys: DataFrame,
                 columns: tuple[str, ...] = ("FileID", "CaseID", "DocumentTypeID")) -> DataFrame:
    """Chosen catalog columns of the rows whose ``FileID`` is one of ``keys.file_id``.

    Repeated rows stay repeated; a semi join never multiplies them.
    """
    k = keys.select(F.col("file_id").alias("FileID")).distinct()
    return catalog.join(k, "FileID", "left_semi").select(*columns)


def update_where(catalog: DataFrame, condition: str, updates: dict) -> DataFrame:
    """Set columns to constants on the rows meeting a SQL condition.

    The condition is evaluated once on the old values and a null result means
    not met. Every other row and value is kept; the row count is unchanged.
    """
    met = F.coalesce(F.expr(condition), F.lit(False))
    types = dict(catalog.dtypes)
    new = {
        c: F.when(met, F.lit(v).cast(types[c])).otherwise(F.col(c)) for c, v in updates.items()
    }
    return catalog.withColumns(new)


def apply_updates(catalog: DataFrame, updates: DataFrame, run_date: _dt.date | None,
                  set_chars: bool = True) -> DataFrame:
    """Stamp catalog rows with output path, run date and, optionally, character count.

    ``updates`` has one row per key: ``file_id``, ``Path`` and (when
    ``set_chars``) ``CharsCount``; when ``run_date`` is None it also carries
    the date to stamp, as ``POCCreateDate``. Every catalog row with a
    matching key changes, repeated rows included; a key with no row changes
    nothing.
    """
    cols = ["file_id", "Path"] + (["CharsCount"] if set_chars else [])
    cols += ["POCCreateDate"] if run_date is None else []
    u = updates.select(
        *[F.col(c).alias("_u_" + c) for c in cols], F.lit(True).alias("_matched")
    )
    joined = catalog.join(u, catalog["FileID"] == u["_u_file_id"], "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    out = {
        "Path": F.when(matched, F.col("_u_Path")).otherwise(F.col("Path")),
        "POCCreateDate": F.when(
            matched,
            F.col("_u_POCCreateDate") if run_date is None else F.lit(run_date).cast("date"),
        ).otherwise(
            F.col("POCCreateDate")
        ),
    }
    if set_chars:
        out["CharsCount"] = F.when(matched, F.col("_u_CharsCount").cast("bigint")).otherwise(
            F.col("CharsCount")
        )
    return joined.withColumns(out).select(*CATALOG_COLUMNS)
