"""End-to-end ingestion of decoded text, under the three profiles.

Input is decoded text (one row per PDF page or DOCX body), the PDF Info
entries, and the document catalog. Each plan is a set of lazily defined
DataFrames; the ``run_*`` functions in :mod:`docingest.plans.run` write them
(text outputs first, the catalog last).

Plan shape (``full`` profile, into parts):

1. documents and their facts (type, creator, route, key) come from the key
   columns of the pages, without reading text;
2. per key, the winning document is chosen with a partial ``max`` over
   ``(source_modified, name, bucket)``, so a key shared by a large share of
   the documents costs one small row per task, not a skewed window;
3. winners are joined to the reduced catalog (one row per key) and to the
   sizes of their text, measured at the scan; these small rows are
   checkpointed once;
4. only the winners' pages are shuffled, once, and cut into parts (see
   ``operators.parts``), and the parts get their stored fields.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docingest.functions import names as N
from docingest.functions import parts as PF
from docingest.functions import text as T
from docingest.operators import catalog as C
from docingest.operators import documents as D
from docingest.operators import pages as P
from docingest.operators import parts as OP
from docingest.operators import routing as R
from docingest.session import checkpoint_dir
from docingest.sources import sinks

DOC_KEYS = P.DOC_KEYS

# Outcomes of a document in a full-profile run, in the order they are tested.
OUTCOMES = ("unsupported_type", "ocr", "missing_metadata", "superseded", "current", "empty", "parts")


def latest_per(docs: DataFrame, key: str, carry: list[str]) -> DataFrame:
    """Per ``key``, the document with the greatest ``(source_modified, name, bucket)``.

    ``carry`` lists further columns to keep from the winning row.
    """
    order = ["source_modified", "name", "bucket"]
    extra = [c for c in carry if c not in order and c != key]
    best = docs.groupBy(key).agg(F.max(F.struct(*order, *extra)).alias("_w"))
    return best.select(key, *[F.col("_w." + c).alias(c) for c in order + extra])


def change_action(last_ingested: str, source_modified: str) -> Column:
    """``new`` if never ingested, ``changed`` if modified on the UTC day of the last ingestion or later, else ``current``."""
    modified = F.date_from_unix_date(F.floor(F.unix_seconds(source_modified) / 86400).cast("int"))
    return F.when(F.col(last_ingested).isNull(), "new").when(modified >= F.col(last_ingested), "changed").otherwise("current")


def classified_documents(extracted_pages: DataFrame, pdf_info: DataFrame, profile: str = "full") -> DataFrame:
    """Every document with ``file_type``, ``creator``, ``route``, ``file_id`` and ``stem``."""
    d = R.with_creator(P.documents(extracted_pages), pdf_info)
    return d.withColumns(
        {
            "route": R.route("name", "creator", profile),
            "file_id": N.file_id("name", "full"),
            "stem": N.stem("name"),
        }
    )


@dataclass
class PartsPlan:
    """DataFrames of one full-profile run into parts."""

    documents: DataFrame   # every document with its outcome
    counted: DataFrame     # documents that are split: keys, catalog values, sizes
    candidates: DataFrame  # documents that count for their key: keys, last_ingested, action
    parts: DataFrame       # part records, with part_number
    rejects: DataFrame     # bucket, name, reason
    catalog_updates: DataFrame  # file_id, Path, CharsCount
    max_bytes: int
    boundary: str


def plan_parts(extracted_pages: DataFrame, pdf_info: DataFrame, catalog: DataFrame,
               max_bytes: int = PF.DEFAULT_MAX_BYTES, boundary: str = "drop",
               materialize: bool = True, changed_only: bool = False) -> PartsPlan:
    """Full profile into parts: the flagship ingestion of decoded text.

    With ``changed_only``, documents that the catalog shows as ingested after
    their last change are left as they are: their text is neither measured nor
    cut, and the catalog gets no update for them.

    With ``materialize`` the counted documents (one small row each), which the
    cut and every report read, are checkpointed once in the shared folder.
    """
    docs = classified_documents(extracted_pages, pdf_info, "full")
    ready = docs.where(F.col("route") == "extract")
    winners = latest_per(ready, "file_id", ["stem"])
    meta = C.distinct_metadata(catalog).select(
        F.col("FileID").alias("file_id"), "CaseID", "DocumentTypeID"
    )
    heads = winners.join(meta, "file_id")
    dated = heads.join(C.last_ingested(catalog), "file_id", "left")
    candidates = dated.withColumn("action", change_action("last_ingested", "source_modified"))
    measured = extracted_pages
    if changed_only:
        if materialize:
            checkpoint_dir(candidates.sparkSession)
            candidates = candidates.checkpoint(eager=True)
        heads = candidates.where("action <> 'current'")
        measured = extracted_pages.join(heads.select(*DOC_KEYS), DOC_KEYS, "left_semi")
    sizes = D.text_sizes(measured, "full").withColumn("parts", OP.part_count("n_bytes", max_bytes, boundary))
    counted = heads.join(sizes, DOC_KEYS, "left").select(
        *DOC_KEYS, "file_id", "stem", "source_modified", "CaseID", "DocumentTypeID",
        F.coalesce("n_chars", F.lit(0).cast("bigint")).alias("n_chars"),
        F.coalesce("n_bytes", F.lit(0).cast("bigint")).alias("n_bytes"),
        F.coalesce("parts", F.lit(0)).alias("parts"),
    )
    if materialize:
        checkpoint_dir(counted.sparkSession)
        counted = counted.checkpoint(eager=True)
    pieces = D.document_pieces(P.pages_of(extracted_pages, counted.where("parts > 0")), "full")
    parts = OP.part_records(OP.cut_parts(pieces, DOC_KEYS, max_bytes, boundary), counted)

    catalogued = C.catalog_keys(catalog).withColumn("_catalogued", F.lit(True))
    flags = counted.select(*DOC_KEYS, F.lit("ingested").alias("_counted"), "n_bytes")
    if changed_only:
        flags = flags.unionByName(candidates.where("action = 'current'").select(
            *DOC_KEYS, F.lit("current").alias("_counted")), allowMissingColumns=True)
    outcome = (
        F.when(~N.is_supported("name"), "unsupported_type")
        .when(F.col("route") == "ocr", "ocr")
        .when(F.col("_catalogued").isNull(), "missing_metadata")
        .when(F.col("_counted").isNull(), "superseded")
        .when(F.col("_counted") == "current", "current")
        .when(F.col("n_bytes") == 0, "empty")
        .otherwise("parts")
    )
    documents = (
        docs.join(catalogued, "file_id", "left")
        .join(flags, DOC_KEYS, "left")
        .select(*DOC_KEYS, "file_id", "route", outcome.alias("outcome"))
    )
    rejects = documents.where(F.col("outcome").isin(*OUTCOMES[:4])).select(
        *DOC_KEYS, F.col("outcome").alias("reason")
    )
    updates = counted.select(
        "file_id",
        N.output_name("name", "full").alias("Path"),
        F.col("n_chars").alias("CharsCount"),
    )
    return PartsPlan(documents, counted, candidates, parts, rejects, updates, max_bytes, boundary)


def run_report(plan: PartsPlan) -> DataFrame:
    """Number of documents per outcome of the run."""
    return plan.documents.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_documents"))


@dataclass
class FilesPlan:
    """DataFrames of one full-profile run into text files."""

    files: DataFrame            # path, text, n_chars, n_bytes
    rejects: DataFrame          # bucket, name, reason
    catalog_updates: DataFrame  # file_id, Path, CharsCount


def plan_files(extracted_pages: DataFrame, pdf_info: DataFrame) -> FilesPlan:
    """Full profile into one text file per ready document; no catalog lookup.

    Documents are chosen per output name and per key from their names and
    times; only the text of those to write is shuffled. The catalog needs
    lengths alone, which are measured at the scan.
    """
    docs = classified_documents(extracted_pages, pdf_info, "full")
    ready = docs.where(F.col("route") == "extract").withColumn(
        "path", N.output_name("name", "full")
    )
    by_path = latest_per(ready, "path", [])
    by_key = latest_per(ready, "file_id", [])
    text = D.texts(D.document_pieces(P.pages_of(extracted_pages, by_path), "full"))
    written = by_path.join(text, DOC_KEYS, "left").withColumn("text", F.coalesce("text", F.lit("")))
    files = written.select(
        "path", "text", T.char_count("text").alias("n_chars"), T.utf8_length("text").alias("n_bytes")
    )
    updates = by_key.join(D.text_sizes(extracted_pages, "full"), DOC_KEYS, "left").select(
        "file_id", N.output_name("name", "full").alias("Path"),
        F.coalesce("n_chars", F.lit(0).cast("bigint")).alias("CharsCount"),
    )
    kept = by_path.select(*DOC_KEYS, sinks.fits_names("path").alias("_fits"))
    reason = (
        F.when(~N.is_supported("name"), "unsupported_type")
        .when(F.col("route") == "ocr", "ocr")
        .when(F.col("_fits").isNull(), "superseded")
        .otherwise("name_too_long")
    )
    rejects = docs.join(kept, DOC_KEYS, "left").where(~F.coalesce("_fits", F.lit(False))).select(
        *DOC_KEYS, reason.alias("reason")
    )
    return FilesPlan(files, rejects, updates)


@dataclass
class PreviewPlan:
    """DataFrames of one preview-profile run."""

    documents: DataFrame        # bucket, name, route, dest_name, text, catalog_key, written
    rejects: DataFrame          # bucket, name, reason
    catalog_updates: DataFrame  # file_id, Path


def plan_preview(extracted_pages: DataFrame, pdf_info: DataFrame, max_pages: int = 10) -> PreviewPlan:
    """Preview profile: first pages, words kept, OCR by lower-case marker, base names.

    ``written`` marks, among documents that share an output name, the one
    whose text becomes the file: the greatest ``(source_modified, name, bucket)``.
    """
    found = R.with_creator(P.documents(extracted_pages), pdf_info)
    docs = found.where(N.is_supported("name"))
    ocr = R.needs_ocr("file_type", "creator", "preview")
    docs = docs.withColumns(
        {
            "route": F.when(ocr, F.lit("ocr")).otherwise(F.lit("text")),
            "catalog_key": N.file_id("name", "preview"),
        }
    ).withColumn(
        "dest_name",
        F.when(F.col("route") == "ocr", N.output_name("name", "preview", ".pdf")).otherwise(
            N.output_name("name", "preview", ".txt")
        ),
    )
    text_docs = docs.where(F.col("route") == "text")
    text = D.texts(
        D.document_pieces(P.pages_of(extracted_pages, text_docs), "preview", max_pages)
    )
    winners = latest_per(text_docs, "dest_name", []).select(*DOC_KEYS, F.lit(True).alias("_wins"))
    out = docs.join(text, DOC_KEYS, "left").join(winners, DOC_KEYS, "left").select(
        *DOC_KEYS,
        "route",
        "dest_name",
        F.when(F.col("route") == "text", F.coalesce("text", F.lit(""))).alias("text"),
        "catalog_key",
        F.col("_wins").isNotNull().alias("written"),
    )
    latest = latest_per(docs.withColumnRenamed("catalog_key", "file_id"), "file_id", ["dest_name"])
    updates = latest.select("file_id", F.col("dest_name").alias("Path"))
    rejects = found.where(~N.is_supported("name")).select(*DOC_KEYS, F.lit("unsupported_type").alias("reason"))
    return PreviewPlan(out, rejects, updates)


@dataclass
class BasicPlan:
    """DataFrames of one basic-profile run."""

    outputs: DataFrame  # route, dest_name, bucket, name, text
    rejects: DataFrame  # bucket, name, reason


def plan_basic(extracted_pages: DataFrame, pdf_info: DataFrame, max_pages: int = 10) -> BasicPlan:
    """Basic profile: first pages, words kept, names from whole names, no catalog.

    The documents to write are chosen from their names and times alone; only their text is shuffled.
    """
    docs = R.with_creator(P.documents(extracted_pages), pdf_info)
    named = F.col("name").endswith(".pdf") | F.col("name").endswith(".docx")
    ocr = R.needs_ocr("file_type", "creator", "basic")
    routed = docs.where(named).select(
        *DOC_KEYS, "source_modified",
        F.when(ocr, "ocr").otherwise("text").alias("route"),
        F.when(ocr, N.output_name("name", "basic", ".pdf")).otherwise(N.output_name("name", "basic")).alias("dest_name"),
    )
    chosen = routed.groupBy("route", "dest_name").agg(F.max(F.struct("source_modified", "name", "bucket")).alias("w")).select(
        "route", "dest_name", "w.bucket", "w.name")
    text = D.texts(D.document_pieces(P.pages_of(extracted_pages, chosen.where("route = 'text'")), "basic", max_pages))
    outputs = chosen.join(text, DOC_KEYS, "left").select(
        "route", "dest_name", *DOC_KEYS, F.when(F.col("route") == "text", F.coalesce("text", F.lit(""))).alias("text"))
    rejects = docs.where(~named).select(*DOC_KEYS, F.lit("unsupported_type").alias("reason"))
    return BasicPlan(outputs, rejects)


def docx_text_files(extracted_pages: DataFrame) -> DataFrame:
    """Text files of the DOCX documents: ``path`` (name before first ``.`` + ``.txt``), ``text``.

    Several documents with one path: the greatest
    ``(source_modified, name, bucket)`` is written.
    """
    docs = P.documents(extracted_pages.where(N.file_type("name") == "docx"))
    chosen = latest_per(docs.withColumn("path", N.output_name("name", "full")), "path", [])
    text = D.texts(D.document_pieces(P.pages_of(extracted_pages, chosen), "full"))
    return chosen.join(text, DOC_KEYS, "left").select(
        "path", F.coalesce("text", F.lit("")).alias("text")
    )
