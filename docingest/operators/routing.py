"""Which documents need OCR, and where each document goes.

The OCR tool leaves its name in the PDF ``/Creator`` entry. A PDF without
that marker still needs OCR, even if it already has a text layer; a PDF with
no Info dictionary at all needs OCR too.

Profiles differ only in how the marker is matched: ``full`` ignores case,
``preview`` and ``basic`` require it in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docingest.functions import names as N
from docingest.functions.common import as_col

# Name the OCR tool writes into the /Creator entry of the PDFs it produces.
OCR_MARKER = "ocrmypdf"

CREATOR_KEY = "/Creator"

DOC_KEYS = ["bucket", "name"]


def info_values(pdf_info: DataFrame, key: str = CREATOR_KEY) -> DataFrame:
    """One value per PDF for an Info entry (key compared exactly).

    Repeated deliveries of an entry are copies; ``max`` keeps one of them and
    aggregates partially before the shuffle.
    """
    return (
        pdf_info.where(F.col("info_key") == F.lit(key))
        .groupBy(*DOC_KEYS)
        .agg(F.max("info_value").alias("value"))
    )


def metadata_value(docs: DataFrame, pdf_info: DataFrame, key: str = CREATOR_KEY) -> DataFrame:
    """``docs`` with ``value``: the Info entry ``key`` of each file, ``''`` when absent."""
    return docs.join(info_values(pdf_info, key), DOC_KEYS, "left").withColumn(
        "value", F.coalesce(F.col("value"), F.lit(""))
    )


def has_ocr_marker(creator, profile: str = "full") -> Column:
    """True when the creator shows the OCR tool, under the profile's case rule."""
    creator = F.coalesce(as_col(creator), F.lit(""))
    if profile == "full":
        creator = F.lower(creator)
    elif profile not in ("preview", "basic"):
        raise ValueError(f"unknown profile: {profile!r}")
    return creator.contains(OCR_MARKER)


def needs_ocr(file_type, creator, profile: str = "full") -> Column:
    """True for a PDF whose creator lacks the OCR marker; false for anything else."""
    return (as_col(file_type) == "pdf") & ~has_ocr_marker(creator, profile)


def with_creator(docs: DataFrame, pdf_info: DataFrame) -> DataFrame:
    """``docs`` with ``file_type`` and ``creator`` (null when the PDF has no entry)."""
    creators = info_values(pdf_info).withColumnRenamed("value", "creator")
    return docs.join(creators, DOC_KEYS, "left").withColumn("file_type", N.file_type("name"))


def needs_ocr_table(docs: DataFrame, pdf_info: DataFrame) -> DataFrame:
    """Supported documents with the OCR decision under the full and preview rules."""
    d = with_creator(docs, pdf_info).where(F.col("file_type").isin(*N.SUPPORTED_TYPES))
    return d.select(
        *DOC_KEYS,
        "file_type",
        "creator",
        needs_ocr("file_type", "creator", "full").alias("needs_ocr_full"),
        needs_ocr("file_type", "creator", "preview").alias("needs_ocr_preview"),
    )


def route(name, creator, profile: str = "full") -> Column:
    """``extract``, ``ocr`` or ``reject`` for a file."""
    ftype = N.file_type(name)
    return (
        F.when(~ftype.isin(*N.SUPPORTED_TYPES), F.lit("reject"))
        .when(needs_ocr(ftype, creator, profile), F.lit("ocr"))
        .otherwise(F.lit("extract"))
    )


def route_documents(docs: DataFrame, pdf_info: DataFrame) -> DataFrame:
    """Full-profile route and output name of every document.

    Extracted text goes to the name before its first ``.`` plus ``.txt``; a
    PDF for OCR is handed over under its own name; rejects get no name.
    """
    d = with_creator(docs, pdf_info).withColumn("route", route("name", "creator", "full"))
    dest = (
        F.when(F.col("route") == "extract", N.output_name("name", "full"))
        .when(F.col("route") == "ocr", F.col("name"))
    )
    return d.select(*DOC_KEYS, "route", dest.alias("dest_name"))


def ocr_queue(docs: DataFrame, pdf_info: DataFrame, page_counts: DataFrame) -> DataFrame:
    """PDFs to hand over for OCR under the preview rule, with hand-over names.

    ``page_counts`` gives ``n_pages`` per document.
    """
    d = with_creator(docs, pdf_info).where(needs_ocr("file_type", "creator", "preview"))
    return d.join(page_counts, DOC_KEYS, "left").select(
        *DOC_KEYS,
        N.output_name("name", "preview", ".pdf").alias("ocr_name"),
        F.coalesce("n_pages", F.lit(0).cast("bigint")).alias("n_pages"),
    )
