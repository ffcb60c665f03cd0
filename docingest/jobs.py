"""Named jobs over a folder of tables, one function each.

Every function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` (``{tables_dir}/{table}.parquet``) and returns a DataFrame.
Jobs that write (files, part tables, catalogs, stream state) write under a
fresh folder below the session's checkpoint folder and return what they
wrote, read back.

Parameters that production runs would change are keyword arguments with
the values these jobs are defined for.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docingest import session as S
from docingest.functions import dates as DT
from docingest.functions import parts as PF
from docingest.functions import text as T
from docingest.operators import catalog as C
from docingest.operators import documents as D
from docingest.operators import pages as P
from docingest.operators import parts as OP
from docingest.operators import readiness as READY
from docingest.operators import routing as R
from docingest.operators import stored_parts as SP
from docingest.operators import uploads as U
from docingest.plans import ingest as I
from docingest.plans import run as RUN
from docingest.sources import sinks
from docingest.sources.tables import read_table

DOC_KEYS = P.DOC_KEYS
PAGE_KEYS = P.PAGE_KEYS

# Part size of the checking jobs below; stored records use PF.DEFAULT_MAX_BYTES.
CHECK_MAX_BYTES = 1000
# Processing date the catalog jobs stamp.
RUN_DATE = _dt.date(2024, 1, 1)


def _pages(spark, tables_dir, *cols):
    return read_table(spark, tables_dir, "extracted_pages").select(*PAGE_KEYS, *cols)


def _docs(spark, tables_dir) -> DataFrame:
    """Distinct documents of the decoded text; reads no page text."""
    return read_table(spark, tables_dir, "extracted_pages").select(*DOC_KEYS).distinct()


# ---------------------------------------------------------------- pages and text

def drop_empty_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PDF pages that hold some text; pages of blanks stay."""
    pages = P.distinct_pages(_pages(spark, tables_dir, "page_text"))
    return P.drop_empty_pages(pages).select(*PAGE_KEYS, "page_text")


def limit_pages(spark: SparkSession, tables_dir: str, max_pages: int = 10) -> DataFrame:
    """First ``max_pages`` pages of each PDF, empty ones counted."""
    pages = P.distinct_pages(_pages(spark, tables_dir, "page_text"))
    return P.limit_pages(pages, max_pages).select(*PAGE_KEYS, "page_text")


def page_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per page with size and emptiness flags."""
    return P.page_rows(P.distinct_pages(_pages(spark, tables_dir, "page_text")))


def concat_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each PDF's non-empty pages joined in order, each ended by a newline."""
    return P.concat_pages(P.distinct_pages(_pages(spark, tables_dir, "page_text")))


def reverse_line_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-empty page, every line's words reversed."""
    return P.reverse_line_words(P.distinct_pages(_pages(spark, tables_dir, "page_text")))


def reverse_rtl_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-empty page, right-to-left lines' words reversed, other lines kept."""
    return P.reverse_rtl_lines(P.distinct_pages(_pages(spark, tables_dir, "page_text")))


def char_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code points of every decoded text row."""
    rows = _pages(spark, tables_dir, "page_text")  # measured where it is read; no text is shuffled
    return P.distinct_pages(rows.select(*PAGE_KEYS, T.char_count("page_text").alias("n_chars")))


def utf8_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTF-8 encoding and byte count of every decoded text row."""
    rows = P.distinct_pages(_pages(spark, tables_dir, "page_text"))
    return rows.select(
        *PAGE_KEYS, T.utf8_bytes("page_text").alias("bytes"), T.utf8_length("page_text").alias("n_bytes")
    )


def document_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-profile text of every supported document, with its character count."""
    pages = read_table(spark, tables_dir, "extracted_pages")
    return D.document_text(P.distinct_pages(pages, ["page_text"]), P.documents(pages), "full")


def processing_date(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """Every document stamped with the run's processing date."""
    day = DT.resolve_run_date(spark, run_date)
    return _docs(spark, tables_dir).select(*DOC_KEYS, DT.processing_date(day).alias("POCCreateDate"))


# ---------------------------------------------------------------- parts

def _raw_pieces(spark, tables_dir):
    return D.raw_pieces(P.distinct_pages(_pages(spark, tables_dir, "page_text")))


def split_parts(spark: SparkSession, tables_dir: str, max_bytes: int = CHECK_MAX_BYTES) -> DataFrame:
    """Parts at fixed byte offsets; a character on a cut is lost."""
    return OP.cut_parts(_raw_pieces(spark, tables_dir), DOC_KEYS, max_bytes, "drop")


def split_parts_lossless(spark: SparkSession, tables_dir: str,
                         max_bytes: int = CHECK_MAX_BYTES) -> DataFrame:
    """Parts of at most ``max_bytes`` that never split a character."""
    return OP.cut_parts(_raw_pieces(spark, tables_dir), DOC_KEYS, max_bytes, "keep")


def count_parts(spark: SparkSession, tables_dir: str, max_bytes: int = CHECK_MAX_BYTES) -> DataFrame:
    """Bytes and number of parts of every document's text."""
    sizes = D.text_sizes(read_table(spark, tables_dir, "extracted_pages"), None).withColumn(
        "parts", OP.part_count("n_bytes", max_bytes, "drop"))
    return _docs(spark, tables_dir).join(sizes, DOC_KEYS, "left").select(
        *DOC_KEYS,
        F.coalesce("n_bytes", F.lit(0).cast("bigint")).alias("n_bytes"),
        F.coalesce("parts", F.lit(0)).alias("parts"),
    )


def number_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of each stored part within its document."""
    return SP.number_parts(read_table(spark, tables_dir, "stored_parts"))


def part_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputed key, FileID and Path of each stored part, and whether they agree."""
    return SP.part_keys(read_table(spark, tables_dir, "stored_parts"))


def stale_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored parts beyond their document's current part count."""
    return SP.stale_parts(read_table(spark, tables_dir, "stored_parts"))


def parts_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document checks of the stored parts."""
    return SP.parts_integrity_check(read_table(spark, tables_dir, "stored_parts"))


def reassemble_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents put back together where all their parts are present."""
    return SP.reassemble_documents(read_table(spark, tables_dir, "stored_parts"))


def part_records(spark: SparkSession, tables_dir: str, max_bytes: int = CHECK_MAX_BYTES) -> DataFrame:
    """Stored documents re-cut at ``max_bytes`` with every stored field rebuilt."""
    return SP.rebuild_from_parts(read_table(spark, tables_dir, "stored_parts"), max_bytes, "drop")


def refresh_part_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New part table with the catalog's present case and document type on every part."""
    table = SP.refresh_metadata(read_table(spark, tables_dir, "stored_parts"), read_table(spark, tables_dir, "file_catalog"))
    return spark.read.parquet(sinks.write_table(table, S.run_dir(spark, "stored-parts")))


# ---------------------------------------------------------------- routing and metadata

def metadata_value(spark: SparkSession, tables_dir: str, key: str = R.CREATOR_KEY) -> DataFrame:
    """One PDF Info entry per document, ``''`` when absent."""
    info = read_table(spark, tables_dir, "pdf_info")
    return R.metadata_value(_docs(spark, tables_dir), info, key).select(*DOC_KEYS, "value")


def needs_ocr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OCR decision of every supported document under the full and preview rules."""
    return R.needs_ocr_table(_docs(spark, tables_dir), read_table(spark, tables_dir, "pdf_info"))


def route_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-profile route and output name of every document."""
    return R.route_documents(_docs(spark, tables_dir), read_table(spark, tables_dir, "pdf_info"))


def ocr_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PDFs to hand over for OCR (preview rule) and their page counts."""
    pages = _pages(spark, tables_dir)
    counts = pages.where(F.col("page_number").isNotNull()).groupBy(*DOC_KEYS).agg(
        F.count_distinct("page_number").alias("n_pages")
    )
    return R.ocr_queue(_docs(spark, tables_dir), read_table(spark, tables_dir, "pdf_info"), counts)


# ---------------------------------------------------------------- catalog

def distinct_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One CaseID and DocumentTypeID per catalog key."""
    return C.distinct_metadata(read_table(spark, tables_dir, "file_catalog"))


def catalog_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog keys with repeated or conflicting rows."""
    return C.catalog_conflicts(read_table(spark, tables_dir, "file_catalog"))


def lookup_case_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CaseID of every catalogued document."""
    return C.lookup_case_id(_docs(spark, tables_dir), read_table(spark, tables_dir, "file_catalog"))


def lookup_document_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DocumentTypeID of every catalogued document."""
    return C.lookup_document_type(
        _docs(spark, tables_dir), read_table(spark, tables_dir, "file_catalog")
    )


def missing_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with no catalog row."""
    return C.missing_metadata(_docs(spark, tables_dir), read_table(spark, tables_dir, "file_catalog"))


def scan_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows of the documents' keys."""
    keys = C.with_file_id(_docs(spark, tables_dir)).select("file_id")
    return C.scan_catalog(read_table(spark, tables_dir, "file_catalog"), keys)


def case_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case, how many of its documents are stored, ready, waiting for OCR or absent."""
    return READY.case_readiness(
        read_table(spark, tables_dir, "file_catalog"), read_table(spark, tables_dir, "stored_parts"),
        _docs(spark, tables_dir), read_table(spark, tables_dir, "pdf_info"))


def export_case_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text file per case with all its stored documents, and the documents still missing."""
    out = RUN.run_case_export(
        read_table(spark, tables_dir, "file_catalog"), read_table(spark, tables_dir, "stored_parts"), S.run_dir(spark, "cases"))
    return spark.read.parquet(out["cases"])


def match_uncatalogued_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with no catalog row under their key, and the catalog entry that shares their document number."""
    return C.match_uncatalogued(_docs(spark, tables_dir), read_table(spark, tables_dir, "file_catalog"))


def update_where(spark: SparkSession, tables_dir: str,
                 condition: str = "CharsCount IS NULL AND DocumentTypeID = 7",
                 updates: dict | None = None) -> DataFrame:
    """Mark never-counted catalog rows of one document type as pending."""
    updates = updates if updates is not None else {"Path": "pending.txt", "CharsCount": 0}
    return C.update_where(read_table(spark, tables_dir, "file_catalog"), condition, updates)


def _stamped_catalog(spark, tables_dir, updates, run_date, set_chars) -> DataFrame:
    return spark.read.parquet(RUN.run_catalog(
        read_table(spark, tables_dir, "file_catalog"), updates, S.run_dir(spark, "catalog"),
        DT.resolve_run_date(spark, run_date), set_chars))


def update_catalog(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """New catalog table for a full-profile run into text files; to be run once those are written."""
    plan = I.plan_files(read_table(spark, tables_dir, "extracted_pages"), read_table(spark, tables_dir, "pdf_info"))
    return _stamped_catalog(spark, tables_dir, plan.catalog_updates, run_date, True)


def update_catalog_preview(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """New catalog table for a preview run, path and date on both routes; to be run once its files are written."""
    plan = I.plan_preview(read_table(spark, tables_dir, "extracted_pages"), read_table(spark, tables_dir, "pdf_info"))
    return _stamped_catalog(spark, tables_dir, plan.catalog_updates, run_date, False)


# ---------------------------------------------------------------- end-to-end

def _parts_plan(spark, tables_dir, max_bytes=PF.DEFAULT_MAX_BYTES) -> I.PartsPlan:
    return I.plan_parts(
        read_table(spark, tables_dir, "extracted_pages"),
        read_table(spark, tables_dir, "pdf_info"),
        read_table(spark, tables_dir, "file_catalog"),
        max_bytes,
    )


def _run_parts(spark, tables_dir, max_bytes, replace_document=False) -> dict[str, str]:
    """Write a full-profile run into parts below a new folder; the locations of its tables."""
    return RUN.run_parts(
        _parts_plan(spark, tables_dir, max_bytes), read_table(spark, tables_dir, "stored_parts"),
        read_table(spark, tables_dir, "file_catalog"), S.run_dir(spark, "ingest"), RUN_DATE, replace_document)


def ingest_extracted_to_parts(spark: SparkSession, tables_dir: str,
                              max_bytes: int = PF.DEFAULT_MAX_BYTES) -> DataFrame:
    """Parts of every ready, catalogued document, with case and type from the catalog.

    The run also writes the part table with them, the rejects and the stamped catalog beside them.
    """
    return spark.read.parquet(_run_parts(spark, tables_dir, max_bytes)["parts"])


def ingest_changed_documents(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Every document that counts, and whether it is new, changed or current; the first two are ingested.

    The run writes their parts into the part table and then stamps their catalog rows. Run with the tables it wrote, it
    finds only current documents, as long as none is modified on the day of the run or later.
    """
    plan = I.plan_parts(
        read_table(spark, tables_dir, "extracted_pages"), read_table(spark, tables_dir, "pdf_info"),
        read_table(spark, tables_dir, "file_catalog"), changed_only=True)
    root = S.run_dir(spark, "changes")
    RUN.run_parts(plan, read_table(spark, tables_dir, "stored_parts"), read_table(spark, tables_dir, "file_catalog"),
                  root, DT.resolve_run_date(spark, run_date))
    sizes = plan.counted.select("file_id", "n_chars", F.col("parts").cast("int").alias("parts"))
    report = plan.candidates.join(sizes, "file_id", "left").select(
        "file_id", "bucket", "name", "last_ingested", "action", "n_chars", "parts")
    return spark.read.parquet(sinks.write_table(report, f"{root}/documents"))


def withdraw_deleted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose uploaded files were all deleted, with what was removed of them.

    The run writes the part table without them and the catalog without their stamps.
    """
    out = RUN.run_withdrawal(
        read_table(spark, tables_dir, "upload_events"), read_table(spark, tables_dir, "stored_parts"),
        read_table(spark, tables_dir, "file_catalog"), S.run_dir(spark, "withdrawal"))
    return spark.read.parquet(out["withdrawn"])


def ingest_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of a full-profile run counted by outcome."""
    return I.run_report(_parts_plan(spark, tables_dir))


def reingest_replace_document(spark: SparkSession, tables_dir: str,
                              max_bytes: int = PF.DEFAULT_MAX_BYTES) -> DataFrame:
    """New part table where each re-ingested document keeps no older parts; the catalog is stamped after it."""
    return spark.read.parquet(_run_parts(spark, tables_dir, max_bytes, replace_document=True)["stored_parts"])


def ingest_extracted_to_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text file per ready document, full profile; the rejects and the stamped catalog are written after them."""
    plan = I.plan_files(read_table(spark, tables_dir, "extracted_pages"), read_table(spark, tables_dir, "pdf_info"))
    root = S.run_dir(spark, "files")
    out = RUN.run_texts(plan.files, plan.rejects, root)
    RUN.run_catalog(read_table(spark, tables_dir, "file_catalog"), plan.catalog_updates, root, RUN_DATE)
    return spark.read.parquet(out["texts"])


def ingest_extracted_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview-profile routes, names and texts; text files, rejects and the stamped catalog are written too."""
    plan = I.plan_preview(read_table(spark, tables_dir, "extracted_pages"), read_table(spark, tables_dir, "pdf_info"))
    root = S.run_dir(spark, "preview")
    out = RUN.run_texts(plan.documents, plan.rejects, root, "dest_name", "written")
    RUN.run_catalog(read_table(spark, tables_dir, "file_catalog"), plan.catalog_updates, root, RUN_DATE, set_chars=False)
    return spark.read.parquet(out["texts"]).drop("written")


def ingest_extracted_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic profile on decoded text: every text file written and every PDF handed over for OCR."""
    plan = I.plan_basic(read_table(spark, tables_dir, "extracted_pages"), read_table(spark, tables_dir, "pdf_info"))
    out = RUN.run_texts(plan.outputs, plan.rejects, S.run_dir(spark, "basic"), "dest_name", "route = 'text'")
    return spark.read.parquet(out["texts"])


def pending_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live latest version of every uploaded name."""
    return U.pending_uploads(read_table(spark, tables_dir, "upload_events"))


def storage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes that each bucket held at the end of every day."""
    return U.storage_history(read_table(spark, tables_dir, "upload_events"))


def search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-text index of every extracted document, stored in the order of its words."""
    ready = route_documents(spark, tables_dir).where(F.col("route") == "extract")
    return spark.read.parquet(RUN.run_search_index(
        read_table(spark, tables_dir, "extracted_pages"), ready, S.run_dir(spark, "search-index"))["by_word"])


def write_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the DOCX documents' texts as files and read them back.

    Texts whose names no file system stores are kept in the run's table of texts and come from there.
    """
    out = RUN.run_texts(I.docx_text_files(read_table(spark, tables_dir, "extracted_pages")), None, S.run_dir(spark, "text-files"))
    texts, fits = spark.read.parquet(out["texts"]), sinks.fits_names("path")
    read = sinks.read_files(spark, out["text"], texts.where(fits).select("path"))
    missing = F.col("error").isNotNull()
    stored = read.select("path", F.when(missing, F.raise_error("error").cast("binary")).otherwise(F.col("content")).alias("content"), "n_bytes")
    return stored.unionByName(texts.where(~fits).select(
        "path", T.utf8_bytes("text").alias("content"), T.utf8_length("text").cast("bigint").alias("n_bytes")))


def ingest_extracted_stream(spark: SparkSession, tables_dir: str,
                            max_bytes: int = PF.DEFAULT_MAX_BYTES) -> DataFrame:
    """The flagship as a restartable stream over the decoded text; its final parts."""
    from docingest.streaming import ingest as SI

    work = S.run_dir(spark, "stream")
    run = SI.ExtractedStream(spark, tables_dir, work, max_bytes=max_bytes, run_date=RUN_DATE)
    run.run_available()
    return run.current_parts()


# ---------------------------------------------------------------- stored files

def _uploaded(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "bucket_objects")


def _decoded(spark, tables_dir, profile: str = "full") -> DataFrame:
    from docingest.plans import stored_files as O

    return O.decode_files(_uploaded(spark, tables_dir), profile)


def _stored_files_plan(spark, tables_dir, profile: str = "full", max_bytes: int = PF.DEFAULT_MAX_BYTES):
    from docingest.plans import stored_files as O

    uploaded = _uploaded(spark, tables_dir)
    decoded = O.decode_files(uploaded, profile)
    catalog = read_table(spark, tables_dir, "file_catalog")
    return O.plan_stored_files(uploaded, catalog, decoded, profile, max_bytes)


def file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored name under the naming rules: type, keys and output names."""
    from docingest.functions import names as N

    uploaded = _uploaded(spark, tables_dir).select("object_id", "bucket", "name")
    return uploaded.select(
        "object_id", "bucket", "name",
        N.file_type("name").alias("file_type"),
        N.is_supported("name").alias("supported"),
        N.base_name("name").alias("base_name"),
        N.file_id("name", "full").alias("file_id_full"),
        N.file_id("name", "preview").alias("file_id_preview"),
        N.file_id("name", "stem").alias("file_id_stem"),
        N.output_name("name", "full").alias("text_name_full"),
        N.output_name("name", "preview").alias("text_name_preview"),
        N.output_name("name", "basic").alias("text_name_basic"),
        N.output_name("name", "preview", ".pdf").alias("ocr_name_preview"),
        N.join_path("bucket", "name").alias("path"),
    )


def sanitize_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored root name reduced to ASCII letters, digits and ``-``."""
    from docingest.functions import names as N

    buckets = _uploaded(spark, tables_dir).select("bucket").distinct()
    return buckets.select("bucket", N.sanitize_bucket("bucket").alias("output_bucket"))


def filter_supported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored object versions whose type is exactly ``pdf`` or ``docx``."""
    from docingest.functions import names as N

    uploaded = _uploaded(spark, tables_dir).select("object_id", "bucket", "name", "generation", "size")
    return uploaded.where(N.is_supported("name")).withColumn("file_type", N.file_type("name"))


def pdf_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Info entries of every stored PDF version, one row per entry; no page is read."""
    from docingest.functions import names as N
    from docingest.sources import decode as DEC

    pdfs = _uploaded(spark, tables_dir).where(N.file_type("name") == "pdf").select(
        "object_id", "bucket", "name", "generation", "content"
    )
    decoded = DEC.decode_documents(pdfs, skip_pages=DEC.never_read_pages, hand_over=False)
    return decoded.select(
        "object_id", "bucket", "name", "generation", "error",
        F.explode_outer("metadata").alias("info_key", "info_value"),
    )


def pdf_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every page of every stored PDF version, in page order from 0."""
    from docingest.functions import names as N
    from docingest.sources import decode as DEC

    pdfs = _uploaded(spark, tables_dir).where(N.file_type("name") == "pdf").select(
        "object_id", "bucket", "name", "generation", "content"
    )
    decoded = DEC.decode_documents(pdfs)
    return decoded.select(
        "object_id", "bucket", "name", "generation",
        F.posexplode("page_texts").alias("page_number", "page_text"),
    ).withColumn("page_number", F.col("page_number").cast("int"))


def docx_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole text of every stored DOCX version, or why it could not be read."""
    from docingest.functions import names as N
    from docingest.sources import decode as DEC

    docs = _uploaded(spark, tables_dir).where(N.file_type("name") == "docx").select(
        "object_id", "bucket", "name", "generation", "content"
    )
    return DEC.decode_documents(docs).select(
        "object_id", "bucket", "name", "generation", F.col("body").alias("text"),
        T.char_count("body").alias("n_chars"), "error",
    )


def extract_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-profile route, final text and output name of every current stored file."""
    from docingest.functions import names as N
    from docingest.plans import stored_files as O

    uploaded = _uploaded(spark, tables_dir)
    decoded = O.decode_files(uploaded, "full")
    base = O._base(uploaded, decoded, "full").where(F.col("is_current"))
    ready = decoded.join(base.where(F.col("route") == "extract").select("object_id"),
                         "object_id", "left_semi")
    text = D.texts(O._texts(ready, "full"))
    out = base.join(text, ["bucket", "name"], "left")
    is_text = F.col("route") == "extract"
    txt = F.when(is_text, F.coalesce("text", F.lit("")))
    return out.select(
        "object_id", "bucket", "name", "generation", "route",
        F.when(is_text, N.output_name("name", "full")).when(F.col("route") == "ocr", F.col("name"))
        .alias("dest_name"),
        txt.alias("text"), T.char_count(txt).alias("n_chars"), "error",
    )


def ingest_files_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every stored object version in a full-profile run."""
    return _stored_files_plan(spark, tables_dir).outcomes


def collect_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object versions a full-profile run sets aside, with the reason."""
    from docingest.plans import stored_files as O

    outcomes = _stored_files_plan(spark, tables_dir).outcomes
    return outcomes.where(F.col("outcome").isin(*O.REJECT_REASONS)).select(
        "object_id", "bucket", "name", "generation", F.col("outcome").alias("reason"), "error"
    )


def route_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each extracted current file's text goes: parts, a text file, or a bad request."""
    from docingest.plans import stored_files as O

    outcomes = _stored_files_plan(spark, tables_dir).outcomes.where(F.col("route") == "extract")
    return outcomes.select(
        "object_id", "bucket", "name", "generation", "destination",
        O.destination_target("destination").alias("target"),
    )


def ingest_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored object versions of a full-profile run counted by outcome."""
    outcomes = _stored_files_plan(spark, tables_dir).outcomes
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_files"))


def _run_stored_files(spark, tables_dir, max_bytes=PF.DEFAULT_MAX_BYTES) -> dict[str, str]:
    """Write a full-profile run over the stored files below a new folder; the locations of its outputs."""
    return RUN.run_stored_files(
        _stored_files_plan(spark, tables_dir, "full", max_bytes), read_table(spark, tables_dir, "stored_parts"),
        read_table(spark, tables_dir, "file_catalog"), S.run_dir(spark, "stored-files"), RUN_DATE)


def ingest_to_parts(spark: SparkSession, tables_dir: str,
                    max_bytes: int = PF.DEFAULT_MAX_BYTES) -> DataFrame:
    """Parts of every current stored file sent to the datastore, full profile.

    The run also writes the text files of those sent to storage, the part table, the rejects and, last, the catalog.
    """
    return spark.read.parquet(_run_stored_files(spark, tables_dir, max_bytes)["parts"])


def ingest_to_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text files of every current stored file sent to storage; the run writes all that :func:`ingest_to_parts` does."""
    return spark.read.parquet(_run_stored_files(spark, tables_dir)["texts"])


def update_catalog_from_files(spark: SparkSession, tables_dir: str, run_date=RUN_DATE) -> DataFrame:
    """The catalog after a full-profile run over the stored files."""
    from docingest.plans import stored_files as O

    plan = _stored_files_plan(spark, tables_dir, "full")
    catalog = read_table(spark, tables_dir, "file_catalog")
    return O.apply_catalog(catalog, plan, DT.resolve_run_date(spark, run_date))


def ingest_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview profile over the stored files: every text file and every PDF copied for OCR; the catalog is stamped last."""
    plan = _stored_files_plan(spark, tables_dir, "preview")
    out = RUN.run_outputs(plan, _handover_outputs(plan), read_table(spark, tables_dir, "file_catalog"), S.run_dir(spark, "preview"), RUN_DATE)
    return spark.read.parquet(out["outputs"])


def convert_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic profile over the stored files: every text file and every PDF copied for OCR, all written."""
    plan = _stored_files_plan(spark, tables_dir, "basic")
    return spark.read.parquet(RUN.run_outputs(plan, _handover_outputs(plan), None, S.run_dir(spark, "basic"), RUN_DATE)["outputs"])


def _handover_outputs(plan) -> DataFrame:
    text = plan.files.select(
        "path", F.lit("text").alias("kind"), T.utf8_bytes("text").alias("content"), "n_chars"
    )
    ocr = plan.handovers.select(
        "path", F.lit("ocr").alias("kind"), "content", F.lit(None).cast("bigint").alias("n_chars")
    )
    return text.unionByName(ocr).withColumn("n_bytes", F.length("content").cast("bigint"))


def write_binary_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand the preview run's OCR-bound PDFs over, bytes unchanged, and read them back."""
    plan = _stored_files_plan(spark, tables_dir, "preview")
    root = S.run_dir(spark, "ocr-handover")
    # A name too long for any file system is not written and comes back with the reason.
    sinks.write_files(plan.handovers.where(sinks.fits_names("path")).select("path", "content"), root)
    return sinks.read_files(spark, root, plan.handovers.select("path"))


def ingest_files_stream(spark: SparkSession, tables_dir: str,
                        max_bytes: int = PF.DEFAULT_MAX_BYTES) -> DataFrame:
    """Stored files ingested as a restartable stream of upload notifications; its final parts."""
    from docingest.streaming import uploads as SU

    work = S.run_dir(spark, "upload-stream")
    run = SU.UploadStream(spark, tables_dir, work, max_bytes=max_bytes, run_date=RUN_DATE)
    run.run_available()
    return run.current_parts()
