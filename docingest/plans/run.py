"""Writing a run's outputs, in the order that keeps them consistent.

A plan (:mod:`docingest.plans.ingest` or :mod:`docingest.plans.stored_files`) is
a set of lazy DataFrames. The functions here write them: text outputs first
(the new parts by themselves, or text files), then the part table, then the reject report, and the catalog **last**, so
the catalog never names an output that was not written. Every table is
written whole to a new folder under ``out_dir`` (never over an input), and
files are written atomically under their exact names, so a failed or
repeated run can simply be run again.

Every ``catalog`` is the catalog table or a version of it
(:mod:`docingest.sources.catalog_versions`); with a version, a run writes only
its own updates, and ``file_catalog`` names the next version.

Each function returns the locations it wrote.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docingest.operators import cases as CASES
from docingest.operators import catalog as C
from docingest.operators import search as SEARCH
from docingest.operators import stored_parts as SP
from docingest.operators import uploads as U
from docingest.sources import catalog_versions as CV
from docingest.sources import part_versions as PV
from docingest.sources import sinks


def _table(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def file_rejects(plan) -> DataFrame:
    """The stored files that a run sets aside, with the reason."""
    return plan.outcomes.where(~F.col("outcome").isin("parts", "file", "empty")).select(
        "object_id", "bucket", "name", "generation", F.col("outcome").alias("reason"), "error")


def run_stored_files(plan, stored: DataFrame | str, catalog: DataFrame | str, out_dir: str, run_date: _dt.date) -> dict[str, str]:
    """Write a whole full-profile run over stored files: text files, parts, part table, rejects, then the catalog."""
    return run_texts(plan.files, None, out_dir) | run_parts(plan, stored, catalog, out_dir, run_date)


def run_outputs(plan, outputs: DataFrame, catalog: DataFrame | str | None, out_dir: str, run_date: _dt.date) -> dict[str, str]:
    """Write a preview or basic run over stored files: text files and PDFs for OCR, the rejects, then the catalog if given.

    ``outputs`` (``path, kind, content``) is written as a table first and then as files in a folder for each kind, bytes
    unchanged. Names that no file system stores stay in the table alone.
    """
    out = {"outputs": sinks.write_table(outputs, _table(out_dir, "outputs"))}
    written = outputs.sparkSession.read.schema(outputs.schema).parquet(out["outputs"]).where(sinks.fits_names("path"))
    for kind in ("text", "ocr"):
        out[kind] = _table(out_dir, kind)
        sinks.write_files(written.where(F.col("kind") == kind), out[kind])
    out["rejects"] = sinks.write_table(file_rejects(plan), _table(out_dir, "rejects"))
    if catalog is not None:
        out["file_catalog"] = run_catalog(catalog, plan.catalog_updates, out_dir, run_date, set_chars=False)
    return out


def run_parts(plan, stored: DataFrame | str, catalog: DataFrame | str, out_dir: str, run_date: _dt.date,
              replace_document: bool = False) -> dict[str, str]:
    """Write a parts run: the new parts, the part table with them, the rejects, then the catalog.

    ``plan`` is a parts plan (decoded text) or a full-profile plan over
    stored files. Parts are upserted by key into ``stored``; with
    ``replace_document`` every older part of a re-ingested document is
    dropped too (a document whose new text is empty then keeps no parts).

    ``stored`` is the part table, or a version of it (:mod:`docingest.sources.part_versions`); then
    only the key buckets of the run's documents are read and written, and
    ``stored_parts`` names the next version.
    """
    out = {"parts": sinks.write_table(plan.parts, _table(out_dir, "parts"))}
    # Reading the written parts spares cutting the texts again for the keys to replace.
    spark = plan.parts.sparkSession
    new_parts = spark.read.schema(plan.parts.schema).parquet(out["parts"]).drop("part_number")
    docs = plan.counted.select(F.col("file_id").alias("DocumentID")) if replace_document else None
    root = _table(out_dir, "stored_parts")
    if isinstance(stored, str):
        out["stored_parts"] = PV.update(spark, stored, root, new_parts, docs)
    else:
        table = SP.upsert_parts(stored, new_parts) if docs is None else SP.replace_documents(stored, new_parts, docs)
        out["stored_parts"] = sinks.write_table(table, root)
    out["rejects"] = sinks.write_table(plan.rejects if hasattr(plan, "rejects") else file_rejects(plan), _table(out_dir, "rejects"))
    out["file_catalog"] = run_catalog(catalog, plan.catalog_updates, out_dir, run_date)
    return out


def run_withdrawal(events: DataFrame, stored: DataFrame, catalog: DataFrame | str, out_dir: str) -> dict[str, str]:
    """Withdraw the documents whose uploaded files were all deleted: from the part table, then from the catalog.

    The report, written first, has a row for each of them: ``file_id, n_files, deleted_at``, the removed parts (``n_parts``) and
    the catalog rows that had been stamped (``n_catalog_rows``).
    """
    n_parts = stored.groupBy(F.col("DocumentID").alias("file_id")).agg(F.count("*").alias("n_parts"))
    stamped = F.coalesce(*[F.col(c).cast("string") for c in C.STAMPS]).isNotNull()
    rows = CV.read(stored.sparkSession, catalog) if isinstance(catalog, str) else catalog
    n_rows = rows.where(stamped).groupBy(F.col("FileID").alias("file_id")).agg(F.count("*").alias("n_catalog_rows"))
    report = U.deleted_documents(events).join(n_parts, "file_id", "left").join(n_rows, "file_id", "left").fillna(0, ["n_parts", "n_catalog_rows"])
    out = {"withdrawn": sinks.write_table(report, _table(out_dir, "withdrawn"))}
    gone = stored.sparkSession.read.schema(report.schema).parquet(out["withdrawn"]).select("file_id")
    kept = SP.without_documents(stored, gone.select(F.col("file_id").alias("DocumentID")))
    out["stored_parts"] = sinks.write_table(kept, _table(out_dir, "stored_parts"))
    root = _table(out_dir, "file_catalog")
    out["file_catalog"] = (CV.withdraw(stored.sparkSession, catalog, root, gone) if isinstance(catalog, str)
                           else sinks.write_table(C.clear_stamps(catalog, gone), root))
    return out


def run_case_export(catalog: DataFrame, stored: DataFrame, out_dir: str) -> dict[str, str]:
    """Write one text file per case with all its stored documents, then the report of the cases.

    The report has ``CaseID, path, n_documents, n_bytes, sha256`` and the keys of the ``missing`` documents.
    """
    spark = stored.sparkSession
    out = {"documents": sinks.write_table(CASES.case_documents(catalog, stored), _table(out_dir, "documents")),
           "text": _table(out_dir, "text")}
    documents = spark.read.parquet(out["documents"])
    out["written"] = sinks.write_pieces(
        CASES.case_pieces(documents, stored), out["text"], CASES.PIECE_ORDER, _table(out_dir, "written"))
    cases = CASES.case_summary(documents).join(spark.read.parquet(out["written"]), "path")
    out["cases"] = sinks.write_table(
        cases.select("CaseID", "path", "n_documents", "n_bytes", "sha256", "missing"), _table(out_dir, "cases"))
    return out


def run_search_index(extracted_pages: DataFrame, docs: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the search index of ``docs`` as it is built, by document, and then in word order.

    Sorting reads its input twice, to find the ranges and to deal the rows out; from the first table, that costs no
    second look at the texts.
    """
    tasks = SEARCH.n_tasks(extracted_pages)
    index = SEARCH.search_index(extracted_pages, docs, tasks)
    out = {"by_document": sinks.write_table(index, _table(out_dir, "by_document"))}
    built = index.sparkSession.read.schema(index.schema).parquet(out["by_document"])
    out["by_word"] = sinks.write_table(SEARCH.sorted_by_word(built, tasks), _table(out_dir, "by_word"))
    return out


def run_files(plan, catalog: DataFrame | str | None, text_root: str, out_dir: str,
              run_date: _dt.date, set_chars: bool = True) -> dict[str, str]:
    """Write a text-file run over stored files: the files, any OCR hand-overs, then the catalog.

    Texts are streamed into their files page by page (``plan.pieces``), and the table ``written`` lists the files with
    their sizes and digests. PDFs for OCR (preview and basic profiles) are copied, bytes unchanged, under ``{out_dir}/ocr``.
    Names that no file system stores are left out and listed in the table ``unwritten``. ``set_chars`` stamps the
    character count too (full profile). Without a catalog nothing is stamped.
    """
    fits = sinks.fits_names("path")
    out = {"text": text_root, "ocr": _table(out_dir, "ocr")}
    out["written"] = sinks.write_pieces(plan.pieces.where(fits), text_root, ["seq"], _table(out_dir, "written"))
    sinks.write_files(plan.handovers.where(fits).select("path", "content"), out["ocr"])
    names = plan.pieces.select("path").unionByName(plan.handovers.select("path"))
    out["unwritten"] = sinks.write_table(names.where(~fits).distinct(), _table(out_dir, "unwritten"))
    if catalog is not None:
        out["file_catalog"] = run_catalog(catalog, plan.catalog_updates, out_dir, run_date, set_chars)
    return out


def run_texts(texts: DataFrame, rejects: DataFrame | None, out_dir: str, path_col: str = "path", is_file: str = "true") -> dict[str, str]:
    """Write the texts of a run: its rows as a table, then from it the text files, then the rejects if given.

    ``is_file`` is the condition under which a row's ``text`` becomes the file named by ``path_col``. Names that no
    file system stores stay in the table alone.
    """
    out = {"texts": sinks.write_table(texts, _table(out_dir, "texts")), "text": _table(out_dir, "text")}
    written = texts.sparkSession.read.parquet(out["texts"])
    files = written.where(F.expr(is_file) & sinks.fits_names(path_col))
    sinks.write_text_files(files.select(F.col(path_col).alias("path"), "text"), out["text"])
    if rejects is not None:
        out["rejects"] = sinks.write_table(rejects, _table(out_dir, "rejects"))
    return out


def run_catalog(catalog: DataFrame | str, updates: DataFrame, out_dir: str, run_date: _dt.date, set_chars: bool = True) -> str:
    """Write the catalog with a run's updates to a new location, after the run's outputs."""
    root = _table(out_dir, "file_catalog")
    if isinstance(catalog, str):
        return CV.update(updates.sparkSession, catalog, root, updates, run_date, set_chars)
    return sinks.write_table(C.apply_updates(catalog, updates, run_date, set_chars=set_chars), root)
