"""Writing whole runs: outputs first, the catalog last, each to a new location."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

import compare
from table_folders import table_dirs
from docingest import jobs
from docingest.operators import catalog as C
from docingest.operators import stored_parts as SP
from docingest.plans import ingest as I
from docingest.plans import stored_files as O
from docingest.plans import run as RUN
from docingest.sources import sinks
from docingest.sources.tables import CATALOG_COLUMNS, PART_COLUMNS, read_table
from test_sinks import listing
from test_stored_files import UPLOADED, T0

DAY = dt.date(2024, 1, 1)


def test_parts_run_writes_table_rejects_and_catalog(spark, tmp_path):
    tables = table_dirs()[0]
    pages, info = read_table(spark, tables, "extracted_pages"), read_table(spark, tables, "pdf_info")
    catalog, stored = read_table(spark, tables, "file_catalog"), read_table(spark, tables, "stored_parts")
    plan = I.plan_parts(pages, info, catalog)
    out = RUN.run_parts(plan, stored, catalog, str(tmp_path / "run"), DAY)

    got = [r.asDict() for r in spark.read.parquet(out["stored_parts"]).collect()]
    want = [r.asDict() for r in SP.upsert_parts(stored, plan.parts.drop("part_number")).collect()]
    assert not compare.diff(got, want, PART_COLUMNS)
    cat = spark.read.parquet(out["file_catalog"])
    assert cat.count() == catalog.count()
    want_cat = [r.asDict() for r in C.apply_updates(catalog, plan.catalog_updates, DAY).collect()]
    assert not compare.diff([r.asDict() for r in cat.collect()], want_cat, CATALOG_COLUMNS)
    reasons = {r["reason"] for r in spark.read.parquet(out["rejects"]).collect()}
    assert reasons <= {"unsupported_type", "ocr", "missing_metadata", "superseded"}

    again = RUN.run_parts(plan, stored, catalog, str(tmp_path / "run"), DAY)
    assert not compare.diff([r.asDict() for r in spark.read.parquet(again["stored_parts"]).collect()],
                            want, PART_COLUMNS)


def test_ingestion_job_writes_every_table_of_its_run(spark):
    tables = table_dirs()[0]
    parts = jobs.ingest_extracted_to_parts(spark, tables)
    run = parts.inputFiles()[0].rsplit("/", 2)[0]
    keys = {r[0] for r in spark.read.parquet(f"{run}/stored_parts").select("part_key").collect()}
    old = {r[0] for r in read_table(spark, tables, "stored_parts").select("part_key").collect()}
    assert keys == old | {r[0] for r in parts.select("part_key").collect()}
    assert spark.read.parquet(f"{run}/rejects").count()
    assert spark.read.parquet(f"{run}/file_catalog").where(F.col("POCCreateDate") == DAY).count()


def test_basic_job_writes_text_files(spark):
    rows = jobs.ingest_extracted_basic(spark, table_dirs()[0])
    root = rows.inputFiles()[0].rsplit("/", 2)[0]
    written = {r["path"]: bytes(r["content"]).decode() for r in sinks.read_files(
        spark, f"{root}/text", rows.where("route = 'text'").select(F.col("dest_name").alias("path"))).collect()}
    assert written == {r["dest_name"]: r["text"] for r in rows.where("route = 'text'").collect()}


def _files(root):
    return {os.path.relpath(os.path.join(folder, f), root) for folder, _, names in os.walk(root)
            for f in names if not f.endswith(".crc")}


def test_file_jobs_write_texts_rejects_and_catalog(spark):
    tables = table_dirs()[0]
    for job, path, files in [(jobs.ingest_extracted_to_files, "path", "true"),
                             (jobs.ingest_extracted_preview, "dest_name", "route = 'text'")]:
        rows = job(spark, tables)
        root = rows.inputFiles()[0].rsplit("/", 2)[0].removeprefix("file://")
        wanted = {r[0]: r[1] for r in rows.where(files).select(path, "text").collect()}
        assert _files(f"{root}/text") == set(wanted)
        for name in list(wanted)[:20]:
            with open(f"{root}/text/{name}", "rb") as f:
                assert f.read().decode() in {r["text"] for r in rows.where(F.col(path) == name).collect()}
        assert spark.read.parquet(f"{root}/rejects").where("reason = 'unsupported_type'").count()
        assert spark.read.parquet(f"{root}/file_catalog").where(F.col("POCCreateDate") == DAY).count()
        # The catalog is the last table written.
        assert os.path.getmtime(f"{root}/file_catalog/_SUCCESS") >= os.path.getmtime(f"{root}/rejects/_SUCCESS")


def test_catalog_updates_and_reports_shuffle_no_text(spark):
    tables = table_dirs()[0]
    pages, info = read_table(spark, tables, "extracted_pages"), read_table(spark, tables, "pdf_info")
    plans = [I.plan_files(pages, info), I.plan_preview(pages, info)]
    for updates in [p.catalog_updates for p in plans] + [
            I.run_report(I.plan_parts(pages, info, read_table(spark, tables, "file_catalog"), materialize=False))]:
        plan = updates._jdf.queryExecution().optimizedPlan().toString()
        joins = [line for line in plan.splitlines() if "Join" in line or "Aggregate" in line]
        assert joins and not [line for line in joins if "page_text" in line]


def test_parts_run_replacing_documents_keeps_no_stale_parts(spark, tmp_path):
    tables = table_dirs()[0]
    plan = I.plan_parts(read_table(spark, tables, "extracted_pages"), read_table(spark, tables, "pdf_info"),
                        read_table(spark, tables, "file_catalog"))
    stored, catalog = read_table(spark, tables, "stored_parts"), read_table(spark, tables, "file_catalog")
    out = RUN.run_parts(plan, stored, catalog, str(tmp_path / "run"), DAY, replace_document=True)
    got = spark.read.parquet(out["stored_parts"])
    counted = {r[0] for r in plan.counted.select("file_id").collect()}
    new_keys = {r[0] for r in plan.parts.select("part_key").collect()}
    for r in got.collect():
        if r["DocumentID"] in counted:
            assert r["part_key"] in new_keys


def test_files_written_in_pieces_equal_the_whole_texts(spark, tmp_path):
    tables = table_dirs()[0]
    uploaded, catalog = read_table(spark, tables, "bucket_objects"), read_table(spark, tables, "file_catalog")
    extra = uploaded.where("name LIKE '%.docx' AND destination = 'storage'").orderBy("object_id").limit(1).withColumns(
        {"name": F.lit("x" * 253 + ".docx"), "object_id": F.lit(-1).cast("bigint")})
    uploaded = uploaded.unionByName(extra)
    plan = O.plan_stored_files(uploaded, catalog, O.decode_files(uploaded, "full"), "full")
    out = RUN.run_files(plan, None, str(tmp_path / "text"), str(tmp_path / "run"), DAY)
    texts = {r["path"]: r["text"].encode() for r in plan.files.collect()}
    long = {p for p in texts if any(len(name.encode()) > 255 for name in p.split("/"))}
    assert "x" * 253 + ".txt" in long
    assert listing(out["text"]) == {p: t for p, t in texts.items() if p not in long}
    assert {r["path"] for r in spark.read.parquet(out["unwritten"]).collect()} == long


def test_preview_run_writes_text_and_handovers(spark, tmp_path):
    rows = [(i, b, n, g, c, T0 + dt.timedelta(minutes=m), d) for i, b, n, g, c, m, d in UPLOADED]
    uploaded = spark.createDataFrame(
        rows, "object_id bigint, bucket string, name string, generation bigint, content binary, "
              "modification_time timestamp, destination string")
    catalog = spark.createDataFrame([("100_en", 1, 1, None, None, None)],
                                    "FileID string, CaseID bigint, DocumentTypeID bigint, Path string, "
                                    "POCCreateDate date, CharsCount bigint")
    plan = O.plan_stored_files(uploaded, catalog, O.decode_files(uploaded, "preview"), "preview")
    out = RUN.run_files(plan, catalog, str(tmp_path / "text"), str(tmp_path / "run"), DAY,
                        set_chars=False)
    with open(os.path.join(out["text"], "400_fr.txt"), "rb") as f:
        assert f.read() == b"a b\n"
    with open(os.path.join(out["ocr"], "100_en.pdf"), "rb") as f:
        assert f.read() == UPLOADED[1][4]
    cat = spark.read.parquet(out["file_catalog"]).collect()
    assert [(r["Path"], r["POCCreateDate"]) for r in cat] == [("100_en.pdf", DAY)]


def test_command_line_runs_each_mode(spark, tmp_path):
    from docingest.__main__ import main

    tables = table_dirs()[0]
    full = main(["--tables", tables, "--out", str(tmp_path / "full"), "--run-date", "2024-01-01", "full"])
    assert set(full) == {"text", "ocr", "written", "unwritten", "parts", "stored_parts", "rejects", "file_catalog"}
    assert spark.read.parquet(full["file_catalog"]).count() == read_table(
        spark, tables, "file_catalog").count()
    pages = main(["--tables", tables, "--out", str(tmp_path / "pages"), "--source", "pages",
                  "--run-date", "2024-01-01", "files"])
    assert os.listdir(pages["text"])
    basic = main(["--tables", tables, "--out", str(tmp_path / "basic"), "basic"])
    assert "file_catalog" not in basic
