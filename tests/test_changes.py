"""Regular runs: changed documents alone, withdrawals, and part tables of which only touched buckets are rewritten."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

import compare
from table_folders import table_dirs
from docingest import jobs
from docingest.operators import stored_parts as SP
from docingest.plans import ingest as I
from docingest.plans import run as RUN
from docingest.sources import part_versions as PV
from docingest.sources.tables import CATALOG_COLUMNS, PART_COLUMNS, SCHEMAS, read_table


def rows(df, columns=None):
    return [r.asDict() for r in (df.select(*columns) if columns else df).collect()]


def test_second_run_finds_only_current_documents(spark, tmp_path):
    tables = table_dirs()[0]
    first = jobs.ingest_changed_documents(spark, tables, run_date="2026-01-01")
    run = first.inputFiles()[0].rsplit("/", 2)[0]
    catalog, before = spark.read.schema(SCHEMAS["file_catalog"]).parquet(f"{run}/file_catalog"), read_table(spark, tables, "file_catalog")
    current = first.where("action = 'current'").select(F.col("file_id").alias("FileID"))
    touched = first.where("action <> 'current'").select(F.col("file_id").alias("FileID"))
    assert current.count() and touched.count()
    # Rows of current documents are as before; all others of the run carry its date.
    assert not compare.diff(rows(catalog.join(current, "FileID", "left_semi")), rows(before.join(current, "FileID", "left_semi")), CATALOG_COLUMNS)
    assert {r[0] for r in catalog.join(touched, "FileID", "left_semi").select("POCCreateDate").distinct().collect()} == {dt.date(2026, 1, 1)}
    plan = I.plan_parts(read_table(spark, tables, "extracted_pages"), read_table(spark, tables, "pdf_info"), catalog, changed_only=True)
    assert {r[0] for r in plan.candidates.select("action").distinct().collect()} == {"current"}
    assert plan.counted.isEmpty() and plan.parts.isEmpty()
    assert plan.documents.where("outcome = 'current'").count() == first.count()


def test_withdrawal_leaves_other_rows_alone(spark, tmp_path):
    tables = table_dirs()[1]
    events, stored, catalog = (read_table(spark, tables, t) for t in ("upload_events", "stored_parts", "file_catalog"))
    gone = {r["file_id"] for r in jobs.withdraw_deleted_documents(spark, tables).collect()}
    one = min(gone)
    # Made up for the test: parts and catalog rows of a document whose files are gone.
    stored = stored.union(stored.limit(3).withColumn("DocumentID", F.lit(one)))
    catalog = catalog.union(spark.createDataFrame([(one, 1, 2, "a.txt", None, None), (one, 1, 2, None, None, None)], catalog.schema))
    out = RUN.run_withdrawal(events, stored, catalog, str(tmp_path))
    report = {r["file_id"]: r for r in rows(spark.read.parquet(out["withdrawn"]))}
    assert set(report) == gone and report[one]["n_parts"] == 3 and report[one]["n_catalog_rows"] >= 1
    kept = [r for r in rows(stored) if r["DocumentID"] not in gone]
    assert not compare.diff(rows(spark.read.parquet(out["stored_parts"])), kept, PART_COLUMNS)
    cleared = {"Path": None, "POCCreateDate": None, "CharsCount": None}
    want = [r | (cleared if r["FileID"] in gone else {}) for r in rows(catalog)]
    assert not compare.diff(rows(spark.read.parquet(out["file_catalog"])), want, CATALOG_COLUMNS)


def files(spark, version):
    return {f for f in PV.read(spark, version).inputFiles()}


def test_updates_rewrite_only_touched_buckets(spark, tmp_path):
    stored = read_table(spark, table_dirs()[0], "stored_parts")
    first = PV.create(stored, str(tmp_path / "table"), n_buckets=16)
    assert not compare.diff(rows(PV.read(spark, first)), rows(stored), PART_COLUMNS)
    one, other = (r[0] for r in stored.select("DocumentID").distinct().orderBy("DocumentID").limit(2).collect())
    batch = stored.where(F.col("DocumentID") == one).limit(1).withColumn("text", F.lit("new"))
    batch = batch.union(batch.withColumn("part_key", F.lit(f"{one}_part_99")))
    before = files(spark, first)
    # Files outside the bucket can't be read any more: an update that needs them fails.
    bucket = f"key_bucket={spark.range(1).select(PV._bucket(F.lit(one), 16)).first()[0]}/"
    closed = [f.removeprefix("file://") for f in before if bucket not in f]
    for f in closed:
        os.truncate(f, 4)
    second = PV.update(spark, first, str(tmp_path / "table"), batch)
    kept = files(spark, second) & before
    assert kept == {f for f in before if bucket not in f}
    got = spark.read.schema(SCHEMAS["stored_parts"]).parquet(*(files(spark, second) - kept))
    in_bucket = stored.where(PV._bucket(F.col("DocumentID"), 16) == int(bucket[11:-1]))
    assert not compare.diff(rows(got), rows(SP.upsert_parts(in_bucket, batch)), PART_COLUMNS)


def test_versions_replace_remove_and_start_empty(spark, tmp_path):
    stored, root = read_table(spark, table_dirs()[0], "stored_parts"), str(tmp_path / "table")
    one, other = (r[0] for r in stored.select("DocumentID").distinct().orderBy("DocumentID").limit(2).collect())
    docs = spark.createDataFrame([(one,), (other,), ("absent",)], "DocumentID string")
    batch = stored.where(F.col("DocumentID") == one).limit(1)
    first = PV.create(stored, root)
    second = PV.update(spark, first, root, batch, docs)
    assert not compare.diff(rows(PV.read(spark, second)), rows(SP.replace_documents(stored, batch, docs)), PART_COLUMNS)
    assert not compare.diff(rows(PV.read(spark, first)), rows(stored), PART_COLUMNS)  # the older version is still whole
    empty = PV.create(stored.limit(0), root)
    assert PV.read(spark, empty).isEmpty() and PV.read(spark, PV.update(spark, empty, root)).isEmpty()
    assert not compare.diff(rows(PV.read(spark, PV.update(spark, empty, root, batch))), rows(batch), PART_COLUMNS)


def test_runs_update_a_version_of_the_part_table(spark, tmp_path):
    tables = table_dirs()[0]
    stored, catalog = read_table(spark, tables, "stored_parts"), read_table(spark, tables, "file_catalog")
    plan = I.plan_parts(read_table(spark, tables, "extracted_pages"), read_table(spark, tables, "pdf_info"), catalog, changed_only=True)
    for replace in (False, True):
        out = [RUN.run_parts(plan, table, catalog, str(tmp_path / f"{kind}-{replace}"), dt.date(2026, 1, 1), replace)["stored_parts"]
               for kind, table in (("whole", stored), ("version", PV.create(stored, str(tmp_path / f"table-{replace}"))))]
        assert not compare.diff(rows(PV.read(spark, out[1])), rows(spark.read.parquet(out[0])), PART_COLUMNS)
