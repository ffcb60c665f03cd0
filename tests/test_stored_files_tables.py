"""The full-profile run over the stored-file tables against a plain-Python twin.

Each file is decoded with the same per-file reader; everything the Spark
plan adds (current versions, routing, destinations, catalog lookups, one
document per key or output name, text rules and part cuts) is recomputed
here row by row.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import compare
from table_folders import table_dirs
from docingest import jobs
from docingest.sources import files as FS
from docingest.sources import sinks
from docingest.sources.tables import read_table
from docingest.sources import decode as DEC

M = 850_000


def full_text(pages, body, ftype):
    if ftype == "docx":
        return body or ""
    out = []
    for page in pages or []:
        if not page:
            continue
        for line in page.splitlines():
            out.append(" ".join(reversed(line.split())) + "\n")
    return "".join(out)


def cut(text):
    data = text.encode("utf-8")
    n = -(-len(data) // M)
    return [data[(k - 1) * M:min(k * M, len(data))].decode("utf-8", "ignore") for k in range(1, n + 1)]


def expected_run(tables):
    uploaded = pq.read_table(os.path.join(tables, "bucket_objects.parquet")).to_pylist()
    catalog = pq.read_table(os.path.join(tables, "file_catalog.parquet")).to_pylist()
    keys = {r["FileID"] for r in catalog}
    meta = {}
    for r in catalog:
        m = meta.setdefault(r["FileID"], [None, None])
        for i, col in enumerate(("CaseID", "DocumentTypeID")):
            if r[col] is not None and (m[i] is None or r[col] < m[i]):
                m[i] = r[col]
    latest = {}
    for o in uploaded:
        k = (o["bucket"], o["name"])
        if k not in latest or (o["generation"], o["object_id"]) > latest[k]:
            latest[k] = (o["generation"], o["object_id"])
    lacks = DEC.creator_lacks_marker("ocrmypdf", ignore_case=True)
    outcome, ready = {}, []
    for o in uploaded:
        name = o["name"]
        ftype = name.rsplit(".", 1)[-1]
        if ftype not in ("pdf", "docx"):
            outcome[o["object_id"]] = "unsupported_type"
            continue
        if latest[(o["bucket"], name)][1] != o["object_id"]:
            outcome[o["object_id"]] = "superseded"
            continue
        info, pages, body, error, _ = DEC._decode_one(name, o["content"], None, lacks, False)
        if error:
            outcome[o["object_id"]] = error.split(":")[0]
        elif ftype == "pdf" and pages is None:
            outcome[o["object_id"]] = "ocr"
        elif o["destination"] not in ("datastore", "storage"):
            outcome[o["object_id"]] = "bad_destination"
        elif o["destination"] == "datastore" and name.split("_")[0] not in keys:
            outcome[o["object_id"]] = "missing_metadata"
        else:
            ready.append((o, full_text(pages, body, ftype)))

    def order(o):
        return o["modification_time"], o["name"], o["bucket"]

    best = {}
    for o, text in ready:
        group = ("key", o["name"].split("_")[0]) if o["destination"] == "datastore" else \
            ("path", o["name"].split(".")[0] + ".txt")
        if group not in best or order(o) > order(best[group][0]):
            best[group] = (o, text)
    winners = {o["object_id"] for o, _ in best.values()}
    parts = []
    for o, text in ready:
        if o["object_id"] not in winners:
            outcome[o["object_id"]] = "superseded"
        elif o["destination"] == "storage":
            outcome[o["object_id"]] = "file"
        else:
            outcome[o["object_id"]] = "parts" if text else "empty"
            fid, stem = o["name"].split("_")[0], o["name"].split(".")[0]
            pieces = cut(text)
            for k, t in enumerate(pieces, 1):
                parts.append({
                    "part_key": f"{fid}_part_{k}", "part_number": k, "Path": f"{stem}_part_{k}.txt",
                    "CaseID": meta[fid][0], "DocumentID": fid, "CharsCount": len(text),
                    "DocumentTypeID": meta[fid][1], "FileID": f"{stem}_part_{k}", "Parts": len(pieces),
                    "text": t,
                })
    return outcome, parts


@pytest.mark.parametrize("tables", table_dirs(), ids=os.path.basename)
def test_full_run_over_stored_files(spark, tables):
    outcome, parts = expected_run(tables)
    got = {r["object_id"]: r["outcome"] for r in jobs.ingest_files_outcomes(spark, tables).collect()}
    assert got == outcome
    got_parts = [r.asDict() for r in jobs.ingest_to_parts(spark, tables).collect()]
    msg = compare.diff(got_parts, parts, list(parts[0]) if parts else ["part_key"])
    assert not msg, msg


def run_of(df):
    return df.inputFiles()[0].rsplit("/", 2)[0]


def test_stored_file_runs_write_everything_they_name(spark):
    tables = table_dirs()[0]
    stamped = "POCCreateDate = date'2024-01-01'"
    run = run_of(jobs.ingest_to_parts(spark, tables))
    texts = spark.read.parquet(f"{run}/texts")
    written = {r["path"]: bytes(r["content"]) for r in sinks.read_files(spark, f"{run}/text", texts.where(sinks.fits_names("path")).select("path")).collect()}
    assert written and written == {r["path"]: r["text"].encode() for r in texts.where(sinks.fits_names("path")).collect()}
    keys = {r[0] for r in spark.read.parquet(f"{run}/stored_parts").select("part_key").collect()}
    assert {r[0] for r in spark.read.parquet(f"{run}/parts").select("part_key").collect()} <= keys
    assert spark.read.parquet(f"{run}/rejects").count() and spark.read.parquet(f"{run}/file_catalog").where(stamped).count()

    stored = {bytes(r["content"]) for r in read_table(spark, tables, "bucket_objects").select("content").collect()}
    for job, catalogued in ((jobs.ingest_preview, True), (jobs.convert_documents, False)):
        outputs = job(spark, tables)
        run = run_of(outputs)
        for kind in ("text", "ocr"):
            rows = outputs.where((F.col("kind") == kind) & sinks.fits_names("path")).collect()
            files = {r["path"]: r["content"] for r in sinks.read_files(spark, f"{run}/{kind}", spark.createDataFrame([(r["path"],) for r in rows], "path string")).collect()}
            assert rows and files == {r["path"]: r["content"] for r in rows}
            assert kind == "text" or {bytes(c) for c in files.values()} <= stored
        assert spark.read.parquet(f"{run}/rejects").count()
        assert not catalogued or spark.read.parquet(f"{run}/file_catalog").where(stamped).count()


def test_scan_finds_files_at_every_level(spark, tmp_path):
    want = {}
    for i in range(2500):
        want[f"flat/_{i}.txt"] = str(i).encode()
    for name in ("top.pdf", "a/b/c/d/deep.pdf", "a/.hidden", "a/empty", "a b/é.pdf"):
        want[name] = b"" if name == "a/empty" else name.encode()
    (tmp_path / "nothing/below").mkdir(parents=True)
    for name, content in want.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    found = FS.scan_documents(spark, str(tmp_path)).collect()
    assert len(found) == len(want) and {r["name"]: bytes(r["content"]) for r in found} == want and all(r["size"] == len(r["content"]) for r in found)
    assert {r["name"] for r in FS.list_documents(spark, str(tmp_path), "*.pdf").collect()} == {n for n in want if n.endswith(".pdf")}
    assert FS.scan_documents(spark, str(tmp_path / "absent")).count() == 0
