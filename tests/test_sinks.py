"""File and table sinks: exact names, atomic replacement, idempotence, refusal."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from docingest import jobs
from docingest.plans import ingest as I
from docingest.session import BATCH_BYTES
from docingest.sources import sinks
from docingest.sources.files import BYTES_AT_ONCE, _fetch_batches, fetch_documents
from docingest.sources.tables import SCHEMAS, read_table
from table_folders import table_dirs


def listing(root):
    out = {}
    for folder, _dirs, files in os.walk(root):
        for f in files:
            full = os.path.join(folder, f)
            with open(full, "rb") as fh:
                out[os.path.relpath(full, root)] = fh.read()
    return out


def test_text_files_written_exactly_and_twice_the_same(spark, tmp_path):
    tables = table_dirs()[0]
    files = I.docx_text_files(read_table(spark, tables, "extracted_pages"))
    root = str(tmp_path / "out")
    sinks.write_text_files(files, root)
    first = listing(root)
    sinks.write_text_files(files, root)
    assert listing(root) == first
    want = {r.path: r.text.encode("utf-8") for r in files.collect()}
    assert first == want
    back = {r.path: bytes(r.content) for r in sinks.read_files(spark, root, files.select("path")).collect()}
    assert back == want


def test_names_escaping_the_root_are_refused(spark, tmp_path):
    root = str(tmp_path / "out")
    for bad in ["../x.txt", "/abs.txt", "a/../../b.txt", "a//b.txt", "", "a\\b.txt"]:
        df = spark.createDataFrame([(bad, "t")], "path string, text string")
        with pytest.raises(ValueError):
            sinks.write_text_files(df, root)
    assert not os.path.exists(root)


def test_odd_names_are_plain_data(spark, tmp_path):
    root = str(tmp_path / "out")
    # Made-up names with an apostrophe, Hebrew, spaces and a leading underscore.
    names = ["o'neil_1.txt", "תיק_2.txt", " lead space.txt", "_hidden.txt", "in/2025-04/x.txt"]
    df = spark.createDataFrame([(n, n) for n in names], "path string, text string")
    sinks.write_text_files(df, root)
    assert listing(root) == {n: n.encode() for n in names}


def test_fetch_reports_missing_files(spark, tmp_path):
    (tmp_path / "bk").mkdir()
    (tmp_path / "bk" / "a.pdf").write_bytes(b"%PDF-1.4")
    manifest = spark.createDataFrame([("bk", "a.pdf"), ("bk", "missing.pdf")], "bucket string, name string")
    got = {r.name: (r.content, r.error) for r in fetch_documents(manifest, str(tmp_path)).collect()}
    assert bytes(got["a.pdf"][0]) == b"%PDF-1.4" and got["a.pdf"][1] is None
    assert got["missing.pdf"][0] is None and got["missing.pdf"][1].startswith("read_failed")


def test_table_versions_go_to_new_locations(spark, tmp_path):
    tables = table_dirs()[0]
    stored = read_table(spark, tables, "stored_parts")
    path = sinks.write_table(stored, str(tmp_path / "v1"))
    again = sinks.write_table(spark.read.parquet(path), str(tmp_path / "v2"))
    assert spark.read.parquet(again).count() == stored.count()


def test_texts_with_names_too_long_for_a_file_come_back_whole(spark, tmp_path):
    # Made-up names; the second is longer than file systems allow.
    rows = [("in", "a.docx", None, "é", None, None), ("in", "b" * 300 + ".docx", None, "long", None, None), ("in", "c.docx", None, None, None, None)]
    spark.createDataFrame(rows, SCHEMAS["extracted_pages"]).write.parquet(str(tmp_path / "extracted_pages.parquet"))
    got = {r.path: (bytes(r.content), r.n_bytes) for r in jobs.write_text_files(spark, str(tmp_path)).collect()}
    assert got == {"a.txt": ("é".encode(), 2), "b" * 300 + ".txt": (b"long", 4), "c.txt": (b"", 0)}


def test_files_read_are_passed_on_before_they_fill_the_worker(tmp_path):
    names = [f"{i}.bin" for i in range(5)]
    for name in names:
        (tmp_path / name).write_bytes(name.encode() * (BYTES_AT_ONCE // 10 + 1))
    batch = pa.record_batch({"bucket": [""] * 6, "name": [*names, "missing"]})
    read = list(_fetch_batches(str(tmp_path), None)(iter([batch])))
    assert [b.num_rows for b in read] == [2, 2, 2]
    assert [r["name"] for b in read for r in b.to_pylist() if r["content"] == r["name"].encode() * (BYTES_AT_ONCE // 10 + 1)] == names


def test_files_reach_the_writer_a_few_at_a_time(spark, tmp_path):
    """Twelve files of 2 MB in one task; the number of bytes that each batch holds is written in place of its files."""
    def sizes(batches):
        for batch in batches:
            held = sum(len(x.as_buffer()) for x in batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0)[:1], pa.array([str(held).encode()])], names=["path", "content"])

    before = spark.conf.get(BATCH_BYTES)
    files = spark.range(0, 12, 1, 1).selectExpr("concat(id, '.txt') path", "cast(repeat('x', 2 << 20) as binary) content")
    sinks.write_file_batches(files, str(tmp_path / "out"), sizes)
    held = [int(x) for x in listing(str(tmp_path / "out")).values()]
    assert sum(held) == 12 * (2 << 20)
    assert max(held) <= 6 << 20
    assert spark.conf.get(BATCH_BYTES) == before
