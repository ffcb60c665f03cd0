"""Case files written in pieces, word lookups, matches by document number and the daily state of buckets."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.errors import PySparkException

from docingest.operators import catalog as C
from docingest.operators import search
from docingest.operators import stored_parts as SP
from docingest.operators import uploads as U
from docingest.plans import run as RUN
from docingest.sources import sinks
from test_sinks import listing

STORED = "part_key string, DocumentID string, Parts int, text string"
CATALOG = "FileID string, CaseID bigint, DocumentTypeID bigint"


def test_case_files_hold_whole_documents_in_order_and_stay_the_same(spark, tmp_path):
    stored = spark.createDataFrame([
        ("b_part_1", "b", 11, "one "), *[(f"b_part_{n}", "b", 11, f"{n} ") for n in range(2, 13)],  # part 12 is stale
        ("a_part_1", "a", 1, "é\n"), ("c_part_2", "c", 2, "no first part"), ("d_part_1", "d", 0, ""),
    ], STORED)
    catalog = spark.createDataFrame(
        [("b", 7, 1), ("b", 9, 1), ("a", 7, None), ("c", 7, 1), ("d", 7, 1), ("x", 8, 1), ("a", None, 2)], CATALOG)
    root = str(tmp_path / "run")
    out = RUN.run_case_export(catalog, stored, root)
    want = "a\né\n\nb\none 2 3 4 5 6 7 8 9 10 11 \nd\n\n".encode()
    assert listing(out["text"]) == {"7.txt": want}
    rows = [r.asDict() for r in spark.read.parquet(out["cases"]).collect()]
    assert rows == [dict(CaseID=7, path="7.txt", n_documents=3, n_bytes=len(want), sha256=hashlib.sha256(want).hexdigest(), missing=["c"])]
    RUN.run_case_export(catalog, stored, root)
    assert listing(out["text"]) == {"7.txt": want}


def test_many_files_in_pieces_over_several_batches(spark, tmp_path):
    pieces = spark.range(3000).selectExpr(
        "concat('f/', id % 7, '.txt') AS path", "id AS n", "IF(id % 5 = 0, NULL, concat(id, ','))  AS piece").repartition(5)
    report = sinks.write_pieces(pieces, str(tmp_path / "text"), ["n"], str(tmp_path / "report"))
    want = {f"f/{k}.txt": "".join(f"{i}," for i in range(k, 3000, 7) if i % 5).encode() for k in range(7)}
    assert listing(str(tmp_path / "text")) == want
    assert {r.path: r.n_bytes for r in spark.read.parquet(report).collect()} == {k: len(v) for k, v in want.items()}


def test_pieces_outside_the_root_fail_the_job(spark, tmp_path):
    pieces = spark.createDataFrame([("../x.txt", 1, "a")], "path string, n int, piece string")
    with pytest.raises(PySparkException, match="outside the root"):
        sinks.write_pieces(pieces, str(tmp_path / "text"), ["n"], str(tmp_path / "report"))
    assert not (tmp_path / "x.txt").exists()


def test_words_of_pages_and_documents_that_hold_them(spark):
    pages = spark.createDataFrame([
        ("in", "a.pdf", 0, "Case case, café ΟΔΟΣ ́ 12"), ("in", "a.pdf", 0, "Case case, café ΟΔΟΣ ́ 12"),
        ("in", "a.pdf", 3, "CASE"), ("in", "a.pdf", 4, None), ("in", "b.docx", None, "case 12 x"), ("in", "b.docx", 1, "not read"),
    ], "bucket string, name string, page_number int, page_text string")
    index = search.search_index(pages, pages.select("bucket", "name").distinct())
    got = {(r.word, r.name): (r.n_occurrences, r.pages) for r in index.collect()}
    assert got == {
        ("case", "a.pdf"): (3, [0, 3]), ("café", "a.pdf"): (1, [0]), ("οδος", "a.pdf"): (1, [0]), ("12", "a.pdf"): (1, [0]),
        ("case", "b.docx"): (1, []), ("12", "b.docx"): (1, []), ("x", "b.docx"): (1, [])}
    assert sorted(tuple(r) for r in search.find_documents(index, ["Case", "12", "case"]).collect()) == [("in", "a.pdf", 4), ("in", "b.docx", 2)]
    assert [r.name for r in search.find_documents(index, ["x", "case"]).collect()] == ["b.docx"]


def test_match_by_any_shared_document_number(spark):
    docs = spark.createDataFrame([
        ("in", "scan 1234567.pdf"), ("in", "7654321-1234567_x.pdf"), ("in", "123456789.pdf"), ("in", "1111111_en.pdf"), ("in", "02222222/x.pdf"),
    ], "bucket string, name string")
    catalog = spark.createDataFrame(
        [(" 1234567", 1, None), (" 1234567", None, 5), ("7654321_1234567", 2, 2), ("7654321 b", 3, 3), ("1111111", 4, 4), ("02222222_en", 6, 6), ("2222222", 7, 7)],
        CATALOG)
    got = {r.name: (r.n_candidates, r.catalog_id, r.CaseID, r.DocumentTypeID) for r in C.match_uncatalogued(docs, catalog).collect()}
    assert got == {
        "scan 1234567.pdf": (2, None, None, None), "7654321-1234567_x.pdf": (3, None, None, None),
        "123456789.pdf": (0, None, None, None), "02222222/x.pdf": (1, "02222222_en", 6, 6)}


def test_daily_state_with_replaced_deleted_and_late_versions(spark):
    def event(kind, name, generation, size, day, bucket="in"):
        return f"OBJECT_{kind}", bucket, name, generation, size, dt.datetime(2025, 1, day, 23, 59, tzinfo=dt.timezone.utc)
    events = spark.createDataFrame([
        event("FINALIZE", "a", 2, 10, 1), event("FINALIZE", "a", 2, 10, 1), event("FINALIZE", "a", 1, 99, 2),  # late and older
        event("DELETE", "a", 1, 99, 2), event("FINALIZE", "a", 3, 20, 3), event("DELETE", "a", 3, 20, 5),
        event("DELETE", "b", 1, 7, 1), event("FINALIZE", "b", 1, 7, 2),  # deleted before it was uploaded
        event("METADATA_UPDATE", "c", 1, 5, 4, "idle"),
    ], "event_type string, bucket string, name string, generation bigint, size bigint, event_time timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = {(r.bucket, r.day.day): (r.n_files, r.n_bytes) for r in U.storage_history(events).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    want = {1: (1, 10), 2: (1, 10), 3: (1, 20), 4: (1, 20), 5: (0, 0)}
    assert got == {("in", d): v for d, v in want.items()} | {("idle", d): (0, 0) for d in want}
    assert U.storage_history(events.limit(0)).collect() == []


def nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from nodes(plan.children().apply(i))


def test_cutting_stored_parts_again_keeps_text_out_of_the_offsets(spark):
    stored = spark.createDataFrame([], "part_key string, Path string, CaseID bigint, DocumentID string, CharsCount bigint, "
                                       "DocumentTypeID bigint, FileID string, Parts int, text string")

    plan = SP.rebuild_from_parts(stored, 1000)._jdf.queryExecution().analyzed()
    windows = [node.output() for node in nodes(plan) if node.nodeName() == "Window"]
    columns = {out.apply(i).name() for out in windows for i in range(out.size())}
    assert "_len" in columns and not columns & {"_data", "piece", "text"}


def test_more_text_is_indexed_by_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "TEXT_PER_TASK", 100)
    pages = spark.createDataFrame(
        [("in", f"{i}.pdf", 0, f"w{i} " * 20) for i in range(40)], "bucket string, name string, page_number int, page_text string")
    tasks = search.n_tasks(pages)
    assert tasks == -(-sum(20 * len(f"w{i} ") for i in range(40)) // 100)
    out = RUN.run_search_index(pages, pages.select("bucket", "name"), str(tmp_path / "index"))
    assert sorted((r.word, r.n_occurrences) for r in spark.read.parquet(out["by_word"]).collect()) == sorted((f"w{i}", 20) for i in range(40))
    for table in ("by_document", "by_word"):
        assert len(list((tmp_path / "index" / table).glob("*.parquet"))) > spark.sparkContext.defaultParallelism


def test_text_is_shuffled_once_to_the_given_tasks(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    pages = spark.createDataFrame([("in", "a.pdf", 0, "one two")], "bucket string, name string, page_number int, page_text string")
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as when there are many documents; the session has 4 shuffle partitions
    try:
        plan = search.search_index(pages, pages.select("bucket", "name").distinct(), 2)._jdf.queryExecution().executedPlan().initialPlan()
    finally:
        spark.conf.set(threshold, before)
    shuffles = [node for node in nodes(plan) if node.nodeName() == "Exchange" and "page_text" in node.output().toString()]
    assert [node.outputPartitioning().numPartitions() for node in shuffles] == [2]
