"""The streaming ingestion: equal to the batch job, across restarts and replays."""

from __future__ import annotations

import datetime
import os
import random

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq

import compare
import expected
from table_folders import table_dirs
from docingest.streaming.ingest import ExtractedStream, WholeDocuments
from docingest.operators import catalog as C
from docingest.plans import ingest as I
from docingest.sources.tables import read_table

COLS = ["part_key", "part_number", "Path", "CaseID", "DocumentID", "CharsCount",
        "DocumentTypeID", "FileID", "Parts", "text"]


def split_source(tables, folder, n_files):
    """Write the page rows as several files, rows of one document spread over them."""
    t = pq.read_table(os.path.join(tables, "extracted_pages.parquet"))
    idx = list(range(t.num_rows))
    random.Random(7).shuffle(idx)
    chunks = [sorted(idx[i::n_files]) for i in range(n_files)]
    os.makedirs(folder, exist_ok=True)
    return t, chunks


def test_stream_equals_batch_after_restart_and_replay(spark, tmp_path):
    tables = table_dirs()[0]
    src = str(tmp_path / "src")
    t, chunks = split_source(tables, src, 4)
    for i in range(2):
        pq.write_table(t.take(chunks[i]), f"{src}/part-{i}.parquet")
    run = ExtractedStream(spark, tables, str(tmp_path / "state"), source=src,
                          max_files_per_trigger=1, run_date="2024-01-01")
    run.run_available()
    for i in range(2, 4):
        pq.write_table(t.take(chunks[i]), f"{src}/part-{i}.parquet")
    # A new runner on the same folders resumes from the checkpoint.
    run = ExtractedStream(spark, tables, str(tmp_path / "state"), source=src,
                          max_files_per_trigger=1, run_date="2024-01-01")
    run.run_available()
    want = expected.ingest_extracted_to_parts(tables)
    got = [r.asDict() for r in run.current_parts().collect()]
    assert not compare.diff(got, want, COLS)
    batches = sorted(os.listdir(str(tmp_path / "state" / "parts_log")))
    assert batches == [f"batch_id={i}" for i in range(4)]

    # A batch reads only the documents it touches, however much came before: one late page costs its document alone.
    pq.write_table(t.slice(0, 1), f"{src}/part-4.parquet")
    query = run.start()
    query.awaitTermination()
    state = query.lastProgress["stateOperators"][0]
    assert state["numRowsUpdated"] <= 2 < state["numRowsTotal"]
    assert not compare.diff([r.asDict() for r in run.current_parts().collect()], want, COLS)

    # Replaying the last batch (its commit lost) leaves the same state.
    commits = tmp_path / "state" / "checkpoint" / "commits"
    for name in ("4", ".4.crc"):
        if (commits / name).exists():
            os.remove(commits / name)
    run.run_available()
    again = [r.asDict() for r in run.current_parts().collect()]
    assert not compare.diff(again, want, COLS)

    # The catalog view carries the same stamps as the batch plan.
    plan = I.plan_parts(read_table(spark, tables, "extracted_pages"),
                        read_table(spark, tables, "pdf_info"),
                        read_table(spark, tables, "file_catalog"))
    batch_cat = [r.asDict() for r in C.apply_updates(
        read_table(spark, tables, "file_catalog"), plan.catalog_updates,
        datetime.date(2024, 1, 1)).collect()]
    stream_cat = [r.asDict() for r in run.current_catalog().collect()]
    cat_cols = ["FileID", "CaseID", "DocumentTypeID", "Path", "POCCreateDate", "CharsCount"]
    assert not compare.diff(stream_cat, batch_cat, cat_cols)


class Store:
    """State of one document, kept in memory."""

    def __init__(self):
        self.value, self.pages, self.n_read = None, {}, 0

    def getMapState(self, *schema):
        return self

    getValueState = getMapState

    def get(self):
        return self.value

    def exists(self):
        return self.value is not None

    def update(self, value):
        self.value = value

    def updateValue(self, key, value):
        self.pages[key] = value

    def iterator(self):
        self.n_read += 1
        return iter(sorted(self.pages.items()))


def test_only_documents_seen_before_are_read_from_the_store():
    def arrived(*pages, day=1):
        frame = pd.DataFrame([(*page, pd.Timestamp(2025, 1, day), pd.Timestamp(2025, 2, 1)) for page in pages],
                             columns=["page_number", "page_text", "source_modified", "extracted_at"])
        return frame.astype({"page_number": "Int32", "page_text": object})

    def given(*frames):
        out = pd.concat(documents.handleInputRows(("in", "a.pdf"), iter(frames), None))
        assert set(out["bucket"]) == {"in"} and set(out["name"]) == {"a.pdf"}
        pages = {None if pd.isna(n) else n: t for n, t in zip(out["page_number"], out["page_text"])}
        assert len(pages) == len(out)
        return pages, set(out["source_modified"].dt.day)

    documents, store = WholeDocuments(), Store()
    documents.init(store)
    # A page that comes twice replaces itself; a body has no page number.
    assert given(arrived((1, "old"), (0, None), (1, "new"), (None, "body"), day=5)) == ({0: None, 1: "new", None: "body"}, {5})
    assert store.n_read == 0
    assert given(arrived((2, "late"), (0, "zero"), day=3)) == ({0: "zero", 1: "new", 2: "late", None: "body"}, {5})
    assert store.n_read == 1

    documents, store = WholeDocuments(), Store()
    documents.init(store)
    assert given(arrived((0, "a"), (1, "b")), arrived((1, "c"), day=2)) == ({0: "a", 1: "c"}, {2})


def test_upload_stream_equals_batch_over_live_versions(spark, tmp_path):
    from docingest.streaming.uploads import UploadStream, batch_equivalent

    tables = table_dirs()[0]
    src = str(tmp_path / "events")
    t = pq.read_table(os.path.join(tables, "upload_events.parquet"))
    idx = list(range(t.num_rows))
    random.Random(11).shuffle(idx)  # notifications of one object end up in different batches
    chunks = [sorted(idx[i::2]) for i in range(2)]
    os.makedirs(src)
    pq.write_table(t.take(chunks[0]), f"{src}/part-0.parquet")
    state = str(tmp_path / "state")
    UploadStream(spark, tables, state, source=src, max_files_per_trigger=1,
                 run_date="2024-01-01").run_available()
    pq.write_table(t.take(chunks[1]), f"{src}/part-1.parquet")
    run = UploadStream(spark, tables, state, source=src, max_files_per_trigger=1,
                       run_date="2024-01-01")
    run.run_available()

    plan = batch_equivalent(spark, tables)
    want = [r.asDict() for r in plan.parts.collect()]
    got = [r.asDict() for r in run.current_parts().collect()]
    assert want and not compare.diff(got, want, COLS)

    # Replaying the last batch leaves the same state.
    commits = tmp_path / "state" / "checkpoint" / "commits"
    for name in ("1", ".1.crc"):
        if (commits / name).exists():
            os.remove(commits / name)
    run.run_available()
    assert not compare.diff([r.asDict() for r in run.current_parts().collect()], want, COLS)

    cat_cols = ["FileID", "CaseID", "DocumentTypeID", "Path", "POCCreateDate", "CharsCount"]
    catalog = read_table(spark, tables, "file_catalog")
    batch_cat = [r.asDict() for r in C.apply_updates(
        catalog, plan.catalog_updates, datetime.date(2024, 1, 1)).collect()]
    assert not compare.diff([r.asDict() for r in run.current_catalog().collect()], batch_cat, cat_cols)


def test_only_keys_filters_like_a_semi_join(spark):
    from docingest.streaming.ingest import only_keys

    table = spark.createDataFrame([(k, i) for i, k in enumerate("aabbcd")], "k string, v int")
    keys = spark.createDataFrame([("a",), ("c",), ("z",)], "k string")
    got = sorted(tuple(r) for r in only_keys(table, keys, ["k"]).collect())
    assert got == [("a", 0), ("a", 1), ("c", 4)]
