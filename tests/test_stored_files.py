"""Ingestion straight from stored files, on a small made-up set of files.

The files below are invented for the test; each one exercises one rule:
versions of one name, every destination, OCR markers, damaged and empty
files, unsupported types, keys shared by two files, and a missing catalog
row. Expected outcomes are written out by hand.
"""

from __future__ import annotations

import datetime as dt

import pytest

from test_decode import lines_stream, make_docx, make_pdf, para, run
from docingest.plans import stored_files as O

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)

OCR_OK = b"<< /Creator (OCRmyPDF 15) >>"
LOWER_OK = b"<< /Creator (ocrmypdf 15) >>"

UPLOADED = [
    # object_id, bucket, name, generation, content, minutes, destination
    (1, "b1", "100_en.pdf", 1, make_pdf([lines_stream(b"old text")], info=OCR_OK), 0, "datastore"),
    (2, "b1", "100_en.pdf", 2, make_pdf([lines_stream(b"hello  world", b"foo bar"), b"",
                                          lines_stream(b"last")], info=OCR_OK), 5, "datastore"),
    (3, "b1", "in/200.docx", 1, make_docx(para(run("x y"))), 1, "storage"),
    (4, "b1", "300_de.pdf", 1, make_pdf([lines_stream(b"scan")], info=b"<< /Creator (Scanner) >>"),
     1, "datastore"),
    (5, "b1", "400_fr.pdf", 1, make_pdf([lines_stream(b"a b")], info=LOWER_OK), 1, "warehouse"),
    (6, "b1", "500_fr.pdf", 1, make_pdf([lines_stream(b"a b")], info=LOWER_OK), 1, "datastore"),
    (7, "b1", "600.PDF", 1, make_pdf([lines_stream(b"a b")], info=LOWER_OK), 1, "datastore"),
    (8, "b1", "700_a.pdf", 1, b"%PDF-1.4 cut short", 1, "datastore"),
    (9, "b1", "800_x.docx", 1, b"", 1, "storage"),
    (10, "b2", "100_fr.docx", 1, make_docx(para(run("earlier"))), 2, "datastore"),
    (11, "b1", "900_e.pdf", 1, make_pdf([b"", b""], info=LOWER_OK), 1, "datastore"),
    (12, "b1", "in/200.pdf", 1, make_pdf([lines_stream(b"pdf wins")], info=LOWER_OK), 3, "storage"),
]

CATALOG = [("100", 7, 1), ("100", 3, None), ("900", 1, 1), ("700", 1, 1), ("in/200.pdf", 2, 2),
           ("300", 1, 1), ("400", 1, 1)]


@pytest.fixture(scope="module")
def uploaded(spark):
    rows = [(i, b, n, g, c, T0 + dt.timedelta(minutes=m), d) for i, b, n, g, c, m, d in UPLOADED]
    return spark.createDataFrame(
        rows,
        "object_id bigint, bucket string, name string, generation bigint, content binary, "
        "modification_time timestamp, destination string",
    )


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(CATALOG, "FileID string, CaseID bigint, DocumentTypeID bigint")


def outcomes(plan):
    return {r["object_id"]: r["outcome"] for r in plan.outcomes.collect()}


def test_full_profile_outcomes(uploaded, catalog):
    decoded = O.decode_files(uploaded, "full", materialize=False)
    plan = O.plan_stored_files(uploaded, catalog, decoded, "full", max_bytes=8)
    assert outcomes(plan) == {
        1: "superseded", 2: "parts", 3: "superseded", 4: "ocr", 5: "bad_destination",
        6: "missing_metadata", 7: "unsupported_type", 8: "decode_failed", 9: "read_failed",
        10: "superseded", 11: "empty", 12: "file",
    }


def test_full_profile_parts_cut_from_reversed_lines(uploaded, catalog):
    decoded = O.decode_files(uploaded, "full")
    plan = O.plan_stored_files(uploaded, catalog, decoded, "full", max_bytes=8)
    text = "world hello\nbar foo\nlast\n"
    raw = text.encode()
    want = [raw[i:i + 8].decode() for i in range(0, len(raw), 8)]
    got = sorted(plan.parts.collect(), key=lambda r: r["part_number"])
    assert [r["text"] for r in got] == want
    assert {r["Parts"] for r in got} == {len(want)}
    assert {r["CharsCount"] for r in got} == {len(text)}
    assert {(r["CaseID"], r["DocumentTypeID"], r["DocumentID"]) for r in got} == {(3, 1, "100")}
    assert [r["part_key"] for r in got] == [f"100_part_{k}" for k in range(1, len(want) + 1)]
    assert got[0]["Path"] == "100_en_part_1.txt" and got[0]["FileID"] == "100_en_part_1"


def test_full_profile_files_and_catalog(uploaded, catalog, spark):
    decoded = O.decode_files(uploaded, "full")
    plan = O.plan_stored_files(uploaded, catalog, decoded, "full", max_bytes=8)
    files = {r["path"]: r["text"] for r in plan.files.collect()}
    assert files == {"in/200.txt": "wins pdf\n"}  # full profile reverses PDF words
    updates = {r["file_id"]: (r["Path"], r["CharsCount"]) for r in plan.catalog_updates.collect()}
    # A name without "_" is its own key, suffix included.
    assert updates == {"100": ("100_en.txt", 25), "in/200.pdf": ("in/200.txt", 9),
                       "900": ("900_e.txt", 0)}
    cat = O.apply_catalog(
        spark.createDataFrame(
            [(k, c, d, None, None, None) for k, c, d in CATALOG],
            "FileID string, CaseID bigint, DocumentTypeID bigint, Path string, "
            "POCCreateDate date, CharsCount bigint",
        ),
        plan, dt.date(2024, 1, 1),
    ).collect()
    assert len(cat) == len(CATALOG)
    stamped = sorted((r["FileID"], r["Path"], r["CharsCount"]) for r in cat if r["POCCreateDate"])
    assert stamped == [("100", "100_en.txt", 25), ("100", "100_en.txt", 25),
                       ("900", "900_e.txt", 0), ("in/200.pdf", "in/200.txt", 9)]


def test_preview_profile_pages_marker_and_handover(uploaded, catalog):
    decoded = O.decode_files(uploaded, "preview")
    plan = O.plan_stored_files(uploaded, catalog, decoded, "preview")
    got = outcomes(plan)
    # Upper-case markers do not count in preview: the current 100_en.pdf goes to OCR.
    assert got[2] == "ocr" and got[5] == "file" and got[6] == "file" and got[4] == "ocr"
    files = {r["path"]: r["text"] for r in plan.files.collect()}
    assert files["400_fr.txt"] == "a b\n"
    assert files["100_fr.txt"] == "earlier"
    # Two files share the base name 200: the later upload is written.
    assert files["200.txt"] == "pdf wins\n"
    hand = {r["path"]: r["content"] for r in plan.handovers.collect()}
    assert set(hand) == {"100_en.pdf", "300_de.pdf"}
    assert hand["100_en.pdf"] == UPLOADED[1][4]
    keys = {r["file_id"]: r["Path"] for r in plan.catalog_updates.collect()}
    assert keys["100_en"] == "100_en.pdf" and keys["200"] == "200.txt"


def test_basic_profile_names_keep_folders(uploaded, catalog):
    decoded = O.decode_files(uploaded, "basic")
    plan = O.plan_stored_files(uploaded, None, decoded, "basic")
    files = {r["path"] for r in plan.files.collect()}
    assert "in/200.txt" in files and "400_fr.txt" in files
    assert plan.catalog_updates.count() == 0


def test_first_ten_pages_only_in_preview(spark):
    pages = [lines_stream(b"p%d" % i) for i in range(12)]
    rows = [(1, "b", "1_a.pdf", 1, make_pdf(pages, info=LOWER_OK), T0, "storage")]
    objs = spark.createDataFrame(
        rows, "object_id bigint, bucket string, name string, generation bigint, content binary, "
              "modification_time timestamp, destination string")
    plan = O.plan_stored_files(objs, None, O.decode_files(objs, "preview"), "preview")
    assert plan.files.collect()[0]["text"] == "".join(f"p{i}\n" for i in range(10))


def test_folder_of_files_runs_through_the_same_plan(spark, tmp_path, catalog):
    from docingest.sources import files as FS

    root = tmp_path / "inbox"
    (root / "in").mkdir(parents=True)
    (root / "100_en.pdf").write_bytes(UPLOADED[1][4])
    (root / "in" / "200.docx").write_bytes(UPLOADED[2][4])
    (root / "300_de.pdf").write_bytes(UPLOADED[3][4])
    uploaded = FS.as_stored_files(FS.scan_documents(spark, str(root)), "inbox", "datastore")
    plan = O.plan_stored_files(uploaded, catalog, O.decode_files(uploaded, "full"), "full", max_bytes=8)
    got = {r["name"]: r["outcome"] for r in plan.outcomes.collect()}
    assert got == {"100_en.pdf": "parts", "in/200.docx": "missing_metadata", "300_de.pdf": "ocr"}
    assert {r["DocumentID"] for r in plan.parts.collect()} == {"100"}
