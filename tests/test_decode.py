"""The PDF and DOCX readers and the decoding job.

Every file here is made up for the test by the small writers below: PDFs
with a classic cross-reference table, plain or compressed content, odd
strings and Info values; DOCX packages with headers, tabs and breaks; and
damaged, encrypted, empty and mislabelled files that must become errors.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from xml.sax.saxutils import escape

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docingest.sources import decode as DEC


def make_pdf(pages: list[bytes], info: bytes | None = b"<< /Creator (ocrmypdf 16) >>",
             flate: bool = False, encrypt: bool = False, nested: bool = False) -> bytes:
    """A small PDF whose pages hold the given content streams."""
    objs: list[bytes] = []
    n_pages = len(pages)
    first_page = 4 if not nested else 5
    kids = " ".join(f"{first_page + 2 * i} 0 R" for i in range(n_pages))
    objs.append(b"<< /Type /Catalog /Pages 2 0 R >>")
    if nested:
        objs.append(b"<< /Type /Pages /Kids [4 0 R] /Count %d >>" % n_pages)
        objs.append(b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>")
        objs.append(f"<< /Type /Pages /Parent 2 0 R /Kids [{kids}] /Count {n_pages} >>".encode())
    else:
        objs.append(f"<< /Type /Pages /Kids [{kids}] /Count {n_pages} >>".encode())
        objs.append(b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>")
    for i, content in enumerate(pages):
        num = first_page + 2 * i
        objs.append(f"<< /Type /Page /Parent 2 0 R /Resources << /Font << /F1 3 0 R >> >> "
                    f"/Contents {num + 1} 0 R >>".encode())
        data = zlib.compress(content) if flate else content
        head = f"<< /Length {len(data)}{' /Filter /FlateDecode' if flate else ''} >>".encode()
        objs.append(head + b"\nstream\n" + data + b"\nendstream")
    info_num = None
    if info is not None:
        objs.append(info)
        info_num = len(objs)
    out = bytearray(b"%PDF-1.4\n%\xe2\xe3\xcf\xd3\n")
    offsets = []
    for i, body in enumerate(objs, 1):
        offsets.append(len(out))
        out += f"{i} 0 obj\n".encode() + body + b"\nendobj\n"
    xref = len(out)
    out += f"xref\n0 {len(objs) + 1}\n0000000000 65535 f \n".encode()
    for off in offsets:
        out += f"{off:010d} 00000 n \n".encode()
    trailer = f"<< /Size {len(objs) + 1} /Root 1 0 R"
    if info_num:
        trailer += f" /Info {info_num} 0 R"
    if encrypt:
        trailer += " /Encrypt << /Filter /Standard /V 1 /R 2 /P -44 >>"
    out += f"trailer\n{trailer} >>\nstartxref\n{xref}\n%%EOF\n".encode()
    return bytes(out)


def lines_stream(*lines: bytes) -> bytes:
    body = b"".join(b"(" + ln + b") Tj T*\n" for ln in lines)
    return b"BT /F1 10 Tf 12 TL 56 760 Td\n" + body + b"ET"


def make_docx(body_xml: str, header: str | None = None, footer: str | None = None) -> bytes:
    ns = 'xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("word/document.xml", f"<w:document {ns}><w:body>{body_xml}</w:body></w:document>")
        if header is not None:
            z.writestr("word/header1.xml", f"<w:hdr {ns}>{header}</w:hdr>")
        if footer is not None:
            z.writestr("word/footer1.xml", f"<w:ftr {ns}>{footer}</w:ftr>")
    return buf.getvalue()


def para(*runs: str) -> str:
    return "<w:p>" + "".join(runs) + "</w:p>"


def run(text: str) -> str:
    return f'<w:r><w:t xml:space="preserve">{text}</w:t></w:r>'


# ---------------------------------------------------------------- PDF


@pytest.mark.parametrize("flate", [False, True])
def test_pdf_pages_in_order_with_lines(flate):
    data = make_pdf([lines_stream(b"alpha beta", b"gamma"), b"", lines_stream(b"delta")], flate=flate)
    info, pages = DEC.pdf_pages(data)
    assert info == {"/Creator": "ocrmypdf 16"}
    assert pages == ["alpha beta\ngamma", "", "delta"]


def test_pdf_nested_page_tree_and_page_limit():
    data = make_pdf([lines_stream(b"p%d" % i) for i in range(5)], nested=True)
    assert DEC.pdf_pages(data)[1] == ["p0", "p1", "p2", "p3", "p4"]
    assert DEC.pdf_pages(data, max_pages=2)[1] == ["p0", "p1"]


def test_pdf_string_escapes_winansi_and_tj_spacing():
    content = (b"BT (a\\(b\\)c \\\\ \\101\\t) Tj T* (caf\xe9 \x80) Tj T* "
               b"[(Wo) 120 (rld) -400 (again)] TJ T* <48 69> Tj ET")
    data = make_pdf([content])
    assert DEC.pdf_pages(data)[1] == ["a(b)c \\ A\t\ncafé €\nWorld again\nHi"]


def test_pdf_td_moves_and_quote_operators_start_lines():
    content = b"BT 10 700 Td (one) Tj 0 -12 Td (two) Tj 20 0 Td (more) Tj (three) ' ET"
    assert DEC.pdf_pages(make_pdf([content]))[1] == ["one\ntwomore\nthree"]


def test_pdf_info_utf16_and_missing_info():
    hexed = "FEFF" + "OCRmyPDF".encode("utf-16-be").hex().upper()
    data = make_pdf([b""], info=f"<< /Creator <{hexed}> /Title (x) >>".encode())
    assert DEC.pdf_metadata(data) == {"/Creator": "OCRmyPDF", "/Title": "x"}
    assert DEC.pdf_metadata(make_pdf([b""], info=None)) == {}


def test_pdf_skip_pages_reads_only_info():
    lacks = DEC.creator_lacks_marker("ocrmypdf", ignore_case=False)
    upper = make_pdf([lines_stream(b"x")], info=b"<< /Creator (OCRmyPDF) >>")
    assert DEC.pdf_pages(upper, skip_pages=lacks) == ({"/Creator": "OCRmyPDF"}, None)
    either = DEC.creator_lacks_marker("ocrmypdf", ignore_case=True)
    assert DEC.pdf_pages(upper, skip_pages=either)[1] == ["x"]


@pytest.mark.parametrize("damage", ["truncated", "encrypted", "html", "xref_stream"])
def test_pdf_outside_the_subset_fails_cleanly(damage):
    good = make_pdf([lines_stream(b"text")])
    data = {
        "truncated": good[: len(good) // 2],
        "encrypted": make_pdf([lines_stream(b"text")], encrypt=True),
        "html": b"<html><body>not a pdf</body></html>",
        "xref_stream": good.replace(b"startxref\n", b"startxref\n9").replace(b"%%EOF", b"%%EOF"),
    }[damage]
    with pytest.raises(DEC.DecodeError):
        DEC.pdf_pages(data)


# ---------------------------------------------------------------- DOCX


def test_docx_headers_body_footers_tabs_and_breaks():
    data = make_docx(
        para(run("first"), "<w:r><w:tab/></w:r>", run("cell")) + para(run("a"), "<w:r><w:br/></w:r>", run("b")),
        header=para(run("Head")),
        footer=para(run("Foot")),
    )
    assert DEC.docx_text(data) == "Head\n\nfirst\tcell\n\na\nb\n\nFoot"


def test_docx_strips_and_keeps_inner_whitespace():
    data = make_docx(para(run("  x  ")) + para() + para(run("y ")))
    assert DEC.docx_text(data) == "x  \n\n\n\ny"


@pytest.mark.parametrize("data", [b"PK\x03\x04broken", b"", b"plain text"])
def test_docx_damaged_fails_cleanly(data):
    with pytest.raises(DEC.DecodeError):
        DEC.docx_text(data)


def test_docx_without_body_part_fails():
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("other.xml", "<a/>")
    with pytest.raises(DEC.DecodeError):
        DEC.docx_text(buf.getvalue())


# ---------------------------------------------------------------- the Spark job


def test_decode_job_never_fails_on_bad_files(spark):
    rows = [
        (1, "ok.pdf", make_pdf([lines_stream(b"hello world")])),
        (2, "ocr.pdf", make_pdf([lines_stream(b"hidden")], info=b"<< /Creator (Scanner) >>")),
        (3, "ok.docx", make_docx(para(run("body")))),
        (4, "bad.pdf", b"%PDF-1.4 nothing else"),
        (5, "empty.docx", b""),
        (6, "none.pdf", None),
        (7, "photo.jpg", b"\xff\xd8\xff"),
    ]
    files = spark.createDataFrame(rows, "object_id bigint, name string, content binary")
    lacks = DEC.creator_lacks_marker("ocrmypdf", ignore_case=True)
    got = {r["object_id"]: r for r in DEC.decode_documents(files, skip_pages=lacks).collect()}
    assert "content" not in DEC.decode_documents(files).columns
    assert got[1]["page_texts"] == ["hello world"] and got[1]["error"] is None
    assert got[1]["metadata"] == {"/Creator": "ocrmypdf 16"} and got[1]["handover"] is None
    assert got[2]["page_texts"] is None and got[2]["handover"] == rows[1][2]
    assert got[3]["body"] == "body"
    assert got[4]["error"].startswith("decode_failed")
    assert got[5]["error"].startswith("read_failed") and got[6]["error"].startswith("read_failed")
    assert got[7]["error"] is None and got[7]["body"] is None and got[7]["page_texts"] is None


def test_decode_job_reads_every_stored_file(spark):
    from table_folders import table_dirs
    from docingest.sources.tables import read_table

    uploaded = read_table(spark, table_dirs()[0], "bucket_objects")
    decoded = DEC.decode_documents(uploaded.select("object_id", "name", "content"))
    assert decoded.count() == uploaded.count()
    pdf_ok = decoded.where("name like '%.pdf' and error is null")
    assert pdf_ok.where("page_texts is null").count() == 0


def test_pdf_stream_of_any_length_is_read():
    data = make_pdf([lines_stream(b"x" * 30_000_000)], flate=True)
    assert DEC.pdf_pages(data)[1] == ["x" * 30_000_000]


# ---------------------------------------------------------------- round trips

# Characters that Windows-1252 and Latin-1 map alike, parentheses and backslashes included.
_LATIN = st.characters(codec="latin-1", exclude_categories=("Cc",)).filter(
    lambda c: not "\x80" <= c <= "\x9f")


def _pdf_literal(text: str) -> bytes:
    raw = text.encode("latin-1")
    return raw.replace(b"\\", b"\\\\").replace(b"(", b"\\(").replace(b")", b"\\)")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.text(_LATIN, min_size=1, max_size=30), min_size=1, max_size=6),
                min_size=1, max_size=4), st.booleans())
def test_pdf_text_round_trip(pages, flate):
    streams = [b"BT " + b"".join(b"(" + _pdf_literal(ln) + b") Tj T* " for ln in lines) + b"ET"
               for lines in pages]
    _, got = DEC.pdf_pages(make_pdf(streams, flate=flate))
    assert got == ["\n".join(lines) for lines in pages]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=("Cc", "Cs"), max_codepoint=0x2FFF),
                        min_size=1, max_size=30), min_size=1, max_size=6))
def test_docx_text_round_trip(paragraphs):
    data = make_docx("".join(para(run(escape(p))) for p in paragraphs))
    assert DEC.docx_text(data) == "".join("\n\n" + p for p in paragraphs).strip()


def test_decode_job_takes_other_readers(spark):
    files = spark.createDataFrame([(1, "a.pdf", b"%PDF-1.4"), (2, "b.docx", b"PK")],
                                  "object_id bigint, name string, content binary")

    def fake_pdf(data, max_pages=None, skip_pages=None):
        return {"/Creator": "ocrmypdf"}, [f"{len(data)} bytes"]

    got = {r["object_id"]: r for r in DEC.decode_documents(
        files, pdf_reader=fake_pdf, docx_reader=lambda data: "body").collect()}
    assert got[1]["page_texts"] == ["8 bytes"] and got[2]["body"] == "body"


def test_decode_job_reports_files_over_the_size_limit(spark):
    small = make_docx(para(run("ok")))
    big = make_pdf([lines_stream(b"x" * (len(small) + 100))])
    rows = [(1, "big.pdf", big), (2, "small.docx", small)]
    files = spark.createDataFrame(rows, "object_id bigint, name string, content binary")
    got = {r["object_id"]: r for r in DEC.decode_documents(files, max_file_bytes=len(small)).collect()}
    assert got[1]["error"].startswith("read_failed") and got[1]["page_texts"] is None
    assert got[2]["body"] == "ok" and "_too_big" not in got[2].asDict()


def test_decoded_files_are_passed_on_before_they_fill_the_worker():
    # Made-up content: no PDF, and large.
    content = [b"x" * (DEC.BYTES_AT_ONCE // 2)] * 6 + [None]
    batch = pa.record_batch({"name": ["a.pdf"] * 7, "content": content, DEC._TOO_BIG: [False] * 7})
    decoded = list(DEC._decoder(["name"], None, None, True, None, None, None)(iter([batch])))
    assert len(decoded) > 2 and sum(b.num_rows for b in decoded) == 7
    assert all(error for b in decoded for error in b.column("error").to_pylist())
