"""Pulling text and metadata out of PDF and DOCX files, as a Spark job.

:func:`decode_documents` runs on the executors, one Arrow batch of files at a
time (``mapInArrow``): file content goes in, and only the small decoded
values come out (Info entries, page texts, DOCX body, error), so content is
never shuffled or sent to the driver.

The per-file readers are deliberately small and cover what upload services
produce in practice, and nothing more:

* **PDF**: unencrypted files with a classic cross-reference table, plain or
  Flate-compressed content streams, simple (WinAnsi) fonts, and the
  text-showing operators ``Tj``, ``TJ``, ``'`` and ``"``. A line ends at
  ``T*``, ``'``, ``"``, or a move to another line (``Td``, ``TD``, ``Tm``).
  Anything outside that subset (encryption, cross-reference streams, other
  filters, a missing end-of-file marker) is reported as ``decode_failed``,
  never guessed at.
* **DOCX**: the package's header parts, body and footer parts in that order;
  each paragraph starts with two newlines, ``w:tab`` gives a tab, ``w:br``
  and ``w:cr`` a newline, and the whole result is stripped of surrounding
  whitespace.

Deployments that have a full PDF library can pass their own per-file
readers with the same signatures (``pdf_reader``, ``docx_reader``); the
Spark job stays the same.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docingest.session import ship_package
from docingest.sources.files import BYTES_AT_ONCE


class DecodeError(Exception):
    """The file is damaged or outside the supported subset."""


_TOO_BIG = "_too_big"


# ----------------------------------------------------------------- PDF entries

class Name(str):
    """A PDF name, kept with its leading slash (``/Creator``)."""


class Ref(tuple):
    """An indirect reference ``(object number, generation)``."""


# Runs of white space and comments; runs of regular characters (PDF's three
# character classes: white space, delimiters and the rest).
_SPACE = re.compile(rb"(?:[\x00\t\n\x0c\r ]+|%[^\r\n]*)*")
_REGULAR = re.compile(rb"[^\x00\t\n\x0c\r ()<>\[\]{}/%]+")
_NUMBER = re.compile(rb"[+-]?(\d+\.?\d*|\.\d+)")
# Bytes that end a run of plain characters inside a literal string.
_LITERAL_SPECIAL = re.compile(rb"[()\\]")
_ESCAPES = {ord("n"): b"\n", ord("r"): b"\r", ord("t"): b"\t", ord("b"): b"\b",
            ord("f"): b"\f", ord("("): b"(", ord(")"): b")", ord("\\"): b"\\"}


class _Lexer:
    """Tokens of PDF syntax: numbers, names, strings, brackets and keywords."""

    def __init__(self, data: bytes, pos: int = 0):
        self.data = data
        self.pos = pos

    def skip_space(self) -> None:
        self.pos = _SPACE.match(self.data, self.pos).end()

    def token(self):
        """The next token as ``(kind, value)``; ``("eof", None)`` at the end."""
        self.skip_space()
        d = self.data
        if self.pos >= len(d):
            return "eof", None
        c = d[self.pos]
        if c == 0x28:  # (
            return "str", self._literal()
        if c == 0x3C:  # <
            if d[self.pos + 1:self.pos + 2] == b"<":
                self.pos += 2
                return "<<", None
            return "str", self._hex()
        if c == 0x3E and d[self.pos + 1:self.pos + 2] == b">":
            self.pos += 2
            return ">>", None
        if c in b"[]{}":
            self.pos += 1
            return chr(c), None
        if c == 0x2F:  # /
            m = _REGULAR.match(d, self.pos + 1)
            end = m.end() if m else self.pos + 1
            raw = d[self.pos:end]
            self.pos = end
            if b"#" in raw:
                raw = re.sub(rb"#([0-9A-Fa-f]{2})", lambda h: bytes([int(h.group(1), 16)]), raw)
            return "name", Name(raw.decode("latin-1"))
        m = _REGULAR.match(d, self.pos)
        if m is None:
            raise DecodeError(f"unexpected byte {c!r} at {self.pos}")
        end = m.end()
        word = d[self.pos:end]
        self.pos = end
        if _NUMBER.fullmatch(word):
            return "num", float(word) if b"." in word else int(word)
        return "kw", word.decode("latin-1")

    def _literal(self) -> bytes:
        d, i, depth, out = self.data, self.pos + 1, 1, bytearray()
        while True:
            m = _LITERAL_SPECIAL.search(d, i)
            if m is None:
                raise DecodeError("unterminated string")
            j = m.start()
            out += d[i:j]
            c = d[j]
            i = j + 1
            if c == 0x5C:  # backslash
                if i >= len(d):
                    raise DecodeError("unterminated string")
                e = d[i]
                i += 1
                if e in _ESCAPES:
                    out += _ESCAPES[e]
                elif 0x30 <= e <= 0x37:
                    k = i
                    while k < min(i + 2, len(d)) and 0x30 <= d[k] <= 0x37:
                        k += 1
                    out.append(int(d[i - 1:k], 8) & 0xFF)
                    i = k
                elif e == 0x0D:  # line continuation
                    if d[i:i + 1] == b"\n":
                        i += 1
                elif e != 0x0A:
                    out.append(e)
            elif c == 0x28:
                depth += 1
                out.append(c)
            else:
                depth -= 1
                if depth == 0:
                    self.pos = i
                    return bytes(out)
                out.append(c)

    def _hex(self) -> bytes:
        end = self.data.find(b">", self.pos)
        if end < 0:
            raise DecodeError("unterminated hex string")
        digits = re.sub(rb"[^0-9A-Fa-f]", b"", self.data[self.pos + 1:end])
        self.pos = end + 1
        if len(digits) % 2:
            digits += b"0"
        return bytes.fromhex(digits.decode("ascii"))


def _parse(lex: _Lexer, tok=None):
    """One PDF object starting at the lexer position (or at ``tok``)."""
    kind, value = tok if tok is not None else lex.token()
    if kind == "num":
        if isinstance(value, int):
            save = lex.pos
            k2, v2 = lex.token()
            if k2 == "num" and isinstance(v2, int):
                k3, v3 = lex.token()
                if k3 == "kw" and v3 == "R":
                    return Ref((value, v2))
            lex.pos = save
        return value
    if kind in ("str", "name"):
        return value
    if kind == "[":
        items = []
        while True:
            t = lex.token()
            if t[0] == "]":
                return items
            if t[0] == "eof":
                raise DecodeError("unterminated array")
            items.append(_parse(lex, t))
    if kind == "<<":
        entries = {}
        while True:
            t = lex.token()
            if t[0] == ">>":
                return entries
            if t[0] != "name":
                raise DecodeError("dictionary key is not a name")
            entries[t[1]] = _parse(lex)
    if kind == "kw":
        return {"true": True, "false": False, "null": None}.get(value, value)
    raise DecodeError(f"unexpected token {kind}")


class _Pdf:
    """Entries of one PDF, reached through its classic cross-reference table."""

    def __init__(self, data: bytes):
        if not data.startswith(b"%PDF-"):
            raise DecodeError("not a PDF")
        if b"%%EOF" not in data[-1024:]:
            raise DecodeError("end-of-file marker not found")
        self.data = data
        self.offsets: dict[int, int] = {}
        self.trailer: dict = {}
        start = data.rfind(b"startxref")
        if start < 0:
            raise DecodeError("no startxref")
        lex = _Lexer(data, start + len(b"startxref"))
        kind, offset = lex.token()
        if kind != "num":
            raise DecodeError("bad startxref")
        seen = set()
        while offset is not None and offset not in seen:
            seen.add(offset)
            trailer = self._read_xref(offset)
            for key, val in trailer.items():
                self.trailer.setdefault(key, val)
            offset = trailer.get("/Prev")
        if "/Encrypt" in self.trailer:
            raise DecodeError("encrypted")
        self._cache: dict[int, object] = {}

    def _read_xref(self, offset: int) -> dict:
        lex = _Lexer(self.data, offset)
        if lex.token() != ("kw", "xref"):
            raise DecodeError("unsupported cross-reference")
        while True:
            kind, first = lex.token()
            if kind == "kw" and first == "trailer":
                trailer = _parse(lex)
                if not isinstance(trailer, dict):
                    raise DecodeError("bad trailer")
                return trailer
            _, count = lex.token()
            if kind != "num" or not isinstance(count, int):
                raise DecodeError("bad cross-reference section")
            for n in range(first, first + count):
                _, off = lex.token()
                lex.token()
                _, use = lex.token()
                if use == "n":
                    self.offsets.setdefault(n, off)

    def resolve(self, value, depth: int = 0):
        """Follow references to the object they name."""
        while isinstance(value, Ref):
            if depth > 32:
                raise DecodeError("reference loop")
            value = self._object(value[0])
            depth += 1
        return value

    def _object(self, num: int):
        if num in self._cache:
            return self._cache[num]
        if num not in self.offsets:
            return None
        lex = _Lexer(self.data, self.offsets[num])
        lex.token()
        lex.token()
        if lex.token() != ("kw", "obj"):
            raise DecodeError(f"object {num} not found at its offset")
        value = _parse(lex)
        save = lex.pos
        if isinstance(value, dict) and lex.token() == ("kw", "stream"):
            value = self._stream(value, lex.pos)
        else:
            lex.pos = save
        self._cache[num] = value
        return value

    def _stream(self, head: dict, pos: int) -> bytes:
        d = self.data
        if d[pos:pos + 2] == b"\r\n":
            pos += 2
        elif d[pos:pos + 1] in (b"\n", b"\r"):
            pos += 1
        length = self.resolve(head.get("/Length"))
        if isinstance(length, int) and d[pos + length:pos + length + 30].lstrip().startswith(b"endstream"):
            raw = d[pos:pos + length]
        else:
            end = d.find(b"endstream", pos)
            if end < 0:
                raise DecodeError("unterminated stream")
            raw = d[pos:end].rstrip(b"\r\n")
        filters = self.resolve(head.get("/Filter"))
        filters = filters if isinstance(filters, list) else [filters] if filters else []
        for f in filters:
            if self.resolve(f) != "/FlateDecode":
                raise DecodeError(f"unsupported filter {f}")
            try:
                raw = zlib.decompressobj().decompress(raw)
            except zlib.error as exc:
                raise DecodeError(f"bad Flate data: {exc}") from None
        return raw

    def info(self) -> dict[str, str]:
        """The Info dictionary, values as text; empty when there is none."""
        info = self.resolve(self.trailer.get("/Info"))
        if not isinstance(info, dict):
            return {}
        out = {}
        for key, val in info.items():
            val = self.resolve(val)
            if isinstance(val, bytes):
                out[key] = _info_text(val)
            elif isinstance(val, (int, float, str)) and not isinstance(val, bool):
                out[key] = str(val)
        return out

    def pages(self) -> list:
        """Page dictionaries in document order."""
        root = self.resolve(self.trailer.get("/Root"))
        if not isinstance(root, dict):
            raise DecodeError("no document catalog")
        out, seen, stack = [], set(), [root.get("/Pages")]
        while stack:
            ref = stack.pop()
            key = ref if isinstance(ref, Ref) else None
            if key is not None:
                if key in seen:
                    continue
                seen.add(key)
            node = self.resolve(ref)
            if not isinstance(node, dict):
                continue
            kids = self.resolve(node.get("/Kids"))
            if node.get("/Type") == "/Pages" or isinstance(kids, list):
                stack.extend(reversed(kids or []))
            else:
                out.append(node)
        return out

    def content(self, page: dict) -> bytes:
        """The page's content streams, joined."""
        contents = self.resolve(page.get("/Contents"))
        parts = contents if isinstance(contents, list) else [contents]
        return b"\n".join(p for p in (self.resolve(x) for x in parts) if isinstance(p, bytes))


def _info_text(raw: bytes) -> str:
    """A PDF text string: UTF-16 with a byte order mark, else one byte per character."""
    if raw.startswith(b"\xfe\xff"):
        return raw[2:].decode("utf-16-be", errors="replace")
    if raw.startswith(b"\xff\xfe"):
        return raw[2:].decode("utf-16-le", errors="replace")
    return raw.decode("latin-1")


def _font_text(raw: bytes) -> str:
    """Bytes shown with a simple Western font: Windows-1252, else Latin-1 per byte."""
    try:
        return raw.decode("cp1252")
    except UnicodeDecodeError:
        return "".join(bytes([b]).decode("cp1252", errors="ignore") or chr(b) for b in raw)


# A kerning adjustment in TJ at least this wide (thousandths of an em) reads as a space.
_TJ_SPACE = 250


def page_text(content: bytes) -> str:
    """Text of one page's content stream, one line per text line, joined by ``\\n``."""
    lex = _Lexer(content)
    lines: list[str] = []
    line: list[str] = []
    operands: list = []

    def new_line():
        lines.append("".join(line))
        line.clear()

    while True:
        tok = lex.token()
        kind, value = tok
        if kind == "eof":
            break
        if kind != "kw" or value in ("true", "false", "null"):
            operands.append(_parse(lex, tok) if kind in ("[", "<<", "num") else value)
            continue
        if value == "Tj" and operands:
            if isinstance(operands[-1], bytes):
                line.append(_font_text(operands[-1]))
        elif value == "TJ" and operands and isinstance(operands[-1], list):
            for item in operands[-1]:
                if isinstance(item, bytes):
                    line.append(_font_text(item))
                elif isinstance(item, (int, float)) and item <= -_TJ_SPACE:
                    line.append(" ")
        elif value in ("'", '"'):
            new_line()
            if operands and isinstance(operands[-1], bytes):
                line.append(_font_text(operands[-1]))
        elif value == "T*":
            new_line()
        elif value in ("Td", "TD") and len(operands) >= 2:
            if operands[-1] != 0 and line:
                new_line()
        elif value == "Tm" and len(operands) >= 6:
            if line:
                new_line()
        elif value == "BI":  # inline image: skip its data
            end = content.find(b"EI", lex.pos)
            lex.pos = len(content) if end < 0 else end + 2
        operands.clear()
    if line:
        new_line()
    while lines and lines[-1] == "":
        lines.pop()
    return "\n".join(lines)


def pdf_metadata(data: bytes) -> dict[str, str]:
    """Info entries of a PDF, keys with their slash."""
    return _Pdf(data).info()


def pdf_pages(data: bytes, max_pages: int | None = None,
              skip_pages: Callable[[dict], bool] | None = None) -> tuple[dict[str, str], list[str] | None]:
    """Info entries and page texts of a PDF.

    Only the first ``max_pages`` pages are read when given. When
    ``skip_pages(info)`` is true, no page is read and the texts are None.
    """
    pdf = _Pdf(data)
    info = pdf.info()
    if skip_pages is not None and skip_pages(info):
        return info, None
    pages = pdf.pages()
    if max_pages is not None:
        pages = pages[:max_pages]
    return info, [page_text(pdf.content(p)) for p in pages]


# ----------------------------------------------------------------- DOCX

_W = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
_PART_ORDER = re.compile(r"word/(header|document|footer)(\d*)\.xml")


def _part_text(xml: bytes) -> str:
    out = []
    for el in ElementTree.fromstring(xml).iter():
        if el.tag == _W + "t":
            out.append(el.text or "")
        elif el.tag == _W + "tab":
            out.append("\t")
        elif el.tag in (_W + "br", _W + "cr"):
            out.append("\n")
        elif el.tag == _W + "p":
            out.append("\n\n")
    return "".join(out)


def docx_text(data: bytes) -> str:
    """Whole text of a DOCX package: headers, body, then footers."""
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            names = z.namelist()
            if "word/document.xml" not in names:
                raise DecodeError("no word/document.xml")
            rank = {"header": 0, "document": 1, "footer": 2}
            parts = sorted(
                (m for m in map(_PART_ORDER.fullmatch, names) if m),
                key=lambda m: (rank[m.group(1)], int(m.group(2) or 0)),
            )
            return "".join(_part_text(z.read(m.group(0))) for m in parts).strip()
    except (zipfile.BadZipFile, ElementTree.ParseError, EOFError, zlib.error) as exc:
        raise DecodeError(f"{type(exc).__name__}: {exc}") from None


# ----------------------------------------------------------------- Spark job

DECODED_FIELDS = [
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    T.StructField("page_texts", T.ArrayType(T.StringType())),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("handover", T.BinaryType()),
]

_ARROW_DECODED = [
    pa.field("metadata", pa.map_(pa.string(), pa.string())),
    pa.field("page_texts", pa.list_(pa.string())),
    pa.field("body", pa.string()),
    pa.field("error", pa.string()),
    pa.field("handover", pa.binary()),
]


def _decode_one(name: str, data: bytes | None, max_pages, skip_pages, hand_over: bool = True,
                pdf_reader=None, docx_reader=None):
    """``(metadata, page_texts, body, error, handover)`` of one file, chosen by its type."""
    if data is None or len(data) == 0:
        return None, None, None, "read_failed: no content", None
    kind = name.rsplit(".", 1)[-1] if "." in name else name
    try:
        if kind == "pdf":
            info, pages = (pdf_reader or pdf_pages)(data, max_pages, skip_pages)
            return info, pages, None, None, data if pages is None and hand_over else None
        if kind == "docx":
            return None, None, (docx_reader or docx_text)(data), None, None
        return None, None, None, None, None
    except (DecodeError, RecursionError, ValueError, IndexError, TypeError, KeyError) as exc:
        return None, None, None, f"decode_failed: {type(exc).__name__}: {exc}", None


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` with about ``BYTES_AT_ONCE`` of content, so that few decoded files are held at once."""
    sizes = pc.fill_null(pc.binary_length(batch.column("content")), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        yield batch.slice(a, b - a)


def _decoder(keep: list[str], max_pages, skip_pages, hand_over, pdf_reader, docx_reader,
             max_file_bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _parts(whole)):
            names = batch.column("name").to_pylist()
            contents = batch.column("content").to_pylist()
            too_big = batch.column(_TOO_BIG).to_pylist()
            out = [
                (None, None, None, f"read_failed: larger than {max_file_bytes} bytes", None) if big
                else _decode_one(n or "", c, max_pages, skip_pages, hand_over, pdf_reader, docx_reader)
                for n, c, big in zip(names, contents, too_big)
            ]
            cols = [batch.column(k) for k in keep]
            cols += [
                pa.array([None if o[0] is None else list(o[0].items()) for o in out],
                         _ARROW_DECODED[0].type),
                pa.array([o[1] for o in out], _ARROW_DECODED[1].type),
                pa.array([o[2] for o in out], pa.string()),
                pa.array([o[3] for o in out], pa.string()),
                pa.array([o[4] for o in out], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(cols, names=keep + [f.name for f in _ARROW_DECODED])
    return run


def creator_lacks_marker(marker: str, ignore_case: bool) -> Callable[[dict], bool]:
    """A ``skip_pages`` test: true when ``/Creator`` does not show ``marker``."""
    def test(info: dict) -> bool:
        creator = info.get("/Creator", "") or ""
        return marker not in (creator.lower() if ignore_case else creator)
    return test


def never_read_pages(info: dict) -> bool:
    """A ``skip_pages`` test that reads no page at all: Info entries only."""
    return True


def decode_documents(files: DataFrame, max_pages: int | None = None,
                     skip_pages: Callable[[dict], bool] | None = None,
                     hand_over: bool = True, pdf_reader: Callable | None = None,
                     docx_reader: Callable | None = None,
                     max_file_bytes: int | None = None) -> DataFrame:
    """Decode every file of ``files`` (``name``, ``content``, any other columns).

    The type comes from the name, as uploaded: ``pdf`` files give
    ``metadata`` (Info entries) and ``page_texts``; ``docx`` files give
    ``body``; other types give nulls. A file that cannot be read or decoded
    gives ``error`` (``read_failed: …`` or ``decode_failed: …``) instead; the
    job itself does not fail. ``content`` is not returned.

    ``max_pages`` stops reading a PDF after its first pages; ``skip_pages``
    (see :func:`creator_lacks_marker`) skips the page text of PDFs that will
    not be extracted, such as those still waiting for OCR: their
    ``page_texts`` is null and, with ``hand_over``, their bytes come back
    whole as ``handover``, so that they can be passed on without reading the
    files again.

    ``pdf_reader`` and ``docx_reader`` replace the built-in readers; they
    take the same arguments as :func:`pdf_pages` and :func:`docx_text` and
    raise :class:`DecodeError` (or ``ValueError``) for a file they cannot
    read.

    Files of any size are decoded. Where workers are too small for the
    largest ones, ``max_file_bytes`` reports those as ``read_failed`` instead.
    """
    ship_package(files.sparkSession)
    keep = [f.name for f in files.schema.fields if f.name != "content"]
    schema = T.StructType([f for f in files.schema.fields if f.name != "content"] + DECODED_FIELDS)
    too_big = F.coalesce(F.octet_length("content") > F.lit(max_file_bytes).cast("bigint"), F.lit(False))
    guarded = files.withColumn(_TOO_BIG, too_big).withColumn(
        "content", F.when(F.col(_TOO_BIG), F.lit(None).cast("binary")).otherwise(F.col("content"))
    )
    return guarded.mapInArrow(
        _decoder(keep, max_pages, skip_pages, hand_over, pdf_reader, docx_reader, max_file_bytes),
        schema,
    )
