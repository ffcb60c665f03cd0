"""Plain-Python versions of the jobs, written from their definitions.

They read the tables with pandas and loop over rows, with no Spark, so a
Spark job and its brute-force twin share no code. Only for small tables.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import unicodedata

import pyarrow.parquet as pq

M_CHECK = 1000
M_FULL = 850_000
RUN_DATE = dt.date(2024, 1, 1)


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def pages(tables_dir):
    seen = {}
    for r in load(tables_dir, "extracted_pages"):
        k = (r["bucket"], r["name"], None if r["page_number"] is None else int(r["page_number"]))
        seen.setdefault(k, r)
    return seen


def docs(tables_dir):
    out = {}
    for (b, n, _p), r in pages(tables_dir).items():
        t = r["source_modified"]
        out[(b, n)] = max(out.get((b, n), t), t)
    return out


def ftype(name):
    return name.rsplit(".", 1)[-1]


def fid(name):
    return name.split("_", 1)[0]


def stem(name):
    return name.split(".", 1)[0]


def base(name):
    return name.rsplit("/", 1)[-1]


def with_suffix(name, suffix):
    import pathlib

    p = pathlib.PurePosixPath(name)
    if p.suffix:
        return name[: -len(p.suffix)] + suffix
    return name + suffix


def rev(text):
    return "".join(" ".join(reversed(ln.split())) + "\n" for ln in text.splitlines())


def creators(tables_dir):
    out = {}
    for r in load(tables_dir, "pdf_info"):
        if r["info_key"] == "/Creator":
            out[(r["bucket"], r["name"])] = r["info_value"]
    return out


def doc_pages(tables_dir):
    by = {}
    for (b, n, p), r in pages(tables_dir).items():
        by.setdefault((b, n), {})[p] = r["page_text"]
    return by


def full_text(name, pg):
    t = ftype(name)
    if t == "pdf":
        return "".join(rev(pg[p]) for p in sorted(k for k in pg if k is not None) if pg[p])
    if t == "docx":
        return pg.get(None) or ""
    return None


def raw_text(pg):
    body = pg.get(None) or "" if None in pg else ""
    return body + "".join(pg[p] + "\n" for p in sorted(k for k in pg if k is not None) if pg[p])


def cut_drop(text, m):
    b = text.encode()
    n = len(b)
    return [b[k * m: min((k + 1) * m, n)].decode("utf-8", "ignore") for k in range(math.ceil(n / m))]


def cut_keep(text, m):
    b = text.encode()
    n = len(b)
    s = m - 3
    k_n = math.ceil(n / s)
    starts = []
    for k in range(k_n):
        x = k * s
        while x < n and 0x80 <= b[x] <= 0xBF:
            x -= 1
        starts.append(x)
    starts.append(n)
    return [b[starts[k]: starts[k + 1]].decode() for k in range(k_n)]


def ready_full(name, creator):
    t = ftype(name)
    return t == "docx" or (t == "pdf" and "ocrmypdf" in (creator or "").lower())


def catalog(tables_dir):
    return load(tables_dir, "file_catalog")


def meta(tables_dir):
    out = {}
    for r in catalog(tables_dir):
        c, d, k = out.get(r["FileID"], (None, None, 0))
        cs = [v for v in (c, r["CaseID"]) if v is not None]
        ds = [v for v in (d, r["DocumentTypeID"]) if v is not None]
        out[r["FileID"]] = (min(cs) if cs else None, min(ds) if ds else None, k + 1)
    return out


def order_key(doc, dmap):
    b, n = doc
    return (dmap[doc], n, b)


def flagship(tables_dir, m=M_FULL):
    """Counted documents and their parts of the full run into parts."""
    dm = docs(tables_dir)
    cr = creators(tables_dir)
    md = meta(tables_dir)
    pg = doc_pages(tables_dir)
    best = {}
    for d in dm:
        if ready_full(d[1], cr.get(d)) and fid(d[1]) in md:
            k = fid(d[1])
            if k not in best or order_key(d, dm) > order_key(best[k], dm):
                best[k] = d
    rows = []
    counted = {}
    for k, d in best.items():
        text = full_text(d[1], pg[d])
        cut = cut_drop(text, m)
        counted[k] = (d, text)
        for i, piece in enumerate(cut, 1):
            s = stem(d[1])
            rows.append(dict(part_key=f"{k}_part_{i}", part_number=i, Path=f"{s}_part_{i}.txt",
                             CaseID=md[k][0], DocumentID=k, CharsCount=len(text),
                             DocumentTypeID=md[k][1], FileID=f"{s}_part_{i}", Parts=len(cut),
                             text=piece))
    return rows, counted


def stored(tables_dir):
    return load(tables_dir, "stored_parts")


def part_n(key):
    import re

    m = re.search(r"_part_([0-9]+)$", key)
    return int(m.group(1)) if m else None


def is_rtl_first_letter(line):
    for c in line:
        if unicodedata.category(c).startswith("L"):
            o = ord(c)
            return 0x0590 <= o <= 0x08FF or 0xFB1D <= o <= 0xFDFF or 0xFE70 <= o <= 0xFEFF
    return False
