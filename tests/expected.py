"""Expected results of the jobs, computed row by row in plain Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re

import regex

from brute import (
    M_CHECK, M_FULL, RUN_DATE, base, catalog, creators, cut_drop, cut_keep, doc_pages, docs, fid, flagship,
    ftype, full_text, is_rtl_first_letter, load, meta, order_key, pages, part_n, raw_text,
    ready_full, rev, stem, stored, with_suffix,
)


def drop_empty_pages(t):
    return [dict(bucket=b, name=n, page_number=p, page_text=r["page_text"])
            for (b, n, p), r in pages(t).items() if p is not None and r["page_text"]]


def limit_pages(t):
    pg = doc_pages(t)
    out = []
    for (b, n), m in pg.items():
        for p in sorted(k for k in m if k is not None)[:10]:
            out.append(dict(bucket=b, name=n, page_number=p, page_text=m[p]))
    return out


def page_rows(t):
    out = []
    for (b, n, p), r in pages(t).items():
        if p is None:
            continue
        s = r["page_text"]
        out.append(dict(bucket=b, name=n, page_number=p, page_text=s, n_chars=len(s or ""),
                        is_empty=not s, is_blank=bool(s) and s.isspace()))
    return out


def concat_pages(t):
    out = []
    for (b, n), m in doc_pages(t).items():
        ps = sorted(k for k in m if k is not None)
        if not ps:
            continue
        out.append(dict(bucket=b, name=n, text="".join(m[p] + "\n" for p in ps if m[p]),
                        n_pages=len(ps)))
    return out


def reverse_line_words(t):
    return [dict(bucket=b, name=n, page_number=p, reversed_text=rev(r["page_text"]))
            for (b, n, p), r in pages(t).items() if p is not None and r["page_text"]]


def reverse_rtl_lines(t):
    def conv(s):
        return "".join((" ".join(reversed(ln.split())) if is_rtl_first_letter(ln) else ln) + "\n"
                       for ln in s.splitlines())
    return [dict(bucket=b, name=n, page_number=p, text=conv(r["page_text"]))
            for (b, n, p), r in pages(t).items() if p is not None and r["page_text"]]


def char_count(t):
    return [dict(bucket=b, name=n, page_number=p,
                 n_chars=None if r["page_text"] is None else len(r["page_text"]))
            for (b, n, p), r in pages(t).items()]


def utf8_bytes(t):
    out = []
    for (b, n, p), r in pages(t).items():
        s = r["page_text"]
        e = None if s is None else s.encode()
        out.append(dict(bucket=b, name=n, page_number=p, bytes=e, n_bytes=None if e is None else len(e)))
    return out


def document_text(t):
    out = []
    for (b, n), m in doc_pages(t).items():
        text = full_text(n, m)
        if text is not None:
            out.append(dict(bucket=b, name=n, text=text, n_chars=len(text)))
    return out


def processing_date(t):
    return [dict(bucket=b, name=n, POCCreateDate=RUN_DATE) for (b, n) in docs(t)]


def _split(t, cutter):
    out = []
    for (b, n), m in doc_pages(t).items():
        for i, piece in enumerate(cutter(raw_text(m), M_CHECK), 1):
            out.append(dict(bucket=b, name=n, part_number=i, text=piece, n_bytes=len(piece.encode())))
    return out


def split_parts(t):
    return _split(t, cut_drop)


def split_parts_lossless(t):
    return _split(t, cut_keep)


def count_parts(t):
    out = []
    for (b, n), m in doc_pages(t).items():
        nb = len(raw_text(m).encode())
        out.append(dict(bucket=b, name=n, n_bytes=nb, parts=math.ceil(nb / M_CHECK)))
    return out


def _numbered(t):
    return [dict(r, n=part_n(r["part_key"])) for r in stored(t) if part_n(r["part_key"]) is not None]


def number_parts(t):
    rows = _numbered(t)
    out = []
    for r in rows:
        smaller = sum(1 for o in rows if o["DocumentID"] == r["DocumentID"] and o["n"] < r["n"])
        out.append(dict(part_key=r["part_key"], DocumentID=r["DocumentID"], part_number=r["n"],
                        rank=1 + smaller))
    return out


def _current(t):
    cur = {}
    for r in _numbered(t):
        if r["n"] == 1:
            cur[r["DocumentID"]] = max(cur.get(r["DocumentID"], r["Parts"]), r["Parts"])
    return cur


def stale_parts(t):
    cur = _current(t)
    return [dict(part_key=r["part_key"], DocumentID=r["DocumentID"], part_number=r["n"],
                 Parts=r["Parts"], current_parts=cur[r["DocumentID"]])
            for r in _numbered(t) if r["DocumentID"] in cur and r["n"] > cur[r["DocumentID"]]]


def part_keys(t):
    out = []
    for r in stored(t):
        n = part_n(r["part_key"])
        suffix = None if n is None else f"_part_{n}.txt"
        st = r["Path"][: -len(suffix)] if suffix and r["Path"].endswith(suffix) else None
        key = None if n is None else f"{r['DocumentID']}_part_{n}"
        file_id = None if st is None else f"{st}_part_{n}"
        path = None if st is None else f"{st}_part_{n}.txt"
        out.append(dict(part_key=r["part_key"], key=key, file_id=file_id, path=path,
                        consistent=key == r["part_key"] and file_id == r["FileID"]))
    return out


def parts_integrity_check(t):
    by = {}
    for r in _numbered(t):
        by.setdefault(r["DocumentID"], []).append(r)
    out = []
    for d, rows in by.items():
        mx = max(r["n"] for r in rows)
        have = {r["n"] for r in rows}
        missing = sum(1 for i in range(1, mx + 1) if i not in have)
        over = sum(1 for r in rows if len(r["text"].encode()) > 850_000)
        bad = sum(1 for r in rows if r["part_key"] != f"{d}_part_{r['n']}")
        npv = len({r["Parts"] for r in rows})
        cv = len({r["CharsCount"] for r in rows})
        out.append(dict(DocumentID=d, n_rows=len(rows), max_part=mx, n_parts_values=npv,
                        missing=missing, over_limit=over, bad_keys=bad, chars_values=cv,
                        ok=missing == 0 and over == 0 and bad == 0 and npv == 1 and cv == 1))
    return out


def reassemble_documents(t):
    by = {}
    for r in _numbered(t):
        by.setdefault(r["DocumentID"], []).append(r)
    cur = _current(t)
    out = []
    for d, rows in by.items():
        p = cur.get(d)
        have = {r["n"]: r["text"] for r in rows}
        complete = p is not None and all(i in have for i in range(1, p + 1))
        text = "".join(have[i] for i in range(1, p + 1)) if complete else None
        out.append(dict(DocumentID=d, parts=p, complete=complete, text=text,
                        n_chars=None if text is None else len(text)))
    return out


def part_records(t):
    by = {}
    for r in _numbered(t):
        by.setdefault(r["DocumentID"], []).append(r)
    out = []
    for d, rows in by.items():
        first = [r for r in rows if r["n"] == 1]
        if not first:
            continue
        p1 = first[0]
        text = "".join(r["text"] for r in sorted(rows, key=lambda r: r["n"]))
        name = p1["Path"][: -len("_part_1.txt")] + ".pdf" if p1["Path"].endswith("_part_1.txt") else p1["Path"]
        st = stem(name)
        cut = cut_drop(text, M_CHECK)
        for i, piece in enumerate(cut, 1):
            out.append(dict(part_key=f"{d}_part_{i}", Path=f"{st}_part_{i}.txt", CaseID=p1["CaseID"],
                            DocumentID=d, CharsCount=len(text), DocumentTypeID=p1["DocumentTypeID"],
                            FileID=f"{st}_part_{i}", Parts=len(cut), text=piece))
    return out


def metadata_value(t):
    cr = creators(t)
    return [dict(bucket=b, name=n, value=cr.get((b, n), "")) for (b, n) in docs(t)]


def needs_ocr(t):
    cr = creators(t)
    out = []
    for (b, n) in docs(t):
        ty = ftype(n)
        if ty not in ("pdf", "docx"):
            continue
        c = cr.get((b, n))
        out.append(dict(bucket=b, name=n, file_type=ty, creator=c,
                        needs_ocr_full=ty == "pdf" and "ocrmypdf" not in (c or "").lower(),
                        needs_ocr_preview=ty == "pdf" and "ocrmypdf" not in (c or "")))
    return out


def route_documents(t):
    cr = creators(t)
    out = []
    for (b, n) in docs(t):
        ty = ftype(n)
        if ty not in ("pdf", "docx"):
            route, dest = "reject", None
        elif ready_full(n, cr.get((b, n))):
            route, dest = "extract", stem(n) + ".txt"
        else:
            route, dest = "ocr", n
        out.append(dict(bucket=b, name=n, route=route, dest_name=dest))
    return out


def ocr_queue(t):
    cr = creators(t)
    pg = doc_pages(t)
    out = []
    for (b, n) in docs(t):
        if ftype(n) == "pdf" and "ocrmypdf" not in (cr.get((b, n)) or ""):
            out.append(dict(bucket=b, name=n, ocr_name=with_suffix(base(n), ".pdf"),
                            n_pages=len([k for k in pg[(b, n)] if k is not None])))
    return out


def distinct_metadata(t):
    return [dict(FileID=k, CaseID=c, DocumentTypeID=d, n_rows=r) for k, (c, d, r) in meta(t).items()]


def catalog_conflicts(t):
    by = {}
    for r in catalog(t):
        by.setdefault(r["FileID"], []).append(r)
    out = []
    for k, rows in by.items():
        cs = {r["CaseID"] for r in rows if r["CaseID"] is not None}
        ds = {r["DocumentTypeID"] for r in rows if r["DocumentTypeID"] is not None}
        if len(rows) > 1 or len(cs) > 1 or len(ds) > 1:
            out.append(dict(FileID=k, n_rows=len(rows), n_case_ids=len(cs), n_type_ids=len(ds),
                            chosen_case_id=min(cs) if cs else None,
                            chosen_type_id=min(ds) if ds else None))
    return out


def lookup_case_id(t):
    md = meta(t)
    return [dict(bucket=b, name=n, file_id=fid(n), CaseID=md[fid(n)][0]) for (b, n) in docs(t)
            if fid(n) in md]


def lookup_document_type(t):
    md = meta(t)
    return [dict(bucket=b, name=n, file_id=fid(n), DocumentTypeID=md[fid(n)][1])
            for (b, n) in docs(t) if fid(n) in md]


def missing_metadata(t):
    md = meta(t)
    return [dict(bucket=b, name=n, file_id=fid(n), reason="missing_metadata") for (b, n) in docs(t)
            if fid(n) not in md]


def scan_catalog(t):
    keys = {fid(n) for (_b, n) in docs(t)}
    return [dict(FileID=r["FileID"], CaseID=r["CaseID"], DocumentTypeID=r["DocumentTypeID"])
            for r in catalog(t) if r["FileID"] in keys]


def update_where(t):
    out = []
    for r in catalog(t):
        r = dict(r)
        if r["CharsCount"] is None and r["DocumentTypeID"] == 7:
            r["Path"], r["CharsCount"] = "pending.txt", 0
        out.append(r)
    return out


def _files_ready(t):
    dm = docs(t)
    cr = creators(t)
    pg = doc_pages(t)
    return dm, {d: full_text(d[1], pg[d]) for d in dm if ready_full(d[1], cr.get(d))}


def ingest_extracted_to_files(t):
    dm, ready = _files_ready(t)
    best = {}
    for d in ready:
        p = stem(d[1]) + ".txt"
        if p not in best or order_key(d, dm) > order_key(best[p], dm):
            best[p] = d
    return [dict(path=p, text=ready[d], n_chars=len(ready[d]), n_bytes=len(ready[d].encode()))
            for p, d in best.items()]


def update_catalog(t):
    dm, ready = _files_ready(t)
    best = {}
    for d in ready:
        k = fid(d[1])
        if k not in best or order_key(d, dm) > order_key(best[k], dm):
            best[k] = d
    out = []
    for r in catalog(t):
        r = dict(r)
        if r["FileID"] in best:
            d = best[r["FileID"]]
            r.update(Path=stem(d[1]) + ".txt", POCCreateDate=RUN_DATE, CharsCount=len(ready[d]))
        out.append(r)
    return out


def ingest_extracted_preview(t):
    cr = creators(t)
    pg = doc_pages(t)
    out = []
    for (b, n) in docs(t):
        ty = ftype(n)
        if ty not in ("pdf", "docx"):
            continue
        ocr = ty == "pdf" and "ocrmypdf" not in (cr.get((b, n)) or "")
        m = pg[(b, n)]
        if ocr:
            text = None
        elif ty == "pdf":
            ps = sorted(k for k in m if k is not None)[:10]
            text = "".join(m[p] + "\n" for p in ps if m[p])
        else:
            text = m.get(None) or ""
        out.append(dict(bucket=b, name=n, route="ocr" if ocr else "text",
                        dest_name=with_suffix(base(n), ".pdf" if ocr else ".txt"), text=text,
                        catalog_key=base(n).split(".", 1)[0]))
    return out


def update_catalog_preview(t):
    dm = docs(t)
    rows = ingest_extracted_preview(t)
    best = {}
    for r in rows:
        d = (r["bucket"], r["name"])
        k = r["catalog_key"]
        if k not in best or order_key(d, dm) > order_key((best[k]["bucket"], best[k]["name"]), dm):
            best[k] = r
    out = []
    for r in catalog(t):
        r = dict(r)
        if r["FileID"] in best:
            r.update(Path=best[r["FileID"]]["dest_name"], POCCreateDate=RUN_DATE)
        out.append(r)
    return out


def ingest_extracted_to_parts(t):
    return flagship(t)[0]


def ingest_extracted_stream(t):
    return flagship(t)[0]


def reingest_replace_document(t):
    rows, counted = flagship(t)
    new_keys = {r["part_key"] for r in rows}
    out = [dict(r) for r in stored(t) if r["DocumentID"] not in counted and r["part_key"] not in new_keys]
    for r in rows:
        r = dict(r)
        del r["part_number"]
        out.append(r)
    return out


def ingest_run_report(t):
    dm = docs(t)
    cr = creators(t)
    md = meta(t)
    pg = doc_pages(t)
    outcome = {}
    remaining = []
    for d in dm:
        n = d[1]
        if ftype(n) not in ("pdf", "docx"):
            outcome[d] = "unsupported_type"
        elif not ready_full(n, cr.get(d)):
            outcome[d] = "ocr"
        elif fid(n) not in md:
            outcome[d] = "missing_metadata"
        else:
            remaining.append(d)
    for d in remaining:
        if any(fid(o[1]) == fid(d[1]) and order_key(o, dm) > order_key(d, dm) for o in remaining):
            outcome[d] = "superseded"
        elif full_text(d[1], pg[d]) == "":
            outcome[d] = "empty"
        else:
            outcome[d] = "parts"
    counts = {}
    for v in outcome.values():
        counts[v] = counts.get(v, 0) + 1
    return [dict(outcome=k, n_documents=v) for k, v in counts.items()]


def pending_uploads(t):
    ev = {r["event_id"]: r for r in load(t, "upload_events")}
    fin = {}
    dele = set()
    for r in ev.values():
        k = (r["bucket"], r["name"])
        if r["event_type"] == "OBJECT_FINALIZE":
            if k not in fin or r["generation"] > fin[k]["generation"]:
                fin[k] = r
        elif r["event_type"] == "OBJECT_DELETE":
            dele.add((r["bucket"], r["name"], r["generation"]))
    return [dict(bucket=b, name=n, generation=r["generation"], size=r["size"],
                 uploaded_at=r["event_time"])
            for (b, n), r in fin.items() if (b, n, r["generation"]) not in dele]


def write_text_files(t):
    dm = docs(t)
    pg = doc_pages(t)
    best = {}
    for d in dm:
        if ftype(d[1]) != "docx":
            continue
        p = stem(d[1]) + ".txt"
        if p not in best or order_key(d, dm) > order_key(best[p], dm):
            best[p] = d
    out = []
    for p, d in best.items():
        data = (pg[d].get(None) or "").encode()
        out.append(dict(path=p, content=data, n_bytes=len(data)))
    return out


def refresh_part_metadata(t):
    md = meta(t)
    return [dict(r, CaseID=md[r["DocumentID"]][0], DocumentTypeID=md[r["DocumentID"]][1])
            if r["DocumentID"] in md else dict(r) for r in stored(t)]


def case_readiness(t):
    parts = {r["part_key"]: r for r in stored(t)}
    routes = {}
    for r in route_documents(t):
        routes.setdefault(fid(r["name"]), set()).add(r["route"])
    cases = {}
    for k, (case, _type, _rows) in meta(t).items():
        if case is None:
            continue
        c = cases.setdefault(case, dict(CaseID=case, n_documents=0, n_stored=0, n_ready=0, n_ocr=0, n_absent=0, n_chars=0))
        c["n_documents"] += 1
        first = parts.get(f"{k}_part_1")
        if first and all(f"{k}_part_{i}" in parts for i in range(1, first["Parts"] + 1)):
            c["n_stored"] += 1
            c["n_chars"] += first["CharsCount"]
        elif "extract" in routes.get(k, ()):
            c["n_ready"] += 1
        elif "ocr" in routes.get(k, ()):
            c["n_ocr"] += 1
        else:
            c["n_absent"] += 1
    return [dict(c, complete=c["n_stored"] == c["n_documents"]) for c in cases.values()]


def ingest_extracted_basic(t):
    dm, cr, pg = docs(t), creators(t), doc_pages(t)
    best = {}
    for d in dm:
        n = d[1]
        if not n.endswith((".pdf", ".docx")):
            continue
        ocr = n.endswith(".pdf") and "ocrmypdf" not in (cr.get(d) or "")
        folder = n[:len(n) - len(base(n))]
        key = ("ocr" if ocr else "text", folder + with_suffix(base(n), ".pdf" if ocr else ".txt"))
        if key not in best or order_key(d, dm) > order_key(best[key], dm):
            best[key] = d
    out = []
    for (route, dest), d in best.items():
        m = pg[d]
        if route == "ocr":
            text = None
        elif d[1].endswith(".pdf"):
            text = "".join(m[p] + "\n" for p in sorted(k for k in m if k is not None)[:10] if m[p])
        else:
            text = m.get(None) or ""
        out.append(dict(route=route, dest_name=dest, bucket=d[0], name=d[1], text=text))
    return out


def ingest_changed_documents(t):
    last, modified = {}, docs(t)
    for r in catalog(t):
        if r["POCCreateDate"] is not None:
            last[r["FileID"]] = max(r["POCCreateDate"], last.get(r["FileID"], r["POCCreateDate"]))
    out = []
    for k, (d, text) in flagship(t)[1].items():
        day = modified[d].date()
        action = "new" if k not in last else "changed" if day >= last[k] else "current"
        done = action == "current"
        out.append(dict(file_id=k, bucket=d[0], name=d[1], last_ingested=last.get(k), action=action,
                        n_chars=None if done else len(text), parts=None if done else len(cut_drop(text, M_FULL))))
    return out


def withdraw_deleted_documents(t):
    uploaded, deleted = {}, {}
    for r in load(t, "upload_events"):
        key, generation = (r["bucket"], r["name"]), r["generation"]
        if r["event_type"] == "OBJECT_FINALIZE" and ftype(r["name"]) in ("pdf", "docx"):
            uploaded[key] = max(generation, uploaded.get(key, generation))
        elif r["event_type"] == "OBJECT_DELETE":
            deleted[key, generation] = max(r["event_time"], deleted.get((key, generation), r["event_time"]))
    files = {}
    for key, generation in uploaded.items():
        files.setdefault(fid(key[1]), []).append(deleted.get((key, generation)))
    return [dict(file_id=k, n_files=len(times), deleted_at=max(times), n_parts=sum(r["DocumentID"] == k for r in stored(t)),
                 n_catalog_rows=sum(r["FileID"] == k and any(r[c] is not None for c in ("Path", "POCCreateDate", "CharsCount")) for r in catalog(t)))
            for k, times in files.items() if None not in times]


def export_case_texts(t):
    whole = {r["DocumentID"]: r["text"] for r in reassemble_documents(t) if r["complete"]}
    cases = {}
    for r in distinct_metadata(t):
        if r["CaseID"] is not None:
            cases.setdefault(r["CaseID"], []).append(r["FileID"])
    out = []
    for case, keys in cases.items():
        held = sorted(k for k in keys if k in whole)
        data = "".join(f"{k}\n{whole[k]}\n" for k in held).encode("utf-8")
        if held:
            out.append(dict(CaseID=case, path=f"{case}.txt", n_documents=len(held), n_bytes=len(data),
                            sha256=hashlib.sha256(data).hexdigest(), missing=sorted(set(keys) - set(held))))
    return out


def match_uncatalogued_documents(t):
    def numbers(s):
        return set(re.findall(r"(?<![0-9])[0-9]{7,8}(?![0-9])", s))
    values = {r["FileID"]: r for r in distinct_metadata(t)}
    out = []
    for r in missing_metadata(t):
        found = [k for k in values if numbers(k) & numbers(r["name"])]
        one = found[0] if len(found) == 1 else None
        v = values.get(one, {})
        out.append(dict(bucket=r["bucket"], name=r["name"], file_id=r["file_id"], n_candidates=len(found), catalog_id=one,
                        CaseID=v.get("CaseID"), DocumentTypeID=v.get("DocumentTypeID")))
    return out


def search_index(t):
    ready = {(r["bucket"], r["name"]) for r in route_documents(t) if r["route"] == "extract"}
    found = {}
    for (b, n, p), r in pages(t).items():
        if (b, n) in ready and (p is None) == (ftype(n) == "docx"):
            for word in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", r["page_text"] or ""):
                if regex.search(r"[\p{L}\p{Nd}]", word):
                    found.setdefault((word.lower(), b, n), []).append(p)
    return [dict(word=w, bucket=b, name=n, n_occurrences=len(ps), pages=sorted(set(ps) - {None}))
            for (w, b, n), ps in found.items()]


def storage_history(t):
    events = load(t, "upload_events")
    days = [r["event_time"].date() for r in events]
    out = []
    for i in range((max(days) - min(days)).days + 1 if days else 0):
        day = min(days) + dt.timedelta(days=i)
        newest, deleted = {}, set()
        for r, d in zip(events, days):
            key = (r["bucket"], r["name"])
            if d <= day and r["event_type"] == "OBJECT_FINALIZE":
                newest[key] = max(newest.get(key, (0, 0)), (r["generation"], r["size"]))
            elif d <= day and r["event_type"] == "OBJECT_DELETE":
                deleted.add((*key, r["generation"]))
        for bucket in {r["bucket"] for r in events}:
            sizes = [s for (b, n), (g, s) in newest.items() if b == bucket and (b, n, g) not in deleted]
            out.append(dict(bucket=bucket, day=day, n_files=len(sizes), n_bytes=sum(sizes)))
    return out
