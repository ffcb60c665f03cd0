"""Text expressions and the part cutter against Python, on many strings at once."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docingest.functions import text as T
from docingest.operators import documents as D
from docingest.operators import parts as OP

# Characters that exercise line breaks, Python whitespace, non-breaking and
# zero-width characters, right-to-left letters, accents and astral symbols.
ALPHABET = list("ab \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0   ​  "
                "  　א־بé€\U0001F600‍") + ["\r\n"]


def py_reverse(s: str) -> str:
    return "".join(" ".join(reversed(ln.split())) + "\n" for ln in s.splitlines())


def py_drop(s: str, m: int) -> list[str]:
    b = s.encode()
    return [b[k * m: (k + 1) * m].decode("utf-8", "ignore") for k in range(math.ceil(len(b) / m))]


def py_keep(s: str, m: int) -> list[str]:
    b = s.encode()
    n, step = len(b), m - 3
    starts = []
    for k in range(math.ceil(n / step)):
        x = k * step
        while x < n and 0x80 <= b[x] <= 0xBF:
            x -= 1
        starts.append(x)
    starts.append(n)
    return [b[starts[k]: starts[k + 1]].decode() for k in range(len(starts) - 1)]


texts = st.lists(st.lists(st.sampled_from(ALPHABET), max_size=40).map("".join), min_size=1,
                 max_size=60)


@settings(max_examples=5, deadline=None)
@given(texts)
def test_line_and_word_rules_follow_python(spark, strings):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(strings)], "id int, s string")
    out = df.select(
        "s",
        T.reverse_line_words("s").alias("rev"),
        F.size(T.lines("s")).alias("n_lines"),
        T.is_blank("s").alias("blank"),
        T.char_count("s").alias("chars"),
        T.utf8_length("s").alias("bytes"),
    ).collect()
    for r in out:
        assert r.rev == py_reverse(r.s)
        assert r.n_lines == len(r.s.splitlines())
        assert r.blank == (r.s != "" and r.s.isspace())
        assert r.chars == len(r.s)
        assert r.bytes == len(r.s.encode())


docs = st.lists(st.lists(st.lists(st.sampled_from(["a", "é", "א", "€", "\U0001F600",
                                                    "\n"]), min_size=1, max_size=12).map("".join),
                         max_size=4), min_size=1, max_size=25)


@settings(max_examples=5, deadline=None)
@given(docs, st.sampled_from([1, 2, 3, 5, 16]), st.sampled_from([7, 8, 16]))
def test_cuts_follow_byte_slicing(spark, pages, m_drop, m_keep):
    rows = [(d, i, p) for d, ps in enumerate(pages) for i, p in enumerate(ps)]
    pieces = spark.createDataFrame(rows, "doc int, seq int, piece string")
    for m, rule, ref in ((m_drop, "drop", py_drop), (m_keep, "keep", py_keep)):
        got = {}
        for r in OP.cut_parts(pieces, ["doc"], m, rule).collect():
            got.setdefault(r.doc, {})[r.part_number] = (r.text, r.n_bytes)
        for d, ps in enumerate(pages):
            want = ref("".join(ps), m)
            have = got.get(d, {})
            assert [have.get(k + 1, (None,))[0] for k in range(len(want))] == want
            assert len(have) == len(want)
            assert all(nb <= m for _t, nb in have.values())
            if rule == "keep":
                assert "".join(want) == "".join(ps) and all(w for w in want)


def test_page_assembly_examples(spark):
    # (pages, full-profile text, preview-profile text)
    cases = [
        (["a b c"], "c b a\n", "a b c\n"),
        (["a b\n"], "b a\n", "a b\n\n"),
        ([" a\t b\r\n\nc"], "b a\n\nc\n", " a\t b\r\n\nc\n"),
        (["a b"], "b a\n", "a b\n"),
        (["אב ג"], "ג אב\n", "אב ג\n"),
        (["a", "", "b"], "a\nb\n", "a\nb\n"),
        ([" "], "\n", " \n"),
        ([], "", ""),
        (["", "", "", "", "", "", "", "", "", "", "z"], "z\n", ""),
    ]
    rows = []
    for i, (pages, _f, _p) in enumerate(cases):
        rows += [("b", f"{i}_x.pdf", n, t) for n, t in enumerate(pages)]
        if not pages:
            rows.append(("b", f"{i}_x.pdf", None, None))
    pages_df = spark.createDataFrame(rows, "bucket string, name string, page_number int, page_text string")
    pages_df = pages_df.where(F.col("page_number").isNotNull() | F.col("page_text").isNotNull())
    docs_df = spark.createDataFrame([("b", f"{i}_x.pdf") for i in range(len(cases))],
                                    "bucket string, name string")
    full = {r.name: r.text for r in D.document_text(pages_df, docs_df, "full").collect()}
    preview = {r.name: r.text for r in D.document_text(pages_df, docs_df, "preview", 10).collect()}
    for i, (_pages, want_full, want_preview) in enumerate(cases):
        assert full[f"{i}_x.pdf"] == want_full
        assert preview[f"{i}_x.pdf"] == want_preview


def test_split_examples(spark):
    # (text, max_bytes, parts)
    cases = [
        ("", 5, []),
        ("abcdefghij", 5, ["abcde", "fghij"]),
        ("abcdefghijk", 5, ["abcde", "fghij", "k"]),
        ("abcd€", 5, ["abcd", ""]),
        ("abc\U0001F600xy", 5, ["abc", "xy"]),
    ]
    rows = [(i, 0, t) for i, (t, _m, _p) in enumerate(cases)]
    pieces = spark.createDataFrame(rows, "doc int, seq int, piece string")
    got = {}
    for r in OP.cut_parts(pieces, ["doc"], 5, "drop").collect():
        got.setdefault(r.doc, {})[r.part_number] = r.text
    for i, (_t, _m, want) in enumerate(cases):
        assert [got.get(i, {}).get(k + 1) for k in range(len(want))] == want
        assert len(got.get(i, {})) == len(want)


def test_split_at_production_size(spark):
    m = 850_000
    cases = {
        0: ("a" * 850_000, ["a" * 850_000]),
        1: ("a" * 850_001, ["a" * 850_000, "a"]),
        2: ("a" + "א" * 425_000, ["a" + "א" * 424_999, ""]),
    }
    # The same texts, arriving as several pages whose joins fall near the cut.
    rows = []
    for d, (text, _want) in cases.items():
        for seq, start in enumerate(range(0, len(text), 300_001)):
            rows.append((d, seq, text[start:start + 300_001]))
    pieces = spark.createDataFrame(rows, "doc int, seq int, piece string")
    got = {}
    for r in OP.cut_parts(pieces, ["doc"], m, "drop").collect():
        got.setdefault(r.doc, {})[r.part_number] = r.text
    sizes = {r.doc: (r.n_chars, r.parts) for r in
             OP.document_sizes(pieces, ["doc"], m).collect()}
    for d, (text, want) in cases.items():
        assert [got[d][k + 1] for k in range(len(want))] == want
        assert sizes[d] == (len(text), len(want))


def test_rtl_lines(spark):
    df = spark.createDataFrame(
        [("12 אב ג\nab cd\nب ت",)], "s string")
    got = df.select(T.reverse_rtl_lines("s").alias("t")).first().t
    assert got == "ג אב 12\nab cd\nت ب\n"


def test_raw_pieces_put_body_first(spark):
    pages = spark.createDataFrame(
        [("b", "1_x.docx", None, "body"), ("b", "2_x.pdf", 1, "p1"), ("b", "2_x.pdf", 0, ""),
         ("b", "2_x.pdf", 2, None)],
        "bucket string, name string, page_number int, page_text string")
    text = {r.name: r.text for r in D.texts(D.raw_pieces(pages)).collect()}
    assert text == {"1_x.docx": "body", "2_x.pdf": "p1\n"}
