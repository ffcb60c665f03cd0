"""Name rules of the three profiles on awkward names."""

from __future__ import annotations

from docingest.functions import names as N

# name -> (type, key full, key preview, text name full, text name preview, text name basic)
CASES = {
    "123_a.pdf": ("pdf", "123", "123_a", "123_a.txt", "123_a.txt", "123_a.txt"),
    "123.pdf": ("pdf", "123.pdf", "123", "123.txt", "123.txt", "123.txt"),
    "in/123_a.pdf": ("pdf", "in/123", "123_a", "in/123_a.txt", "123_a.txt", "in/123_a.txt"),
    "123_a.v2.pdf": ("pdf", "123", "123_a", "123_a.txt", "123_a.v2.txt", "123_a.v2.txt"),
    "v1.0/123_a.docx": ("docx", "v1.0/123", "123_a", "v1.txt", "123_a.txt", "v1.0/123_a.txt"),
    "a_b/9_c.docx": ("docx", "a", "9_c", "a_b/9_c.txt", "9_c.txt", "a_b/9_c.txt"),
    "_a.pdf": ("pdf", "", "_a", "_a.txt", "_a.txt", "_a.txt"),
    "123_a.PDF": ("PDF", "123", "123_a", "123_a.txt", "123_a.txt", "123_a.txt"),
}


def test_name_rules(spark):
    df = spark.createDataFrame([(n,) for n in CASES], "name string")
    rows = df.select(
        "name",
        N.file_type("name").alias("t"),
        N.file_id("name", "full").alias("kf"),
        N.file_id("name", "preview").alias("kp"),
        N.output_name("name", "full").alias("of"),
        N.output_name("name", "preview").alias("op"),
        N.output_name("name", "basic").alias("ob"),
        N.is_supported("name").alias("ok"),
    ).collect()
    for r in rows:
        assert (r.t, r.kf, r.kp, r.of, r.op, r.ob) == CASES[r.name]
        assert r.ok == (CASES[r.name][0] in ("pdf", "docx"))


def test_bucket_names(spark):
    df = spark.createDataFrame([("my_bucket.v1",), ("Inbox Legal 03",)], "b string")
    got = [r[0] for r in df.select(N.sanitize_bucket("b")).collect()]
    assert got == ["mybucketv1", "InboxLegal03"]
