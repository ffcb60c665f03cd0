"""The corpus pipeline on a small table with one case for each stage."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = np.random.default_rng(3)
    syllables = {"aa": "ka lo mi ter on the".split(), "bb": "sch ein ung pf ber der".split()}
    draw = lambda lang, n: " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(n))
    clean = [(i, draw(lang, 300), lang) for i, lang in enumerate(["aa", "bb"] * 12)]
    item, passage = draw("aa", 25), draw("bb", 40)
    rows = clean + [
        (100, None, "aa"), (101, "12 %%", "aa"),
        (102, clean[4][1] + " more", "aa"), (106, draw("bb", 90), None), (107, draw("aa", 90), None),
        (103, draw("bb", 200) + " " + passage, "bb"), (104, draw("bb", 200) + " " + passage + " " + draw("bb", 100), "bb"),
        (105, draw("aa", 60) + " " + item.upper(), "aa")]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, seen = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, kept, str(tmp_path)).collect(), docs.schema)
        assert kept.columns == docs.columns
        seen.append({r.doc_id: r.text for r in kept.collect()})
        assert {r.lang for r in kept.where("doc_id = 106").collect()} == {"bb"} and {r.lang for r in kept.where("doc_id = 107").collect()} == {"aa"}
    every = {r[0] for r in rows}
    assert set(seen[0]) == every - {100, 101}
    assert set(seen[1]) == every - {100, 101, 102}
    assert set(seen[2]) == set(seen[1]) and passage in seen[2][103] and passage[30:-30] not in seen[2][104]
    assert all(seen[2][i] == t for i, t, _ in clean)
    assert set(seen[3]) == set(seen[2]) - {105}
    out = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(out.doc_id) == set(seen[3]) and out.groupby("sequence_id").length.sum().max() <= 1024


def test_texts_stay_when_no_language_can_be_learned(spark, tmp_path):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    texts = {1: "some words", 2: "да", 3: "12 %%", 4: None, 5: "", 6: "a book " * 3000}
    unlabelled = spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in texts.items()], schema)
    books = spark.createDataFrame([(i, "a book " * 3000, "en", "s", 21000) for i in range(3)], schema)
    stage = corpus_pipeline.known_language
    assert {r.doc_id: r.text for r in stage(spark, unlabelled, str(tmp_path)).collect()} == {i: texts[i] for i in (1, 2, 6)}
    assert {r.doc_id for r in stage(spark, books, str(tmp_path)).collect()} == {0, 1, 2}
