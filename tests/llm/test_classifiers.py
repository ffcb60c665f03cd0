"""Toxicity and language models on small invented corpora, and forward-backward against all label sequences."""

from __future__ import annotations

import itertools
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from docingest.llm import language, toxicity

# Made up for the tests: syllables per invented language, and invented insults.
SYLLABLES = {"aa": "ka lo mi ter on".split(), "bb": "sch ein ung pf ber".split(), "cc": "eau oi que tre".split()}
INSULTS = ["grumblefritz", "snotwhistle", "dunderbonk"]


def text(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang], int(rng.integers(1, 4)))) for _ in range(n))


def test_marginals_match_all_sequences():
    rng = np.random.default_rng(2)
    lengths, change = np.array([3, 0, 1, 4]), rng.random((3, 3)) + 0.1
    emit = rng.random((8, 3)) + 0.1
    got = language.marginals(*language.passes(emit, lengths, change))
    at = 0
    for n in lengths:
        want = np.zeros((n, 3))
        for path in itertools.product(range(3), repeat=int(n)):
            p = np.prod([emit[at + i, y] for i, y in enumerate(path)]) * np.prod([change[a, b] for a, b in zip(path, path[1:])])
            for i, y in enumerate(path):
                want[i, y] += p
        assert np.allclose(got[at:at + n], want / want.sum(axis=1, keepdims=True))
        at += n


def test_pair_probabilities_match_all_sequences():
    rng = np.random.default_rng(4)
    lengths, change = np.array([1, 4, 2]), rng.random((3, 3)) + 0.1
    emit, at = rng.random((7, 3)) + 0.1, 1
    got = language.pair_marginals(emit, *language.passes(emit, lengths, change), change, np.array([1, 2, 3, 5]))
    want = np.zeros((4, 3, 3))
    for first, at, n in ((0, 1, 4), (3, 5, 2)):
        for path in itertools.product(range(3), repeat=n):
            p = np.prod([emit[at + i, y] for i, y in enumerate(path)]) * np.prod([change[a, b] for a, b in zip(path, path[1:])])
            for i, pair in enumerate(zip(path, path[1:])):
                want[(first + i, *pair)] += p
    assert np.allclose(got, want / want.sum(axis=(1, 2), keepdims=True))


def test_every_language_is_learned_from_any_text(spark):
    rng = np.random.default_rng(1)
    unbroken = lambda lang, n: text(rng, lang, n).replace(" ", "")
    rows = [(i, text(rng, "aa", 9000), "aa") for i in range(6)] + [(10 + i, unbroken("bb", 60), "bb") for i in range(30)] + [(50 + i, text(rng, "cc", 40), "cc") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.train(docs, F.lit(True), max_chars=5000)
    assert model.langs == ["aa", "bb", "cc"]
    # The middle of a long run of letters counts too.
    odd = spark.createDataFrame([(1, text(rng, "aa", 60)), (2, unbroken("cc", 6) + unbroken("bb", 100) + unbroken("cc", 6))], "doc_id bigint, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify(odd, model).collect()} == {1: "aa", 2: "bb"}


def test_languages_and_switches(spark):
    rng = np.random.default_rng(0)
    rows = [(i, text(rng, lang, 40), lang, "x") for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score string")
    model = language.train(docs, F.col("doc_id") < 90)
    odd = [(1000, None), (1001, ""), (1002, "12 %% _ ½"), (1003, text(rng, "aa", 30) + " " + text(rng, "bb", 60))]
    more = docs.select("doc_id", "text").where("doc_id >= 90").union(spark.createDataFrame(odd, "doc_id bigint, text string"))
    got = {r.doc_id: r for r in language.identify(more, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, _ in rows if i >= 90)
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (1000, 1001, 1002))
    assert got[1003].lang_pred == "bb" and 0.6 < got[1003].score < 0.73 and got[1003].n_changes <= 3
    nothing = language.train(docs, F.lit(False))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_toxic_documents_are_told_apart(spark):
    rng = np.random.default_rng(0)
    rows, labels = [], []
    for i in range(400):
        words = text(rng, ["aa", "bb"][i % 2], 80).split()
        if i % 4 == 0:
            words[int(rng.integers(0, 80))] = str(rng.choice(INSULTS))
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (1000, None, "x"), (1001, "", "x")], "doc_id bigint, text string, toxic string")
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"), F.col("doc_id") < 300)
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert len(got) == 402 and all(0 <= s <= 1 for s in got.values())
    right = [(got[i] >= 0.5) == bool(toxic) for i, toxic in labels if i >= 300]
    assert np.mean(right) > 0.95
    assert got[1000] < 0.5 and got[1001] < 0.5


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id bigint, text string")
    for labels, toxic in (([], False), ([(1, 0)], False), ([(1, 1), (2, 1)], True), ([(1, None)], False)):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"), F.lit(True))
        assert [0 <= r.score <= 1 and (r.score >= 0.5) == toxic for r in toxicity.score(docs, model).collect()] == [True, True]


def test_features_of_many_words_at_once_are_those_of_each_word():
    def plain(word):
        w = f"^{word}$"
        grams = {w[i:i + n] for n in (2, 3) for i in range(len(w) - n + 1)} | {w[:4], w[:5], w[-4:], w[-5:]}
        return sorted([i for i in range(3) if lexicon.get(word, 0) >> i & 1] + [3 + crc32(g.encode()) % language.BUCKETS for g in grams])

    lexicon = {"ananan": 5, "été": 2}
    words = ["a", "ananan", "été", "漢字漢字漢", "𝒜b", "x" * 24, "abc"]
    numbers, sizes = language.features(words, lexicon, 3)
    assert [sorted(own.tolist()) for own in np.split(numbers, np.cumsum(sizes)[:-1])] == [plain(w) for w in words]
