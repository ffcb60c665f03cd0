"""Benchmark matches against a plain search of every window at every position."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from docingest.llm.contamination import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(text, items, length):
    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        own = split(item)
        for i in range(max(len(own) - length + 1, 1) if own else 0):
            window = own[i:i + length]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item_id))
    return (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
            len(hit) > 0 and 20 * len(hit) >= len(words))


def test_matches_every_window_at_every_position(spark):
    rng = np.random.default_rng(8)
    vocabulary = ["the", "of", "a", *(f"w{i}" for i in range(40)), "Élan", "élan", "naïve"]
    draw = lambda n: " ".join(rng.choice(vocabulary, n))
    items = [(i, draw(int(rng.integers(14, 30)))) for i in range(10)]
    items += [(100, "short item"), (101, None), (102, " .,; "), (103, "the of a"), (9, items[3][1]), (104, "absent words only here"), (105, "Élan w1 w1"), (106, "ΟΔΟΣ.ΑΒΓ ΣΑΣ'Σ İI alpha")]
    texts = [None, "", "...", "Short, ITEM!", "short items", "the of a the of a", "élan w1 w1", "élan W1 w1 Élan w1 w1", "ΟΔΟΣ.ΑΒΓ ΣΑΣ'Σ İI alpha", "ΟΔΟΣ ΑΒΓ. ΣΑΣ, Σ İi ALPHA", "οδος αβγ σας σ i̇i alpha"]
    for k in range(60):
        item = items[k % 10][1].split()
        cut = item[int(rng.integers(0, 4)):]
        if k % 3 == 0:
            cut[len(cut) // 2] = "changed"
        texts.append(f"{draw(int(rng.integers(0, 400)))}, {' '.join(cut).upper() if k % 2 else '; '.join(cut)} {draw(5)}")
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, term string")
    got = decontaminate(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == brute(texts[r.doc_id], items, 13), texts[r.doc_id]
        assert r.n_near or not r.n_hit
    none = decontaminate(docs, spark.createDataFrame([], "item_id bigint, text string")).collect()
    assert len(none) == len(texts) and not any(r.contaminated or r.n_hit for r in none)


def test_texts_are_not_dealt_out_and_rows_without_or_with_equal_ids_stay(spark):
    item = "one two three four five six"
    docs = spark.createDataFrame(
        [(1, f"{item} seven"), (1, "other words here"), (None, item), (2, None), (3, "six five four")], "doc_id bigint, text string")
    result = decontaminate(docs, spark.createDataFrame([(7, item)], "item_id bigint, text string"))
    assert "REPARTITION" not in result._jdf.queryExecution().executedPlan().toString()
    # Rows that share an id share its near matches, but each is compared by its own text.
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r.n_items, r.n_near) for r in result.collect()) == [
        (0, 6, 0, 0, 0), (1, 3, 0, 0, 1), (1, 7, 6, 1, 1), (2, 0, 0, 0, 0), (3, 3, 0, 0, 0)]
