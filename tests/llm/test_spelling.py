"""Spelling variants against the comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from docingest.llm.spelling import spelling_variants, variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = len(a) == len(b)
    return a != b and len(b) - len(a) <= 1 and any(a[:i] == b[:i] and a[i + same:] == b[i + 1:] for i in range(len(b)))


def brute(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(own, key=lambda v: (-counts[v], v)) if own else None for w, own in near.items()}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None)
    return out


def made_up_words(rng: random.Random, letters: str, size: int, longest: int) -> dict[str, int]:
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(5, longest))) for _ in range(size)}
    for word in list(words):  # and some with one edit
        at, new = rng.randrange(len(word)), rng.choice(letters)
        words |= {word[:at] + new + word[at:], word[:at] + new + word[at + 1:], word + new}
    return {w: int(3 * 1.6 ** rng.randint(0, 12)) for w in words if len(w) >= 5}


@pytest.mark.parametrize(("letters", "longest", "crowded"), [("ab", 9, 20_000), ("ab", 9, 5), ("aé÷z", 7, 30), ("abcdefghij", 12, 20_000)])
def test_all_near_words_are_found(spark, letters, longest, crowded):
    counts = made_up_words(random.Random(len(letters) + crowded), letters, 250, longest)
    words = spark.createDataFrame(list(counts.items()), "word string, n int")
    got = variants(words, 5, crowded=crowded).collect()
    assert len(got) == len(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == brute(counts)


def test_words_of_texts(spark):
    long = "letter" * 2000
    texts = [None, "", "Colour COLOUR colour, colour;colour colour", "color color_color 123 it's it's it's", "ÉTUDE étude Étude étude", "über×x " * 3, f"{long} {long}s " * 3, "colour"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = Counter({"colour": 7, "color": 3, "étude": 2, "Étude": 2, "über×x": 3, long: 3, long + "s": 3})
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}
    assert got == brute({w: n for w, n in found.items() if n >= 3})
    assert got["color"] == ("colour", "colour", 3, 1, 7)
    assert spelling_variants(docs.limit(0)).count() == 0
