"""Repeated passages against a plain search for every window."""

from __future__ import annotations

import hashlib
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from docingest.llm import phrases
from docingest.llm.chunks import least_places
from docingest.llm.substrings import remove_repeats


def corpus(seed=4):
    """Invented texts: copies, near copies, a common passage, repeats within a text, odd white space and bytes."""
    rng = np.random.default_rng(seed)
    vocabulary = [f"{a}{b}" for a in ("ka", "é", "日本", "x", "to") for b in ("", "lo", "mi", "..", "%")]
    draw = lambda n: rng.choice(vocabulary, n).tolist()
    common, texts = draw(30), [None, "", " \n", "one", "a" * 300, "a" * 301, "a " * 70, "\x00" * 120, "\x00" * 60 + "b"]
    for i in range(60):
        words = draw(int(rng.integers(0, 120)))
        if i % 3 == 0:
            words[len(words) // 2:len(words) // 2] = common[:int(rng.integers(15, 31))]
        if i % 7 == 0:
            words += words[:40]
        texts.append((" " if i % 2 else "\n\t").join(words))
        if i % 5 == 0:
            texts += [texts[-1]] * 3
            words[len(words) // 3:len(words) // 3 + 1] = ["edited"]
            texts.append(" ".join(words))
    return [(int(i) * 5, t, "x") for i, t in zip(rng.permutation(len(texts)), texts)]


def test_least_places():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 500, np.uint64)
    hashes[100:140] = hashes[100]
    for reach in (1, 2, 7, 17, 500, 501):
        assert least_places(hashes, reach).tolist() == [i + int(hashes[i:i + reach].argmin()) for i in range(500 - reach + 1)]


@pytest.mark.parametrize("window", [1, 3, 20])
def test_words_of_later_windows_go(spark, window):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, chunk string")
    got = {r.doc_id: r for r in remove_repeats(docs, window).collect()}
    sums = {r.doc_id: r.kept_sha256 for r in remove_repeats(docs, window, digest=True).collect()}
    seen = set()
    for doc_id, text, _ in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            own = tuple(words[i:i + window])
            if own in seen:
                gone |= set(range(i, i + window))
            seen.add(own)
        r = got.pop(doc_id)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (r.n_words, r.n_removed, r.text) == (len(words), len(gone), kept), (doc_id, text)
        assert sums[doc_id] == hashlib.sha256(kept.encode()).hexdigest()
    assert not got
    assert remove_repeats(docs.limit(0), window).count() == 0


def test_suffix_order():
    data = np.frombuffer(b"banana bandana banana bandana ananas", np.uint8).copy()
    for depth in (1, 3, 8, 11, 16):
        at = np.arange(len(data) - depth + 1)
        order, same = phrases.suffix_order(data, at, depth)
        suffixes = [data[i:i + depth].tobytes() for i in order]
        assert suffixes == sorted(suffixes)
        assert same.tolist() == [i > 0 and s == suffixes[i - 1] for i, s in enumerate(suffixes)]


@pytest.mark.parametrize("window", [9, 50])
def test_bytes_of_earlier_documents_go(spark, window):
    rows = corpus(7)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, chunk string")
    got = {r.doc_id: r for r in phrases.remove_repeats(docs, window, digest=True).collect()}
    whole = {r.doc_id: r for r in phrases.remove_repeats(docs, window).collect()}
    seen = set()
    for doc_id, text, _ in sorted(rows):
        data = (text or "").encode()
        own = [data[i:i + window] for i in range(len(data) - window + 1)]
        gone = np.zeros(len(data), bool)
        for i, s in enumerate(own):
            if s in seen:
                gone[i:i + window] = True
        seen.update(own)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        r = got.pop(doc_id)
        spans = sum(1 for i in range(len(gone)) if gone[i] and not (i and gone[i - 1]))
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), int(gone.sum()), spans), (doc_id, text)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert whole[doc_id].text == kept.decode("utf-8", "ignore")
    assert not got
    assert phrases.remove_repeats(docs.limit(0), window).count() == 0


def test_memory_follows_slices_and_not_the_chunk():
    """Cleaning takes a few bytes for each byte of a chunk, whose texts are invented words here."""
    rng = np.random.default_rng(1)
    words = np.array([f"{a}{b}{c}" for a in "ktpxz" for b in ("ala", "imo", "uru") for c in "nrslm"])
    texts = [" ".join(rng.choice(words, 600)) for _ in range(1600)]
    chunk = pa.table({"doc_id": range(len(texts)), "text": texts, "chunk": pa.array([0] * len(texts), pa.int32())})
    told = pa.table({"bucket": pa.array([], pa.int32()), "states": pa.array([], pa.binary())})
    phrases._clean(50, 4, False)(chunk.slice(0, 10), told)
    tracemalloc.start()
    try:
        cleaned = phrases._clean(50, 4, False)(chunk, told)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert cleaned.column("kept").to_pylist() == [t.encode() for t in texts]
    assert peak < 9 * sum(map(len, texts))
