"""SimHash near duplicates against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from docingest.llm.simhash import connect, near_duplicates


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(values, max_bits, ids):
    label = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for i, a in zip(ids, values):
            for j, b in zip(ids, values):
                if (a ^ b).bit_count() <= max_bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_index_connects_exactly_the_linked_groups():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**64, 30, np.uint64)
    values = base[rng.integers(0, 30, 900)]
    for _ in range(6):
        values = values ^ (np.uint64(1) << rng.integers(0, 64, 900, np.uint64)) * rng.integers(0, 2, 900, np.uint64)
    values = np.unique(values)
    root = connect(np.zeros(len(values), np.int64), values, 4)
    want = brute_components(values.tolist(), 4, list(range(len(values))))
    groups = {}
    for i, r in enumerate(root.tolist()):
        assert groups.setdefault(want[i], r) == r
    assert len(set(groups.values())) == len(groups)


@pytest.mark.parametrize("group_rows", [2_000_000, 3])
def test_near_duplicates_match_all_pairs(spark, group_rows):
    rng = np.random.default_rng(1)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t ", "One", "one", "one two three", "É x", "é x"]
    for _ in range(12):
        words = rng.choice(vocabulary, 150).tolist()
        for _ in range(6):
            words[int(rng.integers(0, 150))] = "new"
            texts.append(" ".join(words))
    texts += [texts[20]] * 40
    ids = [int(i) for i in rng.permutation(len(texts)) * 7]
    docs = spark.createDataFrame(list(zip(ids, texts, ["x"] * len(ids))), "doc_id bigint, text string, bits string")
    got = {r.doc_id: r for r in near_duplicates(docs, group_rows=group_rows).collect()}
    prints = [brute_fingerprint(t) for t in texts]
    want = brute_components(prints, 4, ids)
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in zip(ids, prints)}
    assert {i: r.component_id for i, r in got.items()} == want
    assert len(set(want.values())) < len(set(prints)) < len(ids)
    assert near_duplicates(docs.limit(0)).count() == 0
