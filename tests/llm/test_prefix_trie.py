"""Prefix tries of conversations against a dictionary of all prefixes."""

from __future__ import annotations

import hashlib
import random

from docingest.llm import prefix_trie as P
from docingest.llm.radix import RadixTree

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        out.add((min(own), len(path), min(members[path[:-1]]) if path else None, len(own), len(children), len(leaves), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def frame(spark, conversations):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, node string")


def result(df) -> list[tuple]:
    return [tuple(r) for r in df.select(COLUMNS).collect()]


def test_nodes_equal_those_of_all_prefixes(spark):
    rng = random.Random(7)
    conversations = {c * 37: [(rng.choice("ua"), rng.choice(["", "é", "yes", "no " * 9])) for _ in range(rng.randint(1, 6))] for c in range(150)}
    conversations |= {10_000 + c: [("u", "same"), ("a", "copy")] for c in range(60)}  # copies over several blocks of ids
    conversations |= {5: [("u", str(i % 7)) for i in range(300)], 6: [("u", str(i % 7)) for i in range(290)]}
    turnless = spark.createDataFrame([(c,) for c in [*conversations, 1, -4]], "conv_id bigint")
    got = result(P.prefix_trie(frame(spark, conversations), turnless))
    assert len(got) == len(set(got)) and set(got) == brute(conversations | {1: [], -4: []})


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, None, None, "a"), (1, 0, "u", None), (2, 0, "", "a"), (2, 1, "u", ""), (2, 1, "u", ""), (None, 0, "u", "lost")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    assert set(result(P.prefix_trie(turns))) == brute({1: [("", "a"), ("u", "")], 2: [("", "a"), ("u", ""), ("u", "")]})
    assert P.prefix_trie(turns.limit(0)).count() == 0


def test_tree_layouts_grow_and_small_trees_add_up(spark):
    rng = random.Random(1)
    keys = [bytes([a, b]) + bytes(rng.choice([0, 255]) for _ in range(2)) for a in range(256) for b in range(0, 256, 1 + a % 50)]
    tree, expected = RadixTree(2), {}
    for i, key in enumerate(keys * 2):
        tree.insert(key, 1, i, i)
        for d in range(3):
            n, total, least = expected.get(key[:2 * d], (0, 0, i))
            expected[key[:2 * d]] = (n + 1, total + i, min(least, i))
    got = {row[0]: row for row in tree.prefixes()}
    assert {hashlib.sha256(p).digest()[:16]: (len(p) // 2, p[-2:], *v) for p, v in expected.items()} == {k: r[2:] for k, r in got.items()}
    # Trees that are given out early hold the same nodes in parts.
    conversations = {c: [("u", str(c % 3)), ("a", str(c % 50))] for c in range(200)}
    keyed = P._keys(frame(spark, conversations), None).selectExpr("key", "1L count", "0L total", "conv_id least").coalesce(1)
    whole, parts = ({(bytes(r.node), r.n) for r in keyed.mapInArrow(P._tree_sums(size), P.NODE).groupBy("node").agg({"count": "sum"}).toDF("node", "n").collect()}
                    for size in (1 << 26, 1000))
    assert whole == parts and len(whole) == 1 + 3 + 150
