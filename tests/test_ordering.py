"""Block-wise ranks and running sums against their plain-Python definitions."""

from __future__ import annotations

import random

from docingest.operators import ordering as ORD


def test_blocked_rank_matches_definition(spark):
    rng = random.Random(7)
    rows = [(g, rng.randint(0, 40), i) for i in range(400) for g in [rng.choice("abc")]]
    rows += [("hot", n, 1000 + n) for n in range(300)] + [("hot", 5, 2000)]  # a large group with a tie
    df = spark.createDataFrame(rows, "g string, n int, id int")
    got = {r["id"]: r["rank"] for r in ORD.blocked_rank(df, ["g"], "n", block_size=3).collect()}
    for g, n, i in rows:
        assert got[i] == 1 + sum(1 for g2, n2, _ in rows if g2 == g and n2 < n)


def test_blocked_offsets_match_running_sum(spark):
    rng = random.Random(3)
    rows = [(g, seq, rng.randint(0, 9)) for g in ["x", "y"] for seq in rng.sample(range(-1, 500), 120)]
    df = spark.createDataFrame(rows, "g string, seq int, size bigint")
    got = {(r["g"], r["seq"]): r["offset"] for r in
           ORD.blocked_offsets(df, ["g"], "seq", "size", block_size=7).collect()}
    for g, seq, _ in rows:
        assert got[(g, seq)] == sum(s for g2, q2, s in rows if g2 == g and q2 < seq)
