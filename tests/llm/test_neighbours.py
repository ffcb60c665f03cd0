"""Near vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docingest.llm import neighbours


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 40)  # several blocks for the large group
    rng = np.random.default_rng(0)
    rows = []
    centres = rng.standard_normal((60, 16))
    for i in range(700):
        centre = centres[0] if i < 150 else centres[i % 60]
        noise = 0.15 if i < 150 else 0.3 * rng.random()
        rows.append((centre + noise * rng.standard_normal(16)) * (10.0 ** int(rng.integers(-3, 4))))
    rows += [rows[3]] * 50
    labels = [None if i % 97 == 0 else i % 2 for i in range(len(rows))]
    vectors = [r.astype(np.float32).tolist() for r in rows]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [], [1.0, 2.0], [2.0, 4.0]]
    vectors, labels = vectors + odd, labels + [1] * len(odd)
    ids = (rng.permutation(len(vectors)) * 3).tolist()
    df = spark.createDataFrame(list(zip(ids, vectors, labels, ["x"] * len(ids))), "vec_id bigint, embedding array<float>, label int, id string")
    got = {r.vec_id: r for r in neighbours.near_vectors(df).collect()}
    assert len(got) == len(ids)
    near = np.zeros((len(ids), len(ids)), bool)
    for size in (16, 2):
        own = [i for i, v in enumerate(vectors) if v and len(v) == size and labels[i] is not None and None not in v and np.isfinite(v).all() and np.any(v)]
        x = np.array([vectors[i] for i in own], float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        near[np.ix_(own, own)] = (x @ x.T >= 0.93) & (np.array([labels[i] for i in own])[:, None] == np.array([labels[i] for i in own]))
    np.fill_diagonal(near, False)
    label = np.array(ids)
    while True:
        new = np.minimum(label, np.where(near, label, 1 << 40).min(axis=1))
        if (new == label).all():
            break
        label = new
    assert [got[i].n_links for i in ids] == near.sum(axis=1).tolist()
    assert [got[i].component_id for i in ids] == label.tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert neighbours.near_vectors(df.limit(0)).count() == 0


def test_pairs_chosen_by_one_side_are_kept():
    angles = {1: 0.0, 2: 0.01, 3: 0.02, 4: 0.03, 9: 0.3}  # 1 to 4 prefer each other to 9, which 8 chooses elsewhere
    lists = [(100, i) for i in angles] + [(200, 8), (200, 9)]
    vec = [[float(np.cos(angles.get(i, 0.31))), float(np.sin(angles.get(i, 0.31)))] for _, i in lists]
    batch = pa.RecordBatch.from_arrays(
        [pa.array([a for a, _ in lists]), pa.array([b for _, b in lists]), pa.array(vec, pa.list_(pa.float32()))], names=["a", "b", "vec"])
    pairs = [(r["a"], r["b"]) for out in neighbours._among_neighbours(0.93)([batch]) for r in out.to_pylist() if r["sim"] is not None]
    assert {(2, 9), (3, 9), (4, 9), (8, 9)} <= set(pairs)
    assert len(pairs) == len(set(pairs)) and all(a < b for a, b in pairs)


def test_audit_counts_every_vector_the_same(spark):
    large = [(i, 1, [1.0, i * 1e-4, 0.0]) for i in range(60)]
    pairs = [(100 + i, 2 + i // 2, [0.0, 0.0, 1.0]) for i in range(20)]
    points = spark.createDataFrame(large + pairs, "id bigint, space bigint, vec array<float>")
    groups = spark.createDataFrame([(i, 0) for i in range(1, 60)], "id bigint, component bigint")
    assert neighbours._audit(points, groups, 0.93, 400) == pytest.approx(60 / 80)


def test_a_result_below_the_target_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_audit", lambda *_: 0.9)
    df = spark.createDataFrame([(i, [1.0, float(i)], 1) for i in range(5)], "vec_id bigint, embedding array<float>, label int")
    with pytest.raises(RuntimeError, match="0.9000"):
        neighbours.near_vectors(df, tries=1)


def test_dense_groups_with_links_across_are_one(spark):
    rng = np.random.default_rng(5)
    centre, aside = np.eye(64)[0], 0.95 * np.eye(64)[0] + np.sqrt(1 - 0.95 ** 2) * np.eye(64)[1]
    x = np.concatenate([c + 1e-5 * rng.standard_normal((150, 64)) for c in (centre, aside)])
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(x.tolist())], "vec_id bigint, embedding array<double>, label int")
    got = neighbours.near_vectors(df, tries=1).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(299, 0)}


def test_a_large_group_is_spread_over_tasks(spark):
    n, before = 4000, spark.conf.get("spark.sql.shuffle.partitions")
    points = spark.range(n).select("id", F.lit(1).cast("bigint").alias("space"), F.array(F.lit(1.0), F.col("id") * 1e-7, F.lit(0.5)).cast("array<float>").alias("vec"))
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        found = neighbours._first_graph(points, 0, n, 0.93)
        rows = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert max(rows) < 0.75 * sum(rows) / neighbours.TABLES  # less than one table of projections holds of the group
