"""Near-duplicate vectors by NN-descent: a graph of near neighbours, refined through neighbours of neighbours.

The first graph comes from a few random projections: vectors with similar signs stand side by side. Each round then
compares the neighbours of every vector with each other and keeps the nearest ones found. Every link found on the way
connects its two vectors for good, whether or not a list has room for it; and links take no places from other neighbours,
so that a vector in a dense group still sees what lies around the group. An audit compares a sample of vectors with all others and asks for more projections and rounds
until the graph connects enough of their true links. What the graph connects is at last compared exactly, block by block,
so that links are counted in full however long a list would have to be.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docingest.llm.common import checkpointed, on_workers, shuffle_partitions
from docingest.llm.components import components
from docingest.llm.simhash import gray_rank, merge

NEAR = 8  # neighbours kept per vector that are no links
GROWN = 32  # links kept per vector to search on from
TABLES = 12
BITS = 24
WINDOW = 12
BLOCK = 2000
EDGE = "a bigint, b bigint, sim float"
ORDERED = EDGE + ", key bigint, code bigint, vec array<float>"


def _matrix(column: pa.ChunkedArray, kind=np.float32) -> np.ndarray:
    """Equally long vectors as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _whole(batches) -> pa.Table | None:
    held = list(batches)
    return pa.Table.from_batches(held) if held else None


def _by_size(vectors: pa.ChunkedArray):
    """Rows of each vector length apart; lengths are few and never compared with each other."""
    sizes = pc.list_value_length(vectors).to_numpy()
    for size in np.unique(sizes):
        yield np.flatnonzero(sizes == size)


def _edges(a, b, sim) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(sim.astype(np.float32))], names=["a", "b", "sim"])


def _connections(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
    """What the links between ``ids[i]`` and ``ids[j]`` connect: each member with its group's smallest id, without a similarity."""
    members, place = np.unique(ids, return_inverse=True)
    root = np.arange(len(members))
    merge(root, place[i], place[j])
    linked = root != np.arange(len(root))
    return pa.RecordBatch.from_arrays(
        [pa.array(members[linked]), pa.array(members[root[linked]]), pa.nulls(int(linked.sum()), pa.float32())], names=["a", "b", "sim"])


def _units(x: np.ndarray) -> np.ndarray:
    """Rows of length one; scaled first, so that no square overflows or vanishes."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _scaled(batches):
    for batch in batches:
        for own in _by_size(batch.column("embedding")):
            part = batch.take(pa.array(own))
            unit = _units(_matrix(part.column("embedding"), np.float64)).astype(np.float32)
            vec = pa.ListArray.from_arrays(pa.array(np.arange(len(unit) + 1, dtype=np.int32) * unit.shape[1]), pa.array(unit.ravel()))
            yield pa.RecordBatch.from_arrays([part.column(c) for c in ("id", "space", "n", "embedding")] + [vec],
                                             names=["id", "space", "n", "embedding", "vec"])


def _codes(seed: int):
    """Per vector, the Gray rank of its sign code in each table of random projections."""
    def run(batches):
        for batch in batches:
            for own in _by_size(batch.column("vec")):
                x = _matrix(batch.column("vec").take(pa.array(own)))
                planes = np.random.default_rng([seed, x.shape[1]]).standard_normal((x.shape[1], TABLES * BITS), np.float32)
                signs = (x @ planes > 0).reshape(len(x), TABLES, BITS).astype(np.int64)
                codes = gray_rank((signs << np.arange(BITS - 1, -1, -1)).sum(axis=2).astype(np.uint64)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).take(pa.array(own)) for c in ("id", "space", "vec")] + [pa.array(codes.tolist(), pa.list_(pa.int64()))],
                    names=["id", "space", "vec", "codes"])
    return run


def _chunks(batches, rows: int = 10_000):
    """Batches put together to tables of ``rows`` rows or a few more, in order."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def _side_by_side(link: float):
    def run(batches):
        """Neighbours in the order of their codes, the nearest few of each vector, and what all links among them connect.

        Rows come in order and only a few are held at a time. The first and last ones are passed on with the number of the
        border they stand at, to meet those on its other side.
        """
        task, first, last = TaskContext.get().partitionId(), None, None
        names, vec = ["a", "b", "sim", "key", "code", "vec"], pa.list_(pa.float32())
        for rows in _chunks(batches):
            first = rows.slice(0, WINDOW) if first is None else first
            rows = rows if last is None else pa.concat_tables([last, rows])
            for own in _by_size(rows.column("vec")):
                part = rows.take(pa.array(own))
                for found in _beside(part.column("id").to_numpy(), part.column("key").to_numpy(), _matrix(part.column("vec")), link):
                    none = [pa.nulls(found.num_rows, kind) for kind in (pa.int64(), pa.int64(), vec)]
                    yield pa.RecordBatch.from_arrays([*found.columns, *none], names=names)
            last = rows.slice(max(rows.num_rows - WINDOW, 0))
        for border, rows in ((task - 1, first), (task, last)) if first is not None else ():
            n = rows.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows.column("id").to_numpy()), pa.array(np.full(n, border)), pa.nulls(n, pa.float32()), pa.array(rows.column("key").to_numpy()),
                 pa.array(rows.column("code").to_numpy()), pa.array(rows.column("vec").to_pylist(), vec)], names=names)
    return run


def _beside(ids: np.ndarray, key: np.ndarray, x: np.ndarray, link: float):
    n = len(ids)
    sims = np.full((n, 2 * WINDOW), -2, np.float32)
    for step in range(1, min(WINDOW, n - 1) + 1):
        sim = np.where(key[step:] == key[:-step], np.einsum("ij,ij->i", x[step:], x[:-step]), -2)
        sims[step:, step - 1] = sim
        sims[:-step, WINDOW + step - 1] = sim
    i, step = np.nonzero(sims[:, :WINDOW] >= link)
    yield _connections(ids, i, i - step - 1)
    best = np.argpartition(-sims, 2, axis=1)[:, :3]
    row = np.repeat(np.arange(n), 3)
    sim, shift = sims[row, best.ravel()], best.ravel()
    other = row + np.where(shift < WINDOW, -(shift + 1), shift - WINDOW + 1)
    keep = sim > -2
    yield _edges(ids[row[keep]], ids[other[keep]], sim[keep])


def _first_graph(points: DataFrame, seed: int, n: int, link: float) -> DataFrame:
    """Near vectors by their codes. Tasks take ranges of the order, so that a large group is spread over many of them."""
    coded = on_workers(points).mapInArrow(_codes(seed), "id bigint, space bigint, vec array<float>, codes array<bigint>")
    rows = coded.select("id", "space", "vec", F.posexplode("codes").alias("table", "code"))
    rows = rows.select(F.xxhash64("space", "table", F.size("vec")).alias("key"), "code", "id", "vec")
    tasks, order = min(shuffle_partitions(points.sparkSession), n * TABLES // 2000 + 1), ["key", "code", "id"]
    found = checkpointed(rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(_side_by_side(link), ORDERED))
    borders = found.where("vec is not null").select(F.xxhash64("key", "b").alias("key"), "code", F.col("a").alias("id"), "vec")
    across = checkpointed(borders.repartition("key").sortWithinPartitions(*order).mapInArrow(_side_by_side(link), ORDERED).where("vec is null"))
    return found.where("vec is null").union(across).select("a", "b", "sim")


def _nearest(edges: DataFrame, link: float) -> DataFrame:
    """The nearest neighbours of each vector; links and others have places of their own."""
    both = F.explode(F.array(F.struct("a", "b", "sim"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "sim"))).alias("e")
    unique = edges.where("sim is not null").select(both).select("e.*").where("a <> b").groupBy("a", "b").agg(F.max("sim").alias("sim"))
    linked = F.col("sim") >= link
    place = F.row_number().over(Window.partitionBy("a", linked).orderBy(F.desc("sim"), "b"))
    return checkpointed(unique.withColumn("place", place).where(F.col("place") <= F.when(linked, GROWN).otherwise(NEAR)).drop("place"))


def _among_neighbours(link: float):
    def run(batches):
        """Compare the neighbours of each vector with each other; the nearest three of each are news, and so is what all links among them connect."""
        table = _whole(batches)
        if table is None:
            return
        for own in _by_size(table.column("vec")):
            part = table.take(pa.array(own)).sort_by("a")
            at, ids, x = part.column("a").to_numpy(), part.column("b").to_numpy(), _matrix(part.column("vec"))
            start = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
            size = np.diff(np.append(start, len(at)))
            for width in np.unique(size[size > 1]):
                some = start[size == width]
                for begin in np.array_split(some, len(some) * width // 50_000 + 1):
                    rows = begin[:, None] + np.arange(width)
                    sims = np.einsum("cmd,cnd->cmn", x[rows], x[rows])
                    sims[:, np.arange(width), np.arange(width)] = -2
                    c, i, j = np.nonzero(np.triu(sims >= link))
                    yield _connections(ids[rows].ravel(), c * width + i, c * width + j)
                    k = min(3, width - 1)
                    best = np.argpartition(-sims, k - 1, axis=2)[:, :, :k]
                    a, b = np.broadcast_to(ids[rows][:, :, None], best.shape), ids[rows][np.arange(len(rows))[:, None, None], best]
                    sim = np.take_along_axis(sims, best, 2)
                    # A pair that both sides chose is written once, by its smaller id; one that a single side chose always.
                    chosen_back = (b[np.arange(len(rows))[:, None, None], best] == a[..., None]).any(axis=3)
                    once = (a < b) | ~chosen_back
                    yield _edges(np.minimum(a, b)[once], np.maximum(a, b)[once], sim[once])
    return run


def _descend(graph: DataFrame, points: DataFrame, link: float) -> DataFrame:
    lists = graph.select("a", "b").union(graph.select("a", F.col("a").alias("b")).distinct())
    listed = lists.join(points.select(F.col("id").alias("b"), "vec"), "b").select("a", "b", "vec").repartition("a")
    return checkpointed(listed.mapInArrow(_among_neighbours(link), EDGE))


def _audit(points: DataFrame, groups: DataFrame, link: float, sample: int) -> float:
    """The share of its true links that ``groups`` connects, on average over the sampled vectors that have any.

    ``sample`` vectors are compared with all. Each counts the same, so a large group does not outweigh many small ones.
    """
    asked = points.orderBy(F.xxhash64("id"), "id").limit(sample).collect()
    ids = np.array([r["id"] for r in asked], np.int64)
    of = {r["id"]: r["component"] for r in groups.where(F.col("id").isin(ids.tolist())).collect()}
    component, space = np.array([of.get(i, i) for i in ids.tolist()], np.int64), np.array([r["space"] for r in asked], np.int64)
    vectors = {size: (own, np.array([asked[i]["vec"] for i in own], np.float32)) for size in {len(r["vec"]) for r in asked}
               if (own := [i for i, r in enumerate(asked) if len(r["vec"]) == size])}

    def run(batches):
        links, joined = np.zeros((2, len(ids)), np.int64)
        for batch in batches:
            for rows in _by_size(batch.column("vec")):
                part = batch.take(pa.array(rows))
                x = _matrix(part.column("vec"))
                if x.shape[1] in vectors:
                    own, ours = vectors[x.shape[1]]
                    other, place, at = (part.column(c).to_numpy()[:, None] for c in ("id", "space", "component"))
                    near = (x @ ours.T >= link) & (place == space[own]) & (other != ids[own])
                    links[own] += near.sum(axis=0)
                    joined[own] += (near & (at == component[own])).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(joined)], names=["id", "links", "joined"])

    placed = points.join(groups, "id", "left").select("id", "space", "vec", F.coalesce("component", "id").alias("component"))
    counted = on_workers(placed).mapInArrow(run, "id bigint, links bigint, joined bigint").groupBy("id").agg(F.sum("links").alias("links"), F.sum("joined").alias("joined"))
    share = counted.where("links > 0").agg(F.avg(F.col("joined") / F.col("links"))).first()[0]
    return 1.0 if share is None else share


def _exact(threshold: float):
    def run(batches):
        """Exact links within pairs of blocks: how many each vector has, and one connection for each connected group."""
        table = _whole(batches)
        if table is None:
            return
        key = table.column("key").to_numpy()
        order = np.argsort(key, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
            part = table.take(pa.array(own))
            ids, weight, side = (part.column(c).to_numpy() for c in ("id", "n", "side"))
            x = _units(_matrix(part.column("embedding"), np.float64))
            count, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
            left, right = (np.arange(len(ids)),) * 2 if (side == 0).all() else (np.flatnonzero(side == 1), np.flatnonzero(side == 2))
            for rows in np.array_split(left, len(left) // 500 + 1):
                near = x[rows] @ x[right].T >= threshold
                near &= rows[:, None] != right
                count[rows] += near @ weight[right]
                if left is not right:
                    count[right] += weight[rows] @ near
                i, j = np.nonzero(near)
                merge(root, rows[i], right[j])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[root]), pa.array(count)], names=["id", "root", "links"])
    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.995, rounds: int = 2, sample: int = 400, tries: int = 50) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector of ``vec_id, embedding, label``.

    Vectors link if their labels are equal and their cosine is ``threshold`` or more. Null, zero and non-finite vectors, and those
    without a label, link with nothing. Equal vectors are compared once and counted in full. ``kept`` marks the smallest id
    of each connected group. Projections are added until ``sample`` vectors have a share of ``recall`` of their links on average;
    if ``tries`` sets of them do not suffice, an error is raised.
    """
    v = F.col("embedding")
    largest = F.array_max(F.transform(v, lambda x: F.abs(x.cast("double"))))
    finite = v.isNotNull() & F.col("label").isNotNull() & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & (largest > 0)
    keyed = vectors.select("vec_id", "label", F.coalesce(finite, F.lit(False)).alias("valid"), F.xxhash64("embedding").alias("k1"), F.xxhash64(F.reverse("embedding")).alias("k2"))
    same = ["label", "k1", "k2"]
    classes = checkpointed(keyed.where("valid").groupBy(*same).agg(F.min("vec_id").alias("id"), F.count("*").alias("n")))
    own = vectors.select(F.col("vec_id").alias("id"), v.cast("array<double>").alias("embedding")).join(
        classes.select("id", "n", F.xxhash64("label").alias("space")), "id").dropDuplicates(["id"])
    points = checkpointed(on_workers(own).mapInArrow(_scaled, "id bigint, space bigint, n bigint, embedding array<double>, vec array<float>"))
    compared, n, link = points.select("id", "space", "vec"), points.count(), threshold - 1e-3
    graph, groups = (vectors.sparkSession.createDataFrame([], kind) for kind in (EDGE, "id bigint, component bigint"))
    for attempt in range(tries):
        found = [_first_graph(compared, attempt, n, link)]
        for _ in range(rounds):
            graph = _nearest(graph.unionByName(found[-1]), link)
            found.append(_descend(graph, compared, link))
        graph = graph.unionByName(found[-1])
        connected = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
        for rows in found:
            connected = connected.union(rows.where("sim is null").select("a", "b"))
        groups = components(connected)
        reached = _audit(compared, groups, link, sample)
        if reached >= recall:
            break
    else:
        raise RuntimeError(f"{tries} sets of projections connect {reached:.4f} of the links of a sampled vector, not {recall}")
    # Each connected group is compared in blocks; every pair of blocks meets once.
    members = groups.union(groups.select("component", "component").distinct())
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = members.join(blocks, "component").join(points.select("id", "n", "embedding"), "id").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(
        F.least(o, "block").alias("low"), F.greatest(o, "block").alias("high"), F.when(o == F.col("block"), 0).when(F.col("block") < o, 1).otherwise(2).alias("side")))
    meet = own.select("id", "n", "embedding", "component", F.explode(pairs).alias("p")).select(
        F.xxhash64("component", "p.low", "p.high").alias("key"), "id", "n", "embedding", "p.side")
    exact = checkpointed(on_workers(meet.repartition("key")).mapInArrow(_exact(threshold), "id bigint, root bigint, links bigint"))
    links = exact.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(exact.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = classes.join(links, "id", "left").join(groups, "id", "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    alone = keyed.where("not valid").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return keyed.where("valid").join(named, same).select("vec_id", "n_links", "component_id").union(alone).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
