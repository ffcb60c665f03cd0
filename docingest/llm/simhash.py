"""Near duplicates by SimHash fingerprints, found with a Gray-ordered hierarchical index.

Each distinct fingerprint is compared once. Fingerprints within ``max_bits`` differing bits agree on at least one of
``max_bits + 1`` bands, so they meet in that band's group. There they are sorted by Gray rank, which puts similar
bit patterns side by side; every 16 neighbours share a node that holds the bits they agree on, nodes share upper nodes
in the same way, and bits known higher up are not repeated below. A search adds up the differences on its way down and
leaves whole nodes once they exceed ``max_bits``, or once all below is already connected to the searching fingerprint.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docingest.llm.common import checkpointed, on_workers, release_memory, texts
from docingest.llm.components import components

FAN = 16
BITS = 64


def shingle_hashes(text: bytes, shingle: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``shingle`` words of lower-cased text; of the whole sequence if it is shorter."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words] if words else []
    return np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """Bit i is set where more than half of ``hashes`` have it; 0 without any."""
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def run(batches):
        release_memory()
        for batch in batches:
            prints = [fingerprint(shingle_hashes(t.as_buffer().to_pybytes(), shingle)) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))], names=["doc_id", "bits"])
    return run


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, bits`` (64 bits as a long) for every document; null texts have no words and the fingerprint 0."""
    return on_workers(texts(docs)).mapInArrow(_fingerprints(shingle), "doc_id bigint, bits bigint")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the order in which neighbours differ by one bit."""
    values = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        values ^= values >> np.uint64(shift)
    return values


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]`` in place; each member is labelled with its group's smallest index."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        open_ = low < high
        a, b, low, high = a[open_], b[open_], low[open_], high[open_]
        np.minimum.at(labels, high, low)
        while not np.array_equal(up := labels[labels], labels):
            labels[:] = up


class GrayIndex:
    """Levels of nodes over fingerprints that are sorted by group and Gray rank."""

    def __init__(self, groups: np.ndarray, values: np.ndarray):
        # Per level, from the fingerprints up: bits that all below have, bits that any has, and where children start.
        self.levels = [(values, values, None)]
        while True:
            start = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
            size = np.diff(np.append(start, len(groups)))
            within = np.arange(len(groups)) - np.repeat(start, size)
            first = np.flatnonzero(within % FAN == 0)
            both, any_, _ = self.levels[-1]
            self.levels.append((np.bitwise_and.reduceat(both, first), np.bitwise_or.reduceat(any_, first), np.append(first, len(groups))))
            groups = groups[first]
            if len(start) == len(first):
                break
        self.group_of = groups

    def links(self, query: np.ndarray, root: np.ndarray, labels: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query index, later index) within ``max_bits`` that ``labels`` does not connect yet."""
        values = self.levels[0][0]
        uniform = [(labels, labels)]
        for _, _, first in self.levels[1:]:
            low, high = uniform[-1]
            uniform.append((np.minimum.reduceat(low, first[:-1]), np.maximum.reduceat(high, first[:-1])))
        q, node, spent, known = query, root, np.zeros(len(query), np.int64), np.zeros(len(query), np.uint64)
        for depth in range(len(self.levels) - 1, -1, -1):
            both, any_, first = self.levels[depth]
            agreed = ~(both[node] ^ any_[node])
            spent = spent + np.bitwise_count((values[q] ^ both[node]) & agreed & ~known)
            low, high = uniform[depth]
            keep = (spent <= max_bits) & ~((low[node] == labels[q]) & (high[node] == labels[q]))
            q, node, spent, known = q[keep], node[keep], spent[keep], agreed[keep]
            if depth:
                size = first[node + 1] - first[node]
                ends = np.cumsum(size)
                child = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - size - first[node], size)
                q, node, spent, known = (np.repeat(x, size) for x in (q, node, spent, known))
                node = child
        return q, node


def connect(groups: np.ndarray, values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint an index of its connected group, by links of at most ``max_bits`` within equal ``groups``."""
    order = np.lexsort((gray_rank(values), groups))
    groups, values = groups[order], values[order]
    labels = np.arange(len(values))
    for step in (1, 2, 3, 4):  # neighbours first: dense groups are then mostly connected before the search
        near = np.flatnonzero((groups[step:] == groups[:-step]) & (np.bitwise_count(values[step:] ^ values[:-step]) <= max_bits))
        merge(labels, near, near + step)
    if len(values):
        index = GrayIndex(groups, values)
        root = np.searchsorted(index.group_of, groups)
        for part in np.array_split(np.arange(len(values)), len(values) // 8192 + 1):
            merge(labels, *index.links(part, root[part], labels, max_bits))
    out = np.empty(len(values), np.int64)
    out[order] = order[labels]
    return out


def _link(max_bits: int):
    def run(batches):
        held = [[c.to_numpy() for c in b.columns] for b in batches]
        if held:
            groups, values, ids = (np.concatenate(c) for c in zip(*held))
            root = connect(groups, values.view(np.uint64), max_bits)
            linked = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], names=["a", "b"])
    return run


def _bands(max_bits: int, bits) -> list:
    """(band number, its bits) for ``max_bits + 1`` bands that cover the fingerprint."""
    edges = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [F.struct(F.lit(i).alias("band"), F.shiftrightunsigned(bits, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("part"))
            for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, group_rows: int = 2_000_000) -> DataFrame:
    """``doc_id, fingerprint`` (hex) ``, component_id`` (smallest id reachable by links) for every document.

    Documents without words share the fingerprint 0 and are linked like any others. Repeated rows come back
    repeated. A band's group beyond ``group_rows`` is split by the same rule over two bands at once.
    """
    prints = checkpointed(fingerprints(docs, shingle))
    classes = checkpointed(prints.groupBy("bits").agg(F.min("doc_id").alias("id")))
    rows = classes.select("id", "bits", F.explode(F.array(*_bands(max_bits, F.col("bits")))).alias("at"))
    rows = rows.select("id", "bits", "at.band", "at.part")
    crowded = rows.groupBy("band", "part").count().where(F.col("count") > group_rows).select("band", "part", F.lit(True).alias("crowded"))
    # Pairs that agree on a crowded band still agree on one of max_bits + 1 slices of the whole fingerprint, cut elsewhere.
    width = (BITS - 4) // (max_bits + 1)
    finer = F.array(*[F.struct(F.lit(i), F.shiftrightunsigned("bits", 4 + width * i).bitwiseAND(F.lit((1 << width) - 1).cast("bigint")))
                      for i in range(max_bits + 1)])
    finer = F.when(F.col("crowded"), finer)
    rows = rows.join(crowded, ["band", "part"], "left").select(
        "id", "bits", "band", "part", F.explode(F.coalesce(finer, F.array(F.struct(F.lit(-1), F.lit(0).cast("bigint"))))).alias("finer"))
    keyed = rows.select(F.xxhash64("band", "part", "finer").alias("at"), "bits", "id").repartition("at")
    links = on_workers(keyed).mapInArrow(_link(max_bits), "a bigint, b bigint")
    linked = components(links)
    named = classes.join(linked, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
