"""Remove repeated passages of bytes: every byte of a long enough string that an earlier document also holds.

Prefix-free parsing keeps the work on repetitive text small. A rolling hash picks trigger strings, so that each window of
``window`` bytes holds one, and the windows around one trigger form a phrase. Equal phrases are one entry of a dictionary;
the texts become a parse, that is, which phrase stands where. Most repeats show in the parse alone: the whole phrase already
stands in an earlier document. Only phrases that share a trigger but differ are compared further, by the suffix array of
their dictionary entries to a depth of one window. Its order and the parse together say for each window of each document
whether an earlier one has it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docingest.llm.chunks import BYTE_HASH, RangeHash, chunked, joined, least_places, runs, spread
from docingest.llm.common import on_workers, release_memory, shuffle_partitions

# Bytes of text that are hashed or cleaned at once, and groups of differing phrases for each shuffle partition: both bound
# what a task needs besides its texts.
SLICE = 1 << 17
GROUPS = 4
NEW, KNOWN, DIFFERS = 0, 1, 2


class Parse:
    """A chunk's phrases: where each stands, and the distinct ones with the first document that holds each."""

    def __init__(self, table: pa.Table, window: int):
        release_memory()
        self.doc_ids, self.data, self.first = joined(table)
        sizes = np.diff(self.first)
        gram = max(2 * window // 5, 1)
        found = [[np.empty(0, np.int64)] * 2 + [np.empty(0, np.uint64)] * 2]
        group = self.first[:-1] // SLICE
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
        self.slices = list(zip(edges, edges[1:]))
        for a, b in self.slices:
            if self.first[b] - self.first[a] >= window:
                found.append(self._phrases(self.first[a], self.first[b], sizes[a:b], window, gram))
        # A phrase covers the bytes from ``start`` to ``stop``; its windows start up to ``window`` before the stop.
        self.start, self.stop, self.trigger, phrase = (np.concatenate(x) for x in zip(*found))
        del found
        self.doc = np.searchsorted(self.first, self.start, "right") - 1
        _, self.entry, self.number = np.unique(phrase, return_index=True, return_inverse=True)
        self.phrase = phrase[self.entry]
        self.entry_doc = self.doc[self.entry]

    def _phrases(self, begin, end, sizes, window, gram):
        ranges = RangeHash(BYTE_HASH[self.data[begin:end]])
        at = np.arange(end - begin - gram + 1)
        grams = ranges(at, at + gram)
        places = least_places(grams, window - gram + 1)
        valid = np.ones(len(places), bool)
        ends = np.cumsum(sizes)
        valid[(lambda x: x[x < len(places)])(spread(np.maximum(ends - window + 1, ends - sizes), np.minimum(sizes, window - 1)))] = False
        a, last = runs(places, valid)
        b = last + window
        return a + begin, b + begin, grams[places[a]], ranges(a, b) + (b - a).astype(np.uint64)

    def buckets(self, n: int):
        """For each bucket, the numbers of the distinct phrases whose trigger falls there."""
        bucket = (self.trigger[self.entry] % np.uint64(n)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        return np.split(order, np.searchsorted(bucket[order], np.arange(1, n)))

    def states(self, told: pa.Table, n: int) -> np.ndarray:
        """What the buckets found out about each distinct phrase."""
        states = np.zeros(len(self.entry), np.uint8)
        own = self.buckets(n)
        for bucket, state in zip(told.column("bucket").to_pylist(), told.column("states").to_pylist()):
            if state is not None:
                states[own[bucket]] = np.frombuffer(state, np.uint8)
        return states


def _dictionary(window: int, n: int):
    def run(table: pa.Table) -> pa.Table:
        parse = Parse(table, window)
        own = [(i, o) for i, o in enumerate(parse.buckets(n)) if len(o)]
        number = table.column("chunk")[0].as_py()
        binary = lambda values: pa.array([values[o].tobytes() for _, o in own], pa.binary())
        return pa.table({
            "bucket": pa.array([i for i, _ in own], pa.int32()), "chunk": pa.array([number] * len(own), pa.int32()),
            "triggers": binary((parse.trigger[parse.entry] >> np.uint64(32)).astype(np.uint32)), "phrases": binary(parse.phrase),
            "docs": binary(parse.doc_ids[parse.entry_doc] if len(parse.entry) else parse.start)})
    return run


def _known(table: pa.Table) -> pa.Table:
    """Per phrase of each chunk: new, known from an earlier document, or new with a trigger that other phrases share."""
    trigger, phrase, doc = (np.concatenate([np.frombuffer(x, kind) for x in table.column(name).to_pylist()])
                            for name, kind in (("triggers", np.uint32), ("phrases", np.uint64), ("docs", np.int64)))
    order = np.lexsort((doc, phrase, trigger))
    new_trigger = np.append(True, trigger[order[1:]] != trigger[order[:-1]])
    new_phrase = new_trigger | np.append(True, phrase[order[1:]] != phrase[order[:-1]])
    group = np.cumsum(new_trigger) - 1
    shared = np.bincount(group, new_phrase)[group] > 1
    states = np.empty(len(order), np.uint8)
    states[order] = np.where(~new_phrase, KNOWN, np.where(shared, DIFFERS, NEW))
    sizes = [len(x) // 4 for x in table.column("triggers").to_pylist()]
    parts = np.split(states, np.cumsum(sizes)[:-1])
    out = pa.table({"chunk": table.column("chunk"), "bucket": table.column("bucket"), "states": pa.array([p.tobytes() for p in parts], pa.binary())})
    return out.filter(pa.array([bool(p.any()) for p in parts], pa.bool_()))


def _differing(window: int, n: int):
    def run(texts: pa.Table, told: pa.Table) -> pa.Table:
        none = pa.table({"bucket": pa.array([], pa.int32()), "chunk": pa.array([], pa.int32()), "number": pa.array([], pa.int64()),
                         "doc_id": pa.array([], pa.int64()), "phrase": pa.array([], pa.binary())})
        if not texts.num_rows or not told.num_rows:
            return none
        parse = Parse(texts, window)
        sent = np.flatnonzero(parse.states(told, n) == DIFFERS)
        entry = parse.entry[sent]
        data = memoryview(parse.data)
        phrases = [bytes(data[a:b]) for a, b in zip(parse.start[entry].tolist(), parse.stop[entry].tolist())]
        # The low bits of triggers chose the first buckets.
        bucket = ((parse.trigger[entry] >> np.uint64(20)) % np.uint64(n * GROUPS)).astype(np.int32)
        number = np.full(len(sent), texts.column("chunk")[0].as_py(), np.int32)
        return pa.table([pa.array(bucket), pa.array(number), pa.array(sent), pa.array(parse.doc_ids[parse.doc[entry]]), pa.array(phrases, pa.binary())], schema=none.schema)
    return run


def suffix_order(data: np.ndarray, at: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that start ``at`` in order of their first ``depth`` bytes, and which of them equal the one before."""
    wide = depth >= 8
    places = [*range(0, depth - 7, 8), *([depth - 8] if depth % 8 else [])] if wide else range(depth)
    view = np.ndarray(max(len(data) - 7, 0), ">u8", data, 0, (1,)) if wide else data
    keys = [view[at + p].astype(np.uint64) for p in places]
    order = np.lexsort(keys[::-1])
    same = np.ones(max(len(at) - 1, 0), bool)
    for key in keys:
        same &= key[order[1:]] == key[order[:-1]]
    return order, np.append(False, same)[:len(at)]


def _suffixes(window: int):
    def run(table: pa.Table) -> pa.Table:
        """For each phrase, the windows that an earlier document holds, as the bits of a number."""
        release_memory()
        phrases = table.column("phrase").to_pylist()
        size = np.fromiter(map(len, phrases), np.int64, len(phrases))
        data = np.frombuffer(b"".join(phrases), np.uint8).copy()
        windows = size - window + 1
        at, row = spread(np.cumsum(size) - size, windows), np.repeat(np.arange(len(size)), windows)
        order, same = suffix_order(data, at, window)
        doc = table.column("doc_id").to_numpy()[row]
        start = np.flatnonzero(~same)
        least = np.repeat(np.minimum.reduceat(doc[order], start), np.diff(np.append(start, len(order))))
        earlier = np.zeros(len(at), np.uint64)
        earlier[order] = least < doc[order]
        bit = (at - np.repeat(np.cumsum(size) - size, windows)).astype(np.uint64)
        mask = np.bitwise_or.reduceat(earlier << bit, np.cumsum(windows) - windows)
        out = pa.table({"chunk": table.column("chunk"), "number": table.column("number"), "mask": pa.array(mask.view(np.int64))})
        return out.filter(pa.array(mask != 0))
    return run


OUT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def _clean(window: int, n: int, digest: bool):
    def run(texts: pa.Table, told: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return OUT.empty_table()
        parse = Parse(texts, window)
        if told.num_rows:
            states = parse.states(told, n)
            masks = np.zeros(len(states), np.uint64)
            some = told.filter(told.column("number").is_valid())
            masks[some.column("number").to_numpy()] = some.column("mask").to_numpy().view(np.uint64)
        else:
            states, masks = np.zeros(len(parse.entry), np.uint8), np.zeros(len(parse.entry), np.uint64)
        # A phrase's later documents in this chunk repeat it whole; its first document has what the buckets found.
        whole = (parse.doc != parse.entry_doc[parse.number]) | (states[parse.number] == KNOWN)
        return pa.Table.from_batches([cleaned(parse, a, b, whole, masks) for a, b in parse.slices], OUT)

    def cleaned(parse: Parse, a: int, b: int, whole: np.ndarray, masks: np.ndarray) -> pa.RecordBatch:
        """Documents ``a`` to ``b`` of the chunk."""
        first = parse.first[a:b + 1] - parse.first[a]
        data = parse.data[parse.first[a]:parse.first[b]]
        own = slice(*np.searchsorted(parse.start, parse.first[[a, b]]))
        start, stop, whole, mask = parse.start[own] - parse.first[a], parse.stop[own] - parse.first[a], whole[own], masks[parse.number[own]]
        change = np.zeros(len(data) + 1, np.int32)
        np.add.at(change, start[whole], 1)
        np.add.at(change, stop[whole], -1)
        part = np.flatnonzero(~whole & (mask != 0))
        for bit in range(window):
            hit = start[part[(mask[part] >> np.uint64(bit)) & np.uint64(1) == 1]] + bit
            np.add.at(change, hit, 1)
            np.add.at(change, hit + window, -1)
        gone = np.cumsum(change[:-1], dtype=np.int32) > 0
        rows = []
        for i, j in zip(first[:-1].tolist(), first[1:].tolist()):
            off = gone[i:j]
            removed = int(np.count_nonzero(off))
            kept = (data[i:j][~off] if removed else data[i:j]).tobytes()
            spans = int(np.count_nonzero(off[1:] & ~off[:-1]) + off[0]) if removed else 0
            rows.append((j - i, removed, spans, hashlib.sha256(kept).hexdigest().encode() if digest else kept.decode("utf-8", "ignore").encode()))
        return pa.record_batch([pa.array(parse.doc_ids[a:b]), *(pa.array(x, kind) for x, kind in zip(zip(*rows), OUT.types[1:]))], schema=OUT)
    return run


def remove_repeats(docs: DataFrame, window: int = 50, digest: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, text``: every text without the bytes that an earlier document holds.

    A byte goes if it lies in a string of ``window`` bytes (8 to 100) that also starts in a document with a smaller ``doc_id``; matches never
    cross documents and are judged on the input. What is left of a character that lost some of its bytes goes too,
    unless ``digest`` asks for ``kept_sha256``, the hash of exactly the remaining bytes, in place of the text. Null
    texts are empty. Ids must be unique.
    """
    n = shuffle_partitions(docs.sparkSession)
    chunks = on_workers(chunked(docs))
    entries = chunks.groupBy("chunk").applyInArrow(_dictionary(window, n), "bucket int, chunk int, triggers binary, phrases binary, docs binary")
    states = entries.groupBy("bucket").applyInArrow(_known, "chunk int, bucket int, states binary")
    differing = chunks.groupBy("chunk").cogroup(states.groupBy("chunk")).applyInArrow(
        _differing(window, n), "bucket int, chunk int, number bigint, doc_id bigint, phrase binary")
    masks = differing.groupBy("bucket").applyInArrow(_suffixes(window), "chunk int, number bigint, mask bigint")
    told = states.unionByName(masks, allowMissingColumns=True)
    clean = chunks.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(
        _clean(window, n, digest), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return clean.select("doc_id", "n_bytes", "n_removed", "n_spans", F.col("kept").cast("string").alias("kept_sha256" if digest else "text"))
