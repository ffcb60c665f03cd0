"""Remove repeated passages of words: every word in a window of words that also starts earlier in the corpus.

Each window has a minimiser, the least hash among its short word runs. Consecutive windows with the same minimiser
travel as one packed string to its bucket, where equal windows meet and sorting finds the earliest of each. Windows whose
minimiser occurs once in the corpus cannot repeat; a first exchange of minimiser hashes alone leaves them at home. So do
strings that a chunk of documents has already sent: all their windows are repeats.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from docingest.llm.chunks import BYTE_HASH, RangeHash, chunked, in_order, least_places, runs, spread
from docingest.llm.common import on_workers, shuffle_partitions

GRAM = 4
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])


class Chunk:
    """A chunk's words, and its runs of windows with a common minimiser."""

    def __init__(self, table: pa.Table, window: int):
        self.doc_ids, self.texts = in_order(table)
        sizes = np.fromiter(map(len, self.texts), np.int64, len(self.texts)) + 1
        self.data = np.frombuffer(b"".join([b" ", *(t + b" " for t in self.texts)]), np.uint8)
        blank = BLANK[self.data]
        self.start = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
        self.stop = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
        self.first = np.searchsorted(self.start, np.append(0, np.cumsum(sizes)) + 1)  # each document's first word, and the end
        self.doc = np.repeat(np.arange(len(sizes)), np.diff(self.first))
        self.words = RangeHash(RangeHash(BYTE_HASH[self.data])(self.start, self.stop))
        gram = min(GRAM, window)
        n = len(self.start)
        at = np.arange(max(n - gram + 1, 0))
        grams = self.words(at, at + gram)
        places = least_places(grams, window - gram + 1)
        valid = self.doc[:len(places)] == self.doc[window - 1:][:len(places)]
        self.a, last = runs(places, valid)
        self.b = last + window
        self.minimiser = grams[places[self.a]]
        # The same run earlier in this chunk: in an earlier document, or earlier in the same one.
        _, earliest, same = np.unique(self.words(self.a, self.b) + (self.b - self.a).astype(np.uint64), return_index=True, return_inverse=True)
        self.seen = earliest[same] != np.arange(len(same)) if len(same) else np.empty(0, bool)


def _minimisers(window: int, buckets: int):
    def run(table: pa.Table) -> pa.Table:
        chunk = Chunk(table, window)
        hashes, counts = np.unique(chunk.minimiser, return_counts=True)
        # A minimiser that this chunk holds twice is sent twice.
        hashes = np.sort(np.concatenate([hashes, hashes[counts > 1]]))
        bucket = (hashes % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        used = np.flatnonzero(np.diff(edges))
        number = table.column("chunk")[0].as_py()
        return pa.table({"bucket": pa.array(used.astype(np.int32)), "chunk": pa.array(np.full(len(used), number, np.int32)),
                         "hashes": pa.array([hashes[order[edges[u]:edges[u + 1]]].tobytes() for u in used], pa.binary())})
    return run


def _repeated(table: pa.Table) -> pa.Table:
    parts = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
    every = np.sort(np.concatenate(parts))
    common = np.unique(every[1:][every[1:] == every[:-1]])
    found = [np.unique(p[np.isin(p, common)]) for p in parts]
    out = pa.table({"chunk": table.column("chunk"), "hashes": pa.array([f.tobytes() for f in found], pa.binary())})
    return out.filter(pa.array([len(f) > 0 for f in found], pa.bool_()))


def _pack(window: int, buckets: int):
    def run(texts: pa.Table, repeated: pa.Table) -> pa.Table:
        none = np.empty(0, np.int64)
        if texts.num_rows:
            chunk = Chunk(texts, window)
            common = np.concatenate([none.view(np.uint64), *(np.frombuffer(x, np.uint64) for x in repeated.column("hashes").to_pylist())])
            sent = np.flatnonzero(~chunk.seen & np.isin(chunk.minimiser, common))
            a, b = chunk.a[sent], chunk.b[sent]
            size = (chunk.stop - chunk.start)[spread(a, b - a)] + 1
            # Words with one space after each, cut out of the chunk's bytes; the last one is left off.
            data = chunk.data[spread(chunk.start[spread(a, b - a)], size)].copy()
            data[np.cumsum(size) - 1] = 32
            ends = np.cumsum(np.add.reduceat(size, np.cumsum(b - a) - (b - a))) if len(sent) else none
            packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sent), [None, pa.py_buffer(np.append(0, ends).astype(np.int64).tobytes()), pa.py_buffer(data.tobytes())])
            doc = chunk.doc[a] if len(sent) else none
            columns = [(chunk.minimiser[sent] % np.uint64(buckets)).astype(np.int32), chunk.doc_ids[doc], a - chunk.first[doc], packed.cast(pa.binary())]
            number = texts.column("chunk")[0].as_py()
        else:
            columns, number = [none.astype(np.int32), none, none, pa.array([], pa.binary())], 0
        return pa.table({"bucket": columns[0], "chunk": pa.array(np.full(len(columns[0]), number, np.int32)), "doc_id": columns[1], "start": columns[2], "packed": columns[3]})
    return run


def _later(window: int):
    def run(table: pa.Table) -> pa.Table:
        """Ranges of words in windows that are not the earliest of their kind."""
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        # Each packed string ends with a space; the pieces between spaces are numbered exactly, without hashing.
        lists = pc.split_pattern(table.column("packed").combine_chunks().cast(pa.large_binary()), b" ")
        flat = lists.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
        begin = np.cumsum(sizes) - sizes
        windows = sizes - 1 - window + 1
        at, row = spread(begin, windows), np.repeat(np.arange(len(sizes)), windows)
        key = RangeHash(flat.astype(np.uint64) + np.uint64(1))(at, at + window)
        order = np.argsort(key, kind="stable")
        same = key[order[1:]] == key[order[:-1]]
        exact = same.copy()
        for i in range(window):
            exact &= flat[at[order[1:]] + i] == flat[at[order[:-1]] + i]
        later = np.zeros(len(at), bool)
        later[order[1:][exact]] = True
        for group in np.unique(key[order[1:][same & ~exact]]):  # different windows with one hash
            seen = set()
            for i in np.flatnonzero(key == group).tolist():
                words = flat[at[i]:at[i] + window].tobytes()
                later[i] = words in seen
                seen.add(words)
        hit = np.flatnonzero(later)
        new = np.flatnonzero((np.diff(hit) != 1) | (np.diff(row[hit]) != 0)) + 1
        first, last = hit[np.append(0, new)[:len(hit)].astype(np.int64)], hit[np.append(new - 1, len(hit) - 1)[:len(hit)]]
        own = row[first]
        start = table.column("start").to_numpy()[own] + at[first] - begin[own]
        return pa.table({"chunk": table.column("chunk").to_numpy()[own], "doc_id": table.column("doc_id").to_numpy()[own],
                         "start": start, "stop": start + (last - first) + window})
    return run


def _clean(window: int):
    def run(texts: pa.Table, ranges: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return SCHEMA_OUT.empty_table()
        chunk = Chunk(texts, window)
        change = np.zeros(len(chunk.start) + 1, np.int64)
        np.add.at(change, chunk.a[chunk.seen], 1)
        np.add.at(change, chunk.b[chunk.seen], -1)
        doc = chunk.first[np.searchsorted(chunk.doc_ids, ranges.column("doc_id").to_numpy())]
        np.add.at(change, doc + ranges.column("start").to_numpy(), 1)
        np.add.at(change, doc + ranges.column("stop").to_numpy(), -1)
        keep = np.cumsum(change[:-1]) == 0
        n_words = np.diff(chunk.first)
        kept = np.add.reduceat(np.append(keep, False).astype(np.int64), chunk.first[:-1]) * (n_words > 0)
        texts_out = [b" ".join(t.split() if k == n else compress(t.split(), keep[f:f + n].tolist()))
                     for t, f, n, k in zip(chunk.texts, chunk.first.tolist(), n_words.tolist(), kept.tolist())]
        return pa.table([pa.array(chunk.doc_ids), pa.array(n_words), pa.array(n_words - kept), pa.array(texts_out, pa.binary()).cast(pa.string())], schema=SCHEMA_OUT)
    return run


SCHEMA_OUT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def remove_repeats(docs: DataFrame, window: int = 20, digest: bool = False) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: every text without words that an earlier passage already holds.

    "Earlier" is a smaller ``doc_id``, or an earlier place in the same document; windows are judged on the input. Kept words are joined by one
    space. With ``digest``, ``kept_sha256`` stands in place of the text. Null texts have no words. Ids must be unique.
    """
    buckets = shuffle_partitions(docs.sparkSession)
    chunks = on_workers(chunked(docs))
    hashes = chunks.groupBy("chunk").applyInArrow(_minimisers(window, buckets), "bucket int, chunk int, hashes binary")
    repeated = hashes.groupBy("bucket").applyInArrow(_repeated, "chunk int, hashes binary")
    strings = chunks.groupBy("chunk").cogroup(repeated.groupBy("chunk")).applyInArrow(
        _pack(window, buckets), "bucket int, chunk int, doc_id bigint, start bigint, packed binary")
    later = strings.groupBy("bucket").applyInArrow(_later(window), "chunk int, doc_id bigint, start bigint, stop bigint")
    clean, last = _clean(window), "text string"
    if digest:
        whole, last = clean, "kept_sha256 string"

        def clean(texts: pa.Table, ranges: pa.Table) -> pa.Table:
            out = whole(texts, ranges)
            sums = [hashlib.sha256(t).hexdigest() for t in out.column("text").cast(pa.binary()).to_pylist()]
            return out.drop_columns(["text"]).append_column("kept_sha256", pa.array(sums, pa.string()))
    return chunks.groupBy("chunk").cogroup(later.groupBy("chunk")).applyInArrow(clean, f"doc_id bigint, n_words bigint, n_removed bigint, {last}")
