"""Token ids in compact files: patched frame-of-reference blocks with an index of block starts.

A file holds the ids of whole documents in ascending ``doc_id`` order, cut into blocks of ``BLOCK`` ids. Each block
stores its minimum, the differences to it packed at the width that fits ``KEEP`` of them, and the high bits of the
few larger ones in a list of exceptions. Block starts are indexed, so :func:`read_ids` unpacks only the blocks it needs.

Layout, little-endian: 8 bytes ``MAGIC``; numbers of ids, documents and blocks (u64 each); then ``doc_id`` (i64) and
end position (u64) per document; minimum (u32), width (u8), number of exceptions (u16) and start (u64) per block;
then the blocks: packed differences, exception positions (u16), exception high bits (u32).
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docingest.llm.common import on_workers, texts
from docingest.llm.tokens import encoder, slices
from docingest.session import run_dir
from docingest.sources.sinks import write_file_batches

MAGIC = b"PFORids1"
BLOCK = 512
KEEP = 0.9
FILE_IDS = 8_000_000
PACKED_AT_ONCE = 1024  # blocks; packing takes many times the room of the ids


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits needed by each value."""
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.uint8)


def _pack_blocks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Minimum, width, number of exceptions and bytes of every block; ``values`` has one row for each."""
    low = values.min(axis=1)
    over = values - low[:, None]
    kept = int(KEEP * (BLOCK - 1))
    width = _widths(np.partition(over, kept, axis=1)[:, kept])
    high = over >> width[:, None].astype(np.uint32)
    packed: list[bytes] = [b""] * len(values)
    for w in np.unique(width):
        own = np.flatnonzero(width == w)
        bits = np.empty((len(own), BLOCK, w), np.uint8)
        for i in range(w):
            bits[:, :, i] = (over[own] >> np.uint32(i)) & 1
        for block, row in zip(own.tolist(), np.packbits(bits.reshape(len(own), -1), axis=1, bitorder="little")):
            packed[block] = row.tobytes()
    at, where = np.nonzero(high)
    edges = np.searchsorted(at, np.arange(len(values) + 1))
    where, rest = where.astype("<u2"), high[high > 0].astype("<u4")
    blocks = [p + where[a:b].tobytes() + rest[a:b].tobytes() for p, a, b in zip(packed, edges, edges[1:])]
    return low.astype("<u4"), width, np.diff(edges).astype("<u2"), blocks


def pack_ids(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One file's bytes for the ``ids`` of documents with ``counts`` ids each."""
    fields, blocks = [(np.empty(0, "<u4"), np.empty(0, "u1"), np.empty(0, "<u2"))], []
    for a in range(0, len(ids), PACKED_AT_ONCE * BLOCK):
        part = ids[a:a + PACKED_AT_ONCE * BLOCK]
        part = np.pad(part, (0, -len(part) % BLOCK), mode="edge").reshape(-1, BLOCK)
        *own, packed = _pack_blocks(part)
        fields.append(own)
        blocks += packed
    sizes = np.fromiter(map(len, blocks), np.uint64, len(blocks))
    head = [np.array([len(ids), len(doc_ids), len(blocks)], "<u8"), doc_ids.astype("<i8"), np.cumsum(counts).astype("<u8"),
            *map(np.concatenate, zip(*fields)), (np.cumsum(sizes) - sizes).astype("<u8")]
    return b"".join([MAGIC, *(x.tobytes() for x in head), *blocks])


class TokenFile:
    """One file's index; ids are unpacked on request."""

    def __init__(self, content: bytes):
        if content[:8] != MAGIC:
            raise ValueError("not a token file")
        n_ids, n_docs, n_blocks = (int(x) for x in np.frombuffer(content, "<u8", 3, 8))
        at, self.n_ids = 32, n_ids
        fields = []
        for kind, n in (("<i8", n_docs), ("<u8", n_docs), ("<u4", n_blocks), ("u1", n_blocks), ("<u2", n_blocks), ("<u8", n_blocks)):
            fields.append(np.frombuffer(content, kind, n, at))
            at += fields[-1].nbytes
        self.doc_ids, self.ends, self.low, self.width, self.exceptions, self.starts = fields
        self.body = np.frombuffer(content, np.uint8, offset=at)

    def read_ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from position ``start`` up to ``stop``."""
        first, last = start // BLOCK, -(-stop // BLOCK)
        out = np.empty((max(last - first, 0), BLOCK), np.uint32)
        for w in np.unique(self.width[first:last]).astype(int):
            blocks = first + np.flatnonzero(self.width[first:last] == w)
            for part in np.array_split(blocks, -(-len(blocks) // 1024)):
                rows = self.body[self.starts[part].astype(np.int64)[:, None] + np.arange(BLOCK * w // 8)]
                bits = np.unpackbits(rows, axis=1, bitorder="little").reshape(len(part), BLOCK, w)
                total = np.zeros((len(part), BLOCK), np.uint32)
                for i in range(w):
                    total |= bits[:, :, i].astype(np.uint32) << np.uint32(i)
                out[part - first] = total
        for b in (first + np.flatnonzero(self.exceptions[first:last])).tolist():
            n, at = int(self.exceptions[b]), int(self.starts[b]) + BLOCK * int(self.width[b]) // 8
            where = self.body[at:at + 2 * n].view("<u2")
            out[b - first, where] |= self.body[at + 2 * n:at + 6 * n].copy().view("<u4") << np.uint32(self.width[b])
        out += self.low[first:last, None]
        return out.reshape(-1)[start - first * BLOCK:stop - first * BLOCK]


def _encode(tokenizer: str, end_id: int):
    def run(batches):
        from pyspark import TaskContext

        task, encode, held, n_held, n_files = TaskContext.get().partitionId(), encoder(tokenizer).encode, [], 0, 0

        def file():
            docs, counts, ids = (np.concatenate(x) for x in zip(*held))
            name = f"tokens-{task:08d}-{n_files:06d}-{len(ids)}.pfor"
            return pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([pack_ids(docs, counts, ids)], pa.binary())], names=["path", "content"])

        for batch in batches:
            for part in slices(batch):
                ids, counts = encode(part.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                held.append((part.column("doc_id").to_numpy(), counts + 1, ids))
                n_held += len(ids)
                if n_held >= FILE_IDS:
                    yield file()
                    held, n_held, n_files = [], 0, n_files + 1
        if held:
            yield file()
    return run


def write_token_files(docs: DataFrame, root: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every text, each followed by ``end_id``, below ``root`` in ascending ``doc_id`` order.

    Null and empty texts give the end id alone. File names sort in the order of their documents and end with
    their number of ids. A task that runs again writes the same files.
    """
    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    empty = pack_ids(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32))
    first = docs.sparkSession.createDataFrame([("tokens-00000000-0.pfor", empty)], "path string, content binary")
    write_file_batches(first, root)  # the folder always has a file
    write_file_batches(on_workers(ordered), root, _encode(tokenizer, end_id))


def _decode(batches):
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            file = TokenFile(content.as_buffer().to_pybytes())
            ends = file.ends.astype(np.int64)
            starts = np.concatenate([[0], ends]).astype(np.int64)[:len(ends)]
            crcs = []
            for a in range(0, len(ends), 2048):  # a bounded run of documents at a time
                lo, hi = int(starts[a]), int(ends[min(a + 2048, len(ends)) - 1])
                data = memoryview(file.read_ids(lo, hi).astype("<u4").tobytes())
                crcs += [zlib.crc32(data[4 * (s - lo):4 * (e - lo)])
                         for s, e in zip(starts[a:a + 2048].tolist(), ends[a:a + 2048].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(ends), pa.string()), pa.array(file.doc_ids), pa.array(starts), pa.array(ends - starts),
                 pa.array(crcs, pa.int64())], names=["path", "doc_id", "file_start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the files below ``root``: ``doc_id, start, n_tokens, ids_crc32``, decoded from the files.

    ``start`` counts the ids of all documents before it. An empty folder gives no rows.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.pfor").load(root)
    name = F.substring_index("path", "/", -1)
    size = F.regexp_extract(name, r"-(\d+)\.pfor$", 1).cast("bigint")
    # One small row per file: the ids in the files before it.
    before = files.select("path", (F.sum(size).over(Window.orderBy(name)) - size).alias("before"))
    rows = on_workers(files.select("path", "content")).mapInArrow(
        _decode, "path string, doc_id bigint, file_start bigint, n_tokens bigint, ids_crc32 bigint")
    return rows.join(before, "path").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32")


def token_file_digest(docs: DataFrame, tokenizer: str, end_id: int, root: str | None = None) -> DataFrame:
    """Write ``docs`` as token files (by default below the shared checkpoint folder) and read them back."""
    root = root or run_dir(docs.sparkSession, "token-files")
    write_token_files(docs, root, tokenizer, end_id)
    return read_token_files(docs.sparkSession, root)
