"""Documents dealt out in chunks, and the hashing that finds repeated runs in them.

Operators that compare all texts visit them several times. :func:`chunked` shuffles the texts once; every visit within
one query reads the same shuffle files. Within a chunk, documents are in ``doc_id`` order, so each visit sees the same chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docingest.llm.common import shuffle_partitions, texts

PER_PARTITION = 2
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_HASH = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)


def chunked(docs: DataFrame) -> DataFrame:
    """``doc_id, text, chunk``, partitioned by chunk; a few chunks for each shuffle partition."""
    n = shuffle_partitions(docs.sparkSession)
    chunk = F.pmod(F.xxhash64("doc_id"), F.lit(n * PER_PARTITION)).cast("int").alias("chunk")
    return texts(docs).select("doc_id", "text", chunk).repartition(n, "chunk")


def in_order(chunk: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    """Ids and texts (UTF-8) of a chunk by ``doc_id``; rows with equal ids by text."""
    chunk = chunk.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return chunk.column("doc_id").to_numpy(), chunk.column("text").cast(pa.large_binary()).to_pylist()


def joined(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`in_order`, but all texts in one array of bytes, not copied again, and where each begins, with the end."""
    chunk = chunk.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])
    texts = chunk.column("text").cast(pa.large_binary()).combine_chunks()
    _, offsets, data = texts.buffers()
    first = np.frombuffer(offsets, np.int64)[texts.offset:][:len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[first[0]:first[-1]] if first[-1] > first[0] else np.empty(0, np.uint8)
    return chunk.column("doc_id").to_numpy(), data, first - first[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on each other."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class RangeHash:
    """Hashes of any ranges of a sequence of 64-bit values, from one running sum."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        power = np.full(n + 1, BASE)
        power[0] = 1
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * np.cumprod(power)[:n], dtype=np.uint64)])
        power[1:] = INVERSE
        self.back = np.cumprod(power)

    def __call__(self, start, stop) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.back[start])


def least_places(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Where the least of each ``reach`` consecutive hashes stands, the first of equal ones.

    Only the upper bits of the hashes are compared, so the choice depends on these values alone.
    """
    n = len(hashes) - reach + 1
    if n <= 0:
        return np.empty(0, np.int64)
    low = np.uint64((1 << int(len(hashes)).bit_length()) - 1)
    low = np.uint64(max(int(low), (1 << 28) - 1))
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return (least[:n] & low).astype(np.int64)


def runs(places: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of every stretch of valid consecutive windows with the same least place."""
    at = np.flatnonzero(valid)
    new = np.flatnonzero((np.diff(places[at]) != 0) | (np.diff(at) != 1)) + 1
    return at[np.concatenate([[0], new]).astype(np.int64)[:len(at)]], at[np.append(new - 1, len(at) - 1)[:len(at)]]


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)
