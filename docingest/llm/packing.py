"""Pack token sequences of a fixed length by minimum bin slack.

For one sequence, subset sums over the lengths still available (bitsets of reachable totals) find the fullest
feasible combination, which is then removed; the next sequence starts from what is left. Only how many pieces have
each length matters for this, so the search runs on that count (at most ``capacity`` numbers) and removes a
combination as often as it fits the counts. The pieces then take their places by their rank among equal lengths.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docingest.llm.common import checkpointed, on_workers, shuffle_partitions, texts
from docingest.llm.tokens import encoder, slices


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination of available lengths with the greatest total up to ``capacity``.

    The longest available length is always part of it, and longer ones are preferred among equal totals, so that
    short ones remain to fill later gaps.
    """
    lengths = sorted((length for length, n in counts.items() if n and length <= capacity), reverse=True)
    room, chosen = capacity - lengths[0], {lengths[0]: 1}
    mask, steps, reach = (1 << (room + 1)) - 1, [], 1
    # Longest first: walking back from the best total, a shorter length is only taken where longer ones can't do without it.
    for length in lengths:
        left, size = min(counts[length] - (length == lengths[0]), room // length), 1
        while left > 0:  # powers of two cover every number of copies
            n = min(size, left)
            steps.append((length, n, reach))
            reach |= (reach << (length * n)) & mask
            left, size = left - n, size * 2
    total = reach.bit_length() - 1
    for length, n, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + n
            total -= length * n
    return chosen


def plan(counts: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """For each length, where its pieces go: rows of (first rank, copies a sequence, first sequence, first offset)."""
    left, places, sequence, ranks = dict(counts), {}, 0, dict.fromkeys(counts, 0)
    while left:
        chosen = fullest(left, capacity)
        times = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            places.setdefault(length, []).append((ranks[length], n, sequence, offset))
            ranks[length] += n * times
            offset += n * length
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def _pieces(tokenizer: str, end_id: int, capacity: int):
    def run(batches):
        encode = encoder(tokenizer).encode
        for batch in batches:
            for part in slices(batch):
                ids, counts = encode(part.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                counts = counts + 1
                n = -(-counts // capacity)
                doc = np.repeat(np.arange(len(n)), n)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
                first = counts - (n - 1) * capacity
                start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
                length = np.where(piece == 0, first[doc], capacity)
                at = ((np.cumsum(counts) - counts)[doc] + start) * 4
                data = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(data[a:a + b]) for a, b in zip(at.tolist(), (4 * length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.column("doc_id").to_numpy()[doc]), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(length), pa.array(crc, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Each text's ids with ``end_id`` after them, as pieces of at most ``capacity``.

    Only longer documents are cut; all their pieces but the first are full. Null and empty texts give one piece of
    one id.
    """
    return on_workers(texts(docs)).mapInArrow(_pieces(tokenizer, end_id, capacity), PIECE)


def _place(places: dict[int, np.ndarray]):
    def run(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = np.zeros((2, len(rank)), np.int64)
            order = np.argsort(length, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
                if len(own):
                    size = int(length[own[0]])
                    table = places[size]
                    row = table[np.searchsorted(table[:, 0], rank[own], "right") - 1]
                    past = rank[own] - row[:, 0]
                    sequence[own] = row[:, 2] + past // row[:, 1]
                    offset[own] = row[:, 3] + past % row[:, 1] * size
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return run


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it; sequences hold at most ``capacity`` ids, gapless.

    Ranks among equal lengths are counted by groups of documents first, so that no length is ranked in one task.
    """
    pieces = checkpointed(pieces)  # token ids are computed once
    groups = shuffle_partitions(pieces.sparkSession)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = sizes.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    place = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start")
    ranked = pieces.withColumn("row", F.row_number().over(place)).join(before, ["length", "part"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("row") - 1).alias("rank"))
    return on_workers(ranked).mapInArrow(_place(plan(counts, capacity)), PIECE + ", sequence_id bigint, offset bigint")
