"""Cutting document text into size-limited parts, and the part records.

:func:`cut_parts` never assembles a whole document. It takes the document's
text *pieces* (pages, or a body), computes each piece's byte offset in the
document with a running sum, and emits, per piece, the slices that fall in
each part. Slices are then grouped by ``(document, part)``: every group holds
at most ``max_bytes`` bytes of text, however large the document.

Two boundary rules are offered:

* ``drop`` -- part ``k`` holds bytes ``[(k-1)M, min(kM, n))``; a character
  that straddles a cut belongs to neither part and is lost. Parts may be
  empty and are kept. This is what the stored records have always held.
* ``keep`` -- cuts are placed every ``M - 3`` bytes and moved back to the
  start of a character, so parts concatenate to the text exactly, none is
  empty and none exceeds ``M`` bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docingest.functions import parts as PF
from docingest.functions import text as T
from docingest.operators import ordering as ORD

BOUNDARIES = ("drop", "keep")


def part_step(max_bytes: int, boundary: str) -> int:
    """Distance between raw cuts: ``M`` for ``drop``, ``M - 3`` for ``keep``."""
    if boundary == "drop":
        if max_bytes < 1:
            raise ValueError("max_bytes must be at least 1")
        return max_bytes
    if boundary == "keep":
        if max_bytes < 7:
            raise ValueError("lossless parts need max_bytes >= 7")
        return max_bytes - 3
    raise ValueError(f"unknown boundary rule: {boundary!r}")


def part_count(n_bytes, max_bytes: int, boundary: str = "drop"):
    """Parts a text of ``n_bytes`` UTF-8 bytes makes under the boundary rule."""
    return PF.part_count(n_bytes, part_step(max_bytes, boundary))


def cut_parts(
    pieces: DataFrame,
    keys: list[str],
    max_bytes: int = PF.DEFAULT_MAX_BYTES,
    boundary: str = "drop",
    order_col: str = "seq",
    text_col: str = "piece",
    blocked: bool = False,
) -> DataFrame:
    """Cut each document, given as ordered text pieces, into parts.

    ``pieces`` holds one row per (``keys``, ``order_col``); the document text is
    the concatenation of ``text_col`` in ``order_col`` order, and pieces start
    and end on character boundaries. Returns ``keys``, ``part_number`` (from 1),
    ``text`` and ``n_bytes``. An empty document gives no rows.

    Piece offsets are running sums per document. A document that is one
    file has as many pieces as that file has pages, and its pages are
    usually already partitioned by document, so a plain window costs no
    shuffle. With ``blocked`` the sums go block by block (see
    ``operators.ordering``) instead, for groups that can be very large, such
    as every stored part of one document number. The final grouping is per
    (document, part) and so bounded by ``max_bytes``.
    """
    step = part_step(max_bytes, boundary)
    data = F.col("_data")
    size = F.col("_len")
    off = F.col("_off")
    sized = pieces.select(
        *keys, order_col, T.utf8_bytes(text_col).alias("_data")
    ).withColumn("_len", F.length("_data").cast("bigint"))
    if blocked:
        order_type = pieces.schema[order_col].dataType
        lead = (F.col(order_col).getField(order_type.fields[0].name)
                if hasattr(order_type, "fields") else F.col(order_col))
        # Offsets come from the lengths alone; the text meets them by its own key, which spreads a large group.
        lengths = pieces.select(*keys, order_col, T.utf8_length(text_col).alias("_len"))
        offsets = ORD.blocked_offsets(
            lengths, keys, order_col, "_len", "_off",
            block_of=F.floor(lead / F.lit(ORD.DEFAULT_BLOCK)).cast("bigint"),
        )
        placed = sized.join(offsets.drop("_len"), [*keys, order_col])
    else:
        before = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(
            Window.unboundedPreceding, -1
        )
        placed = sized.withColumn(
            "_off", F.coalesce(F.sum("_len").over(before), F.lit(0).cast("bigint"))
        )

    first = (F.floor(off / step) + 1).cast("int")
    last = (F.floor((off + size - 1) / step) + 1).cast("int")
    spans = placed.where(size > 0).withColumn("part_number", F.explode(F.sequence(first, last)))
    k = F.col("part_number").cast("bigint")
    if boundary == "drop":
        start = PF.forward_to_char_start(data, F.greatest((k - 1) * step - off, F.lit(0)))
        end = PF.back_to_char_start(data, F.least(k * step - off, size))
    else:
        start = F.when(k == first, F.lit(0).cast("bigint")).otherwise(
            PF.back_to_char_start(data, (k - 1) * step - off)
        )
        end = F.when(k == last, size).otherwise(PF.back_to_char_start(data, k * step - off))
    slices = spans.select(*keys, "part_number", order_col, PF.utf8_slice(data, start, end).alias("_slice"))
    grouped = slices.groupBy(*keys, "part_number").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"),
                                                     F.col("_slice").alias("t")))),
                lambda x: x["t"],
            ),
            "",
        ).alias("text")
    )
    return grouped.withColumn("n_bytes", T.utf8_length("text"))


def document_sizes(pieces: DataFrame, keys: list[str], max_bytes: int,
                   boundary: str = "drop", text_col: str = "piece") -> DataFrame:
    """Per document: ``n_chars``, ``n_bytes`` and ``parts``, without assembling text."""
    sizes = pieces.groupBy(*keys).agg(
        F.sum(T.char_count(text_col)).alias("n_chars"),
        F.sum(T.utf8_length(text_col)).alias("n_bytes"),
    )
    return sizes.withColumn("parts", part_count("n_bytes", max_bytes, boundary))


def part_records(parts: DataFrame, docs: DataFrame) -> DataFrame:
    """The stored fields of each part.

    ``parts`` has ``bucket, name, part_number, text``; ``docs`` has, per
    document, ``bucket, name, file_id, stem, CaseID, DocumentTypeID, n_chars,
    parts``. ``CharsCount`` is the whole document's length, on every part.
    """
    j = parts.join(docs, ["bucket", "name"])
    n = F.col("part_number")
    return j.select(
        PF.part_key("file_id", n).alias("part_key"),
        n.alias("part_number"),
        PF.part_path("stem", n).alias("Path"),
        F.col("CaseID").cast("bigint").alias("CaseID"),
        F.col("file_id").alias("DocumentID"),
        F.col("n_chars").cast("bigint").alias("CharsCount"),
        F.col("DocumentTypeID").cast("bigint").alias("DocumentTypeID"),
        PF.part_file_id("stem", n).alias("FileID"),
        F.col("parts").cast("int").alias("Parts"),
        "text",
    )
