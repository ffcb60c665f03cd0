"""Column expressions for size-limited parts: keys, counts and byte slicing.

Parts are cut at UTF-8 *byte* offsets. Slicing bytes and then decoding them
would fail on a cut inside a character, so the offsets themselves are moved
to character boundaries before slicing: a UTF-8 continuation byte lies in
``0x80..0xBF`` and at most three of them follow a leading byte.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docingest.functions.common import as_col

# Largest part the ingestion stores, in UTF-8 bytes.
DEFAULT_MAX_BYTES = 850_000

PART_SEP = "_part_"


def part_key(document_id, n) -> Column:
    """Record key of part ``n``: ``{DocumentID}_part_{n}``, no zero padding."""
    return F.concat(as_col(document_id), F.lit(PART_SEP), as_col(n).cast("string"))


def part_file_id(stem, n) -> Column:
    """Per-part ``FileID``: ``{stem}_part_{n}``."""
    return F.concat(as_col(stem), F.lit(PART_SEP), as_col(n).cast("string"))


def part_path(stem, n) -> Column:
    """Per-part ``Path``: ``{stem}_part_{n}.txt``."""
    return F.concat(part_file_id(stem, n), F.lit(".txt"))


def part_number_of(key) -> Column:
    """The integer after the last ``_part_`` of a key, or null if there is none."""
    digits = F.regexp_extract(as_col(key), r"_part_([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def part_count(n_bytes, max_bytes: int) -> Column:
    """Parts a text of ``n_bytes`` makes: ``ceil(n_bytes / max_bytes)``, 0 when empty."""
    n = as_col(n_bytes).cast("bigint")
    return F.floor((n + F.lit(max_bytes - 1)) / F.lit(max_bytes)).cast("int")


def is_continuation(data, pos) -> Column:
    """True when byte ``pos`` (1-based) of a binary value is a UTF-8 continuation byte.

    Positions outside the value give false. Spark compares binary values as
    unsigned bytes.
    """
    b = F.substring(as_col(data), as_col(pos), F.lit(1))
    return (F.length(b) == 1) & (b >= F.lit(bytearray(b"\x80"))) & (b <= F.lit(bytearray(b"\xbf")))


def forward_to_char_start(data, offset) -> Column:
    """Move a 0-based byte offset forward past continuation bytes (at most three)."""
    offset = as_col(offset)
    c1 = is_continuation(data, offset + 1)
    c2 = c1 & is_continuation(data, offset + 2)
    c3 = c2 & is_continuation(data, offset + 3)
    return offset + c1.cast("int") + c2.cast("int") + c3.cast("int")


def back_to_char_start(data, offset) -> Column:
    """Move a 0-based byte offset back while it points at a continuation byte."""
    offset = as_col(offset)
    d1 = is_continuation(data, offset + 1)
    d2 = d1 & is_continuation(data, offset)
    d3 = d2 & is_continuation(data, offset - 1)
    return offset - d1.cast("int") - d2.cast("int") - d3.cast("int")


def utf8_slice(data, start, end) -> Column:
    """Decode bytes ``[start, end)`` (0-based) of UTF-8 data; empty when ``end <= start``."""
    start = as_col(start)
    length = F.greatest(as_col(end) - start, F.lit(0))
    return F.decode(F.substring(as_col(data), start + 1, length), "UTF-8")
