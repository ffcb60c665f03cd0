"""From page rows to document text.

A document's text is the concatenation of *pieces*: for a PDF, its non-empty
pages in page order, each transformed by the profile (words reversed per
line in ``full``, kept in ``preview`` and ``basic``); for a DOCX, its body.

Pieces are kept as rows keyed by ``(bucket, name, seq)``. Operators that
need the whole text (text files, reports) concatenate them; the part cutter
works on the pieces directly, so no document has to be held in one value to
be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docingest.functions import names as N
from docingest.functions import text as T
from docingest.operators import pages as P

DOC_KEYS = P.DOC_KEYS

PROFILES = ("full", "preview", "basic")


def _pdf_piece(profile: str):
    if profile == "full":
        return T.reverse_line_words("page_text")
    if profile in ("preview", "basic"):
        return T.end_lines("page_text")
    raise ValueError(f"unknown profile: {profile!r}")


def document_pieces(pages: DataFrame, profile: str = "full", max_pages: int | None = None,
                    carry: list[str] | None = None) -> DataFrame:
    """Text pieces of supported documents, by type.

    PDF (``name`` of type ``pdf``): page rows, optionally limited to the first
    ``max_pages`` (empty pages counted), then non-empty pages transformed by
    the profile. DOCX: the body row (``page_number`` null), null read as ``''``.
    Returns ``bucket, name, seq, piece`` and the columns named in ``carry``.

    One filter and one projection, with no union, so rows stay in whatever
    partitioning by document they arrive in.
    """
    ftype = N.file_type("name")
    page_no = F.col("page_number")
    text = F.col("page_text")
    is_page = page_no.isNotNull() & (ftype == "pdf")
    is_body = page_no.isNull() & (ftype == "docx")
    rows = pages.where(is_page | is_body)
    if max_pages is not None:
        # A document is either a PDF or a DOCX, so its rows here are all pages
        # or one body; empty pages take positions.
        pos = F.row_number().over(Window.partitionBy(*DOC_KEYS).orderBy("page_number"))
        rows = rows.withColumn("_pos", pos).where(~is_page | (F.col("_pos") <= max_pages))
    keep = is_body | (text.isNotNull() & (text != ""))
    return rows.where(keep).select(
        *DOC_KEYS,
        F.coalesce(page_no, F.lit(-1)).alias("seq"),
        F.when(is_page, _pdf_piece(profile)).otherwise(F.coalesce(text, F.lit(""))).alias("piece"),
        *(carry or []),
    )


def raw_pieces(pages: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Text pieces regardless of type, as the decoder delivered them.

    Non-empty page rows in page order, each plus ``\\n``, after any body row
    (``page_number`` null, null read as ``''``). Returns
    ``bucket, name, seq, piece`` and the columns named in ``carry``.

    One filter and one projection, with no union, as in :func:`document_pieces`.
    """
    page_no = F.col("page_number")
    text = F.col("page_text")
    is_body = page_no.isNull()
    keep = is_body | (text.isNotNull() & (text != ""))
    return pages.where(keep).select(
        *DOC_KEYS,
        F.coalesce(page_no, F.lit(-1)).alias("seq"),
        F.when(is_body, F.coalesce(text, F.lit(""))).otherwise(T.end_lines(text)).alias("piece"),
        *(carry or []),
    )


def text_sizes(extracted_pages: DataFrame, profile: str | None = "full") -> DataFrame:
    """Per document: ``n_chars`` (code points) and ``n_bytes`` (UTF-8) of its text.

    Pages are measured where they are read and no text is shuffled: repeated
    deliveries, which count once, are told from other rows by a digest. Without
    a profile the text is that of :func:`raw_pieces`.
    """
    rows = extracted_pages.select(*P.PAGE_KEYS, "page_text", F.sha2("page_text", 256).alias("digest"))
    pieces = document_pieces(rows, profile, carry=["digest"]) if profile else raw_pieces(rows, ["digest"])
    sized = pieces.select(
        *DOC_KEYS, "seq", "digest", T.char_count("piece").alias("n_chars"), T.utf8_length("piece").alias("n_bytes"))
    return sized.distinct().groupBy(*DOC_KEYS).agg(
        F.sum("n_chars").alias("n_chars"), F.sum("n_bytes").alias("n_bytes"))


def texts(pieces: DataFrame) -> DataFrame:
    """Whole text per document from its pieces: ``bucket, name, text``."""
    return P.ordered_concat(pieces, DOC_KEYS, "seq", "piece")


def document_text(pages: DataFrame, docs: DataFrame, profile: str = "full",
                  max_pages: int | None = None) -> DataFrame:
    """Final text of every supported document of ``docs``, with its character count.

    A supported document without pages gets ``''``.
    """
    supported = docs.where(N.is_supported("name")).select(*DOC_KEYS)
    text = texts(document_pieces(pages, profile, max_pages))
    return supported.join(text, DOC_KEYS, "left").select(
        *DOC_KEYS,
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("n_chars", T.char_count("text"))
