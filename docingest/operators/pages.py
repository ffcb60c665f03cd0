"""Page-level operators over decoded text.

Decoded text arrives as one row per PDF page, or one row holding a DOCX body
(``page_number`` null). Rows may be delivered more than once; identical rows
count once.

All per-document work here is keyed by ``(bucket, name)``. The page rows are
hash-partitioned by that pair exactly once (:func:`distinct_pages`); every
later aggregate, window and join on the document reuses that partitioning
instead of shuffling page text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docingest.functions import text as T

DOC_KEYS = ["bucket", "name"]
PAGE_KEYS = ["bucket", "name", "page_number"]


def distinct_pages(extracted_pages: DataFrame, columns: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Page rows with repeated deliveries removed, partitioned by document.

    Rows are hash-partitioned by document first and repeated deliveries,
    being identical rows, are then removed inside each partition: page text
    crosses the network once, and every per-document step downstream
    (aggregates, windows, joins on the document) reuses that partitioning.

    ``columns`` selects what to keep besides the page key (all by default);
    selecting early lets the Parquet scan skip the page text when it is not
    needed. ``partitions`` fixes their number, which Spark chooses otherwise.
    """
    cols = columns if columns is not None else [
        c for c in extracted_pages.columns if c not in PAGE_KEYS
    ]
    rows = extracted_pages.select(*PAGE_KEYS, *cols)
    return rows.repartition(*([partitions] if partitions else []), *DOC_KEYS).distinct()


def documents(extracted_pages: DataFrame) -> DataFrame:
    """Distinct ``(bucket, name)`` pairs with their source modification time.

    Reads no page text; partial aggregation removes repeats before the shuffle.
    """
    return extracted_pages.groupBy(*DOC_KEYS).agg(
        F.max("source_modified").alias("source_modified")
    )


def pdf_pages(pages: DataFrame) -> DataFrame:
    """Rows that are pages (``page_number`` not null)."""
    return pages.where(F.col("page_number").isNotNull())


def drop_empty_pages(pages: DataFrame) -> DataFrame:
    """Remove pages with no text at all (null or ``''``); pages of blanks stay."""
    return pdf_pages(pages).where(F.col("page_text").isNotNull() & (F.col("page_text") != ""))


def limit_pages(pages: DataFrame, max_pages: int = 10) -> DataFrame:
    """Keep the first ``max_pages`` pages of each document by page number.

    Empty and null pages occupy positions, so this applies before
    :func:`drop_empty_pages`. The window reuses the document partitioning.
    """
    w = Window.partitionBy(*DOC_KEYS).orderBy("page_number")
    return (
        pdf_pages(pages)
        .withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") <= max_pages)
        .drop("_pos")
    )


def page_rows(pages: DataFrame) -> DataFrame:
    """One row per page with its size and emptiness flags, for page-level analysis."""
    text = F.col("page_text")
    return pdf_pages(pages).select(
        *PAGE_KEYS,
        "page_text",
        F.coalesce(T.char_count(text), F.lit(0).cast("bigint")).alias("n_chars"),
        T.is_empty(text).alias("is_empty"),
        T.is_blank(text).alias("is_blank"),
    )


def reverse_line_words(pages: DataFrame) -> DataFrame:
    """Per non-empty page, every line's words in reverse order."""
    return drop_empty_pages(pages).select(
        *PAGE_KEYS, T.reverse_line_words("page_text").alias("reversed_text")
    )


def reverse_rtl_lines(pages: DataFrame) -> DataFrame:
    """Per non-empty page, word order reversed on right-to-left lines only."""
    return drop_empty_pages(pages).select(
        *PAGE_KEYS, T.reverse_rtl_lines("page_text").alias("text")
    )


def ordered_concat(pieces: DataFrame, keys: list[str], order_col: str, text_col: str) -> DataFrame:
    """Concatenate text pieces per key in ``order_col`` order.

    The result is one row per key holding the whole text, so this is only for
    outputs that are whole documents by definition (text files, reports);
    parts are cut from the pieces directly, see ``operators.parts``.
    """
    return pieces.groupBy(*keys).agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"),
                                                     F.col(text_col).alias("t")))),
                lambda x: x["t"],
            ),
            "",
        ).alias("text")
    )


def concat_pages(pages: DataFrame) -> DataFrame:
    """Each PDF's non-empty pages in page order, each ended by ``\\n`` (preview rule).

    One row per document that has page rows: its text (``''`` when all pages
    are empty) and the number of distinct page numbers, empty pages counted.
    """
    pdf = pdf_pages(pages)
    counts = pdf.groupBy(*DOC_KEYS).agg(F.count("page_number").alias("n_pages"))
    pieces = drop_empty_pages(pdf).select(
        *DOC_KEYS, "page_number", T.end_lines("page_text").alias("piece")
    )
    text = ordered_concat(pieces, DOC_KEYS, "page_number", "piece")
    return counts.join(text, DOC_KEYS, "left").select(
        *DOC_KEYS, F.coalesce("text", F.lit("")).alias("text"), "n_pages"
    )


def pages_of(extracted_pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Deduplicated page rows of the documents in ``docs``, partitioned by document.

    The documents are matched where the pages are read, so the text of other
    documents is never shuffled.
    """
    rows = extracted_pages.join(docs.select(*DOC_KEYS), DOC_KEYS, "left_semi")
    return distinct_pages(rows, ["page_text"])
