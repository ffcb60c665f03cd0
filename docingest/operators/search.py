"""Full-text search: which words occur in which documents, and on which pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docingest.functions import names as N
from docingest.operators import pages as P

# Letters, marks and decimal digits; a word holds at least one letter or digit.
_RUN = r"[\p{L}\p{M}\p{Nd}]+"
_LETTER_OR_DIGIT = r"[\p{L}\p{Nd}]"


# Text whose words one task counts or sorts. They take many times the room of the text.
TEXT_PER_TASK = 8 << 20


def n_tasks(extracted_pages: DataFrame) -> int:
    """The number of tasks that leaves each about ``TEXT_PER_TASK`` bytes of text, however much there is."""
    n_bytes = extracted_pages.agg(F.sum(F.octet_length("page_text"))).first()[0] or 0
    return max(extracted_pages.sparkSession.sparkContext.defaultParallelism, -(-n_bytes // TEXT_PER_TASK))


def search_index(extracted_pages: DataFrame, docs: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every word of ``docs`` (``bucket, name``): ``word, bucket, name, n_occurrences, pages``.

    Words are lower-cased and never cross a page. ``pages`` lists the page numbers that hold the word, ascending, and is
    empty for a DOCX. Repeated deliveries of a page count once.

    The text is shuffled once, by document, to as many ``tasks`` as given; words are counted per page and per document in
    that partitioning. ``docs`` are dealt out alike: a join with fewer or more partitions would deal the text out again.
    """
    kind = F.when(F.col("page_number").isNull(), "docx").otherwise("pdf")
    pages = P.distinct_pages(extracted_pages.where(N.file_type("name") == kind), ["page_text"], tasks)
    keys = docs.select(*P.DOC_KEYS)
    if tasks:
        keys = keys.repartition(tasks, *P.DOC_KEYS)
    runs = F.regexp_extract_all("page_text", F.lit(_RUN), F.lit(0))
    words = pages.join(keys, P.DOC_KEYS, "left_semi").select(*P.PAGE_KEYS, F.explode(runs).alias("run"))
    per_page = words.where(F.regexp_like("run", F.lit(_LETTER_OR_DIGIT))).groupBy(
        F.lower("run").alias("word"), *P.PAGE_KEYS).agg(F.count("*").alias("n"))
    return per_page.groupBy("word", *P.DOC_KEYS).agg(
        F.sum("n").alias("n_occurrences"), F.array_sort(F.collect_list("page_number")).alias("pages"))


def sorted_by_word(index: DataFrame, tasks: int | None = None) -> DataFrame:
    """The index in the order in which it is stored, so that looking up a word reads few files.

    Ranges cover the document too, so that the entries of a very common word spread over several files.
    """
    order = ["word", *P.DOC_KEYS]
    return index.repartitionByRange(*([tasks] if tasks else []), *order).sortWithinPartitions(*order)


def find_documents(index: DataFrame, words: list[str]) -> DataFrame:
    """Documents that hold all of ``words``, in any case: ``bucket, name`` and ``n_occurrences`` of all of them."""
    wanted = sorted({word.lower() for word in words})
    return index.where(F.col("word").isin(wanted)).groupBy(*P.DOC_KEYS).agg(
        F.count("*").alias("n_words"), F.sum("n_occurrences").alias("n_occurrences"),
    ).where(F.col("n_words") == len(wanted)).drop("n_words")
