"""Find benchmark items in documents with a positional inverted index.

A benchmark item is looked for by its windows of consecutive words. Every window is represented by its rarest words in the
documents: only for these are postings (document, position) stored. A posting less the word's offset in the window is
where the window would start; documents where the lists of all its rarest words agree on a start are compared word by
word. Lists that agree only roughly are proximity matches: the item's rare words close together, but not the item's text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docingest.llm.common import checkpointed, shuffle_partitions, texts
from docingest.llm.url_reputation import LOWER, UPPER

# Words are runs of digits, letters and characters beyond ASCII.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BROADCAST_TERMS = 1_000_000


def words(text: Column) -> Column:
    """A text's words in order."""
    return F.array_remove(F.split(text, BREAKS), "")


def exact_words(text: Column) -> Column:
    """Words with A-Z in lower case and all other letters as they are."""
    return words(F.translate(text, UPPER, LOWER))


def windows(items: DataFrame, length: int) -> DataFrame:
    """Distinct windows of all items: ``window_id, sought`` (words) ``, item_ids``. A shorter item is one window."""
    item = items.select(F.col("item_id").cast("string").alias("item_id"), exact_words(F.coalesce("text", F.lit(""))).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1)))
    every = item.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, length))).alias("sought"))
    return every.groupBy("sought").agg(F.collect_set("item_id").alias("item_ids")).withColumn("window_id", F.xxhash64("sought", F.lit("window")))


def _tokens(docs: DataFrame) -> DataFrame:
    # Full lower case is only a key here: what it lets through besides is dropped in the comparison word by word. Words are
    # taken first, as the lower case of some letters (Greek sigma) depends on what stands beside them.
    return docs.select("doc_id", F.posexplode(words(F.col("text"))).alias("pos", "term")).withColumn("term", F.lower("term"))


def _among(tokens: DataFrame, terms: DataFrame) -> DataFrame:
    """The tokens that are in ``terms``; a small enough list of terms is sent to them."""
    small = terms.limit(BROADCAST_TERMS + 1).count() <= BROADCAST_TERMS
    return tokens.join(F.broadcast(terms) if small else terms, "term")


def rarest_terms(docs: DataFrame, sought: DataFrame, n_terms: int) -> DataFrame:
    """For every window that can occur, its ``n_terms`` rarest words and their offsets: ``window_id, of, bit, term, offset``.

    ``of`` is the number of these words and ``bit`` has a different bit set for each of them.
    """
    places = sought.select("window_id", F.posexplode("sought").alias("offset", "term")).withColumn("term", F.lower("term"))
    terms = checkpointed(places.select("term").distinct())
    counts = _among(_tokens(docs), terms).groupBy("term").agg(F.count("*").alias("n"))
    first = places.groupBy("window_id", "term").agg(F.min("offset").alias("offset"))
    known = first.join(counts, "term", "left").groupBy("window_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "term", "offset"))).alias("all"), F.count_if(F.col("n").isNull()).alias("absent"))
    rare = known.where("absent = 0").select("window_id", F.slice("all", 1, n_terms).alias("rare"))
    return rare.select("window_id", F.size("rare").alias("of"), F.posexplode("rare").alias("at", "r")).select(
        "window_id", "of", F.expr("shiftleft(1, at)").alias("bit"), "r.term", "r.offset")


def decontaminate(docs: DataFrame, benchmark: DataFrame, length: int = 13, min_share: float = 0.05, n_terms: int = 3, reach: int = 40) -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, n_near``.

    ``n_hit`` words lie in an occurrence of a window of ``n_items`` items, whose ids are hashed as sorted, comma-joined
    text. A document is contaminated if they make up ``min_share`` of its words or more. ``n_near`` counts windows whose
    rarest words occur within ``reach`` words of their places, exact occurrences included. Null and empty texts have no words; null items and
    items without words are never found; rows with a repeated ``doc_id`` should be removed before.
    """
    docs = texts(docs)
    sought = checkpointed(windows(benchmark, length))
    rare = checkpointed(rarest_terms(docs, sought, n_terms))
    # Postings are dealt out by document before they meet the windows of their word, so neither the texts nor the places
    # where windows would start are shuffled. Their number of partitions is fixed, as they are small beside what they become.
    postings = _among(_tokens(docs.where("doc_id IS NOT NULL")), rare.select("term").distinct())
    small = rare.limit(BROADCAST_TERMS + 1).count() <= BROADCAST_TERMS
    if small:
        postings = postings.repartition(shuffle_partitions(docs.sparkSession), "doc_id")
    starts = postings.join(F.broadcast(rare) if small else rare, "term").select(
        "doc_id", "window_id", "of", "bit", (F.col("pos") - F.col("offset")).alias("start"))
    all_terms = F.bit_or("bit") == F.expr("shiftleft(1, of) - 1")
    agreed = starts.where("start >= 0").groupBy("doc_id", "window_id", "of", "start").agg(all_terms.alias("all")).where("all")
    # Two rows of overlapping stretches, so that starts up to ``reach`` apart share one.
    stretch = F.explode(F.array(F.floor(F.col("start") / (2 * reach)) * 2, F.floor((F.col("start") + reach) / (2 * reach)) * 2 + 1))
    near = starts.select("doc_id", "window_id", "of", "bit", stretch.alias("at")).groupBy("doc_id", "window_id", "of", "at").agg(
        all_terms.alias("all")).where("all").groupBy("doc_id").agg(F.count_distinct("window_id").alias("n_near"))
    found = agreed.join(sought, "window_id").groupBy("doc_id").agg(F.collect_list(F.struct("start", "sought", "item_ids")).alias("found"))
    # Every exact match is a near one, so these small rows are joined first.
    matches = checkpointed(near.join(found, "doc_id", "left"))
    # Only texts to compare are sent along. They are told by a hash of their ids, so the list sent to all texts is bounded.
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(BROADCAST_TERMS)).alias("slot")
    slots = matches.where("found IS NOT NULL").select(slot).distinct().withColumn("compared", F.lit(True))
    plain = F.size(words(F.col("text"))).cast("bigint").alias("n_words")
    text = docs.select("doc_id", "text", plain, slot).join(F.broadcast(slots), "slot", "left").select(
        "doc_id", "n_words", F.when(F.col("compared"), F.col("text")).alias("text")).join(matches, "doc_id", "left")
    w = F.when(F.col("found").isNotNull(), exact_words(F.col("text"))).alias("w")
    hits = F.filter("found", lambda f: F.slice(F.col("w"), f["start"] + 1, F.size(f["sought"])) == f["sought"])
    judged = text.select("doc_id", "n_words", w, "found", F.coalesce("n_near", F.lit(0)).alias("n_near")).select(
        "doc_id", "n_words", "n_near", F.coalesce(hits, F.array().cast("array<struct<start:int,sought:array<string>,item_ids:array<string>>>")).alias("hits"))
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + F.size(h["sought"]) - 1))))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["item_ids"]))))
    return judged.select("doc_id", "n_words", F.size(covered).cast("bigint").alias("n_hit"), items.alias("items"), "n_near").select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") / F.greatest("n_words", F.lit(1)) >= min_share)).alias("contaminated"), "n_near")
