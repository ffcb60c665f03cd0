"""The named jobs of this package: each applies one operator to a whole table of ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docingest.llm import contamination, language, neighbours, packing, phrases, simhash, substrings, token_counts, token_files, toxicity, url_reputation
from docingest.llm.common import read
from docingest.llm.tokens import tokenizer_path

END_ID = 2
SEQUENCE = 1024
TOKEN_LIMIT = 2048
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def fold(parts: int) -> Column:
    """A document's fold: the checksum of its id, written as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links (equal label, cosine 0.93 or more), its connected group, and whether it is kept."""
    return neighbours.near_vectors(read(spark, tables_dir, "embeddings"), threshold=0.93)


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's bytes in strings of 50 that an earlier document holds, and the hash of what is left."""
    return phrases.remove_repeats(read(spark, tables_dir, "documents"), window=50, digest=True)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words that also stand in an earlier window of 20 words, and the hash of what is left."""
    return substrings.remove_repeats(read(spark, tables_dir, "documents"), window=20, digest=True)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words that repeat a benchmark item for 13 words, and whether they make up a twentieth of it."""
    return contamination.decontaminate(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), length=13, min_share=0.05)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, rule and verdict: allow or block."""
    return url_reputation.judge_pages(read(spark, tables_dir, "pages"), URL_RULES)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint over four-word shingles and its group of near duplicates (4 bits)."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle=4, max_bits=4)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces, packed into as few sequences of 1,024 ids as the search finds."""
    docs = read(spark, tables_dir, "documents")
    return packing.pack(packing.pieces(docs, tokenizer_path(), END_ID, SEQUENCE), SEQUENCE)


def token_files_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids, written to compact files and checked by reading those back."""
    return token_files.token_file_digest(read(spark, tables_dir, "documents"), tokenizer_path(), END_ID)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from four of five folds of the labels; the fifth is held out."""
    docs = read(spark, tables_dir, "documents")
    model = toxicity.train(docs, read(spark, tables_dir, "labels"), fold(5) != 0)
    return toxicity.score(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from three of four folds; the one numbered 2 is held out."""
    docs = read(spark, tables_dir, "documents")
    model = language.train(docs, fold(4) != 2)
    return language.identify(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "n_changes")


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, and whether it has more than 2,048."""
    return token_counts.count_tokens(read(spark, tables_dir, "documents"), tokenizer_path(name="word_bpe_49k.json"), TOKEN_LIMIT)
