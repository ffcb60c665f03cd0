"""Versions of the part table, of which an update rewrites only the key buckets it touches.

Part records are kept in folders by a hash of their document's key. A version is a manifest: a small table naming, for every bucket,
the folder that holds its records. An update reads and rewrites the buckets of its own documents, leaves the other folders
as they are, and writes the next manifest last. A run that stops halfway leaves the version before it valid, and
readers of an older version keep seeing it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docingest.functions import parts as PF
from docingest.operators import stored_parts as SP
from docingest.sources.tables import PART_COLUMNS, SCHEMAS

BUCKETS = 256
# Records of one bucket are written by several tasks, so that one very large document does not fill a single one.
WRITERS = 8
MANIFEST = "key_bucket int, n_buckets int, folder string"


def _bucket(document: Column, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(document), F.lit(n_buckets)).cast("int")


def _document(part_key: str) -> Column:
    """The document's key, with which every part key starts."""
    return F.regexp_extract(part_key, f"(?s)^(.*){PF.PART_SEP}", 1)


def _write(parts: DataFrame, kept: list[tuple[int, int, str]], root: str, n_buckets: int) -> str:
    """Write ``parts`` by bucket into a new folder, then a manifest of these buckets and those in ``kept``."""
    spark, name = parts.sparkSession, uuid.uuid4().hex
    data, manifest = f"{root.rstrip('/')}/data-{name}", f"{root.rstrip('/')}/version-{name}"
    rows = parts.select(*PART_COLUMNS, _bucket(_document("part_key"), n_buckets).alias("key_bucket"))
    rows.repartition("key_bucket", F.pmod(F.xxhash64("part_key"), F.lit(WRITERS))).write.partitionBy("key_bucket").parquet(data)
    written = spark.read.schema("key_bucket int").parquet(data).select("key_bucket").distinct().collect()
    new = [(r[0], n_buckets, f"{data}/key_bucket={r[0]}") for r in written]
    # An empty table still has its number of buckets.
    spark.createDataFrame([*kept, *new] or [(None, n_buckets, None)], MANIFEST).coalesce(1).write.parquet(manifest)
    return manifest


def _manifest(spark: SparkSession, version: str) -> tuple[int, dict[int, str]]:
    rows = spark.read.schema(MANIFEST).parquet(version).collect()
    return rows[0]["n_buckets"], {r["key_bucket"]: r["folder"] for r in rows if r["folder"]}


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], SCHEMAS["stored_parts"])
    return spark.read.schema(SCHEMAS["stored_parts"]).parquet(*folders)


def create(parts: DataFrame, root: str, n_buckets: int = BUCKETS) -> str:
    """Write the first version of a part table below ``root``; returns the version, to be kept by the caller."""
    return _write(parts, [], root, n_buckets)


def read(spark: SparkSession, version: str) -> DataFrame:
    """All part records of a version."""
    return _read(spark, list(_manifest(spark, version)[1].values()))


def update(spark: SparkSession, version: str, root: str, batch: DataFrame | None = None, documents: DataFrame | None = None) -> str:
    """The next version: records of ``batch`` inserted or in place of those with the same key; returns it.

    All older records of ``documents`` (``DocumentID``) are removed, whether ``batch`` holds new ones or not.
    Every part key must start with its document's key, as :func:`docingest.functions.parts.part_key` makes it.
    """
    n_buckets, folders = _manifest(spark, version)
    batch = spark.createDataFrame([], SCHEMAS["stored_parts"]) if batch is None else batch
    touched = batch.select(_bucket(_document("part_key"), n_buckets).alias("b"))
    if documents is not None:
        touched = touched.union(documents.select(_bucket(F.col("DocumentID"), n_buckets)))
    buckets = {r["b"] for r in touched.distinct().collect()}  # at most n_buckets numbers
    old = _read(spark, [folder for b, folder in folders.items() if b in buckets])
    new = SP.upsert_parts(old, batch) if documents is None else SP.replace_documents(old, batch, documents)
    return _write(new, [(b, n_buckets, folder) for b, folder in folders.items() if b not in buckets], root, n_buckets)
