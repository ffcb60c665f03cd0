"""Versions of the catalog to which a run adds only its own updates.

A version is a manifest: a small table naming the folder of the whole catalog and, by number, the folders of later updates.
Reading folds the updates in: the latest one of a key counts. A run thus writes as many rows as it has documents, however large
the catalog is. Once a version has many updates, the next one starts from a newly written catalog. The manifest is
written last, so a run that stops halfway leaves the version before it valid.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docingest.sources.tables import CATALOG_COLUMNS, SCHEMAS

COMPACT_AFTER = 100
MANIFEST = "number int, folder string"
UPDATES = "number int, file_id string, Path string, POCCreateDate date, sets_chars boolean, CharsCount bigint"


def _write(spark: SparkSession, folders: list[tuple[int, str]], root: str) -> str:
    version = f"{root.rstrip('/')}/version-{uuid.uuid4().hex}"
    spark.createDataFrame(folders, MANIFEST).coalesce(1).write.parquet(version)
    return version


def _folders(spark: SparkSession, version: str) -> list[tuple[int, str]]:
    """Number and folder of the catalog (0) and its updates, at most ``COMPACT_AFTER`` of them by default."""
    return sorted(tuple(r) for r in spark.read.schema(MANIFEST).parquet(version).collect())


def _fold(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """The catalog's rows, each with what the latest update of its key says; rows stay the same in number."""
    latest = updates.groupBy("file_id").agg(
        F.max(F.struct("number", "Path", "POCCreateDate")).alias("_run"),
        F.max(F.when(F.col("sets_chars"), F.struct("number", "CharsCount"))).alias("_size"))
    joined = catalog.join(latest, F.col("FileID") == F.col("file_id"), "left")
    return joined.withColumns({
        c: F.when(F.col(by).isNotNull(), F.col(by)[c]).otherwise(F.col(c))
        for c, by in (("Path", "_run"), ("POCCreateDate", "_run"), ("CharsCount", "_size"))
    }).select(*CATALOG_COLUMNS)


def create(catalog: DataFrame, root: str) -> str:
    """Write the first version of a catalog below ``root``; returns the version, to be kept by the caller."""
    data = f"{root.rstrip('/')}/catalog-{uuid.uuid4().hex}"
    catalog.select(*CATALOG_COLUMNS).write.parquet(data)
    return _write(catalog.sparkSession, [(0, data)], root)


def read(spark: SparkSession, version: str) -> DataFrame:
    """All catalog rows of a version."""
    (_, data), *updates = _folders(spark, version)
    catalog = spark.read.schema(SCHEMAS["file_catalog"]).parquet(data)
    return _fold(catalog, spark.read.schema(UPDATES).parquet(*[folder for _, folder in updates])) if updates else catalog


def update(spark: SparkSession, version: str, root: str, updates: DataFrame, run_date: _dt.date | None,
           set_chars: bool = True, compact_after: int = COMPACT_AFTER) -> str:
    """The next version, with a run's ``updates``; returns it.

    They are those of :func:`docingest.operators.catalog.apply_updates` and have the same effect: all rows of a key change, a key
    without rows changes nothing, and nulls are stamped as they are. A version with ``compact_after`` updates
    is written anew as a whole.
    """
    folders = _folders(spark, version)
    number, data = folders[-1][0] + 1, f"{root.rstrip('/')}/updates-{uuid.uuid4().hex}"
    updates.select(
        F.lit(number).alias("number"), "file_id", "Path",
        (F.col("POCCreateDate") if run_date is None else F.lit(run_date)).cast("date").alias("POCCreateDate"),
        F.lit(set_chars).alias("sets_chars"),
        (F.col("CharsCount") if set_chars else F.lit(None)).cast("bigint").alias("CharsCount"),
    ).write.parquet(data)
    following = _write(spark, [*folders, (number, data)], root)
    return following if len(folders) < compact_after else create(read(spark, following), root)


def withdraw(spark: SparkSession, version: str, root: str, keys: DataFrame) -> str:
    """The next version, in which rows of ``keys`` (``file_id``) carry nothing that runs have stamped; returns it."""
    gone = keys.select("file_id", F.lit(None).cast("string").alias("Path"), F.lit(None).alias("POCCreateDate"), F.lit(None).alias("CharsCount"))
    return update(spark, version, root, gone.distinct(), None)
