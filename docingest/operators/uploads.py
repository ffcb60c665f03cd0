"""Manifest of files to ingest from upload notifications.

Notifications arrive at least once and in no order; a delete can arrive
before the upload it undoes. Per ``(bucket, name)`` the live version is the
greatest generation that was finalized, unless that same generation was also
deleted.

The computation is two order-free, idempotent aggregations: events are first
reduced to one row per object version (was it finalized, was it deleted),
then versions to the latest finalized one per name. Redelivered messages
need no deduplication, both steps combine partially before shuffling, and
version rows from separate batches of a stream can be merged by running the
same first step again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docingest.functions import names as N

FINALIZE = "OBJECT_FINALIZE"
DELETE = "OBJECT_DELETE"

NAME_KEYS = ["bucket", "name"]
VERSION_KEYS = ["bucket", "name", "generation"]


def version_flags(events: DataFrame) -> DataFrame:
    """One row per object version: its finalize event (size, time) and whether it was deleted.

    Also accepts its own output, so flags of separate batches merge.
    """
    if "finalized" in events.columns:
        fin = F.col("finalized")
        deleted = F.col("deleted")
    else:
        kind = F.col("event_type")
        fin = F.when(kind == FINALIZE, F.struct("size", "event_time"))
        deleted = kind == DELETE
    return events.groupBy(*VERSION_KEYS).agg(
        F.max(fin).alias("finalized"), F.max(deleted).alias("deleted")
    )


def live_versions(flags: DataFrame) -> DataFrame:
    """Per name, the greatest finalized generation, kept unless it was deleted."""
    fin = F.col("finalized")
    latest = flags.where(fin.isNotNull()).groupBy(*NAME_KEYS).agg(
        F.max(F.struct("generation", "deleted", "finalized")).alias("v")
    )
    return latest.where(~F.col("v.deleted")).select(
        *NAME_KEYS,
        F.col("v.generation").alias("generation"),
        F.col("v.finalized.size").alias("size"),
        F.col("v.finalized.event_time").alias("uploaded_at"),
    )


def pending_uploads(events: DataFrame) -> DataFrame:
    """Live latest version of each name: ``bucket, name, generation, size, uploaded_at``."""
    return live_versions(version_flags(events))


def deleted_documents(events: DataFrame) -> DataFrame:
    """Documents whose uploaded files were all deleted: ``file_id, n_files, deleted_at``.

    Only supported files count. A file is deleted when its last uploaded generation was, so an upload after a deletion
    keeps its document. ``deleted_at`` is the time of the last of these deletions.
    """
    kind = F.col("event_type")
    versions = events.where(N.is_supported("name")).groupBy(*VERSION_KEYS).agg(
        F.max(kind == FINALIZE).alias("uploaded"), F.max(F.when(kind == DELETE, F.col("event_time"))).alias("deleted_at"))
    files = versions.where("uploaded").groupBy(*NAME_KEYS).agg(F.max(F.struct("generation", "deleted_at")).alias("v"))
    return files.groupBy(N.file_id("name").alias("file_id")).agg(
        F.count("*").alias("n_files"), F.count("v.deleted_at").alias("n_deleted"), F.max("v.deleted_at").alias("deleted_at"),
    ).where("n_files = n_deleted").drop("n_deleted")


def _utc_day(time: str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / F.lit(86_400)).cast("int"))


def storage_history(events: DataFrame) -> DataFrame:
    """Files and bytes each bucket held at the end of every day: ``bucket, day, n_files, n_bytes``.

    A version is held from the day of its upload until it is deleted or a greater generation of the same name arrives.
    Days run from the first event of the table to the last, for every bucket, also where it holds nothing.

    Versions are first reduced to the greatest one per name and day. The windows then run over days, not events, so a
    name or a bucket with a large share of the events is no larger a group than any other.
    """
    kind = F.col("event_type")
    day = _utc_day("event_time")
    versions = events.groupBy(*VERSION_KEYS).agg(
        F.min(F.when(kind == FINALIZE, day)).alias("day"), F.min(F.when(kind == DELETE, day)).alias("deleted"),
        F.max(F.when(kind == FINALIZE, F.col("size"))).alias("size"))
    daily = versions.where(F.col("day").isNotNull()).groupBy(*NAME_KEYS, "day").agg(
        F.max(F.struct("generation", "deleted", "size")).alias("v"))
    by_day = Window.partitionBy(*NAME_KEYS).orderBy("day")
    earlier = F.max("v.generation").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    # An older generation that arrives late never becomes the current one.
    current = daily.withColumn("earlier", earlier).where("earlier IS NULL OR v.generation > earlier")
    held = current.withColumn("until", F.least("v.deleted", F.lead("day").over(by_day))).where("until IS NULL OR until > day")
    changes = held.select("bucket", F.explode(F.array(
        F.struct("day", F.lit(1).alias("files"), F.col("v.size").alias("bytes")),
        F.struct(F.col("until").alias("day"), F.lit(-1).alias("files"), (-F.col("v.size")).alias("bytes")),
    )).alias("c")).where("c.day IS NOT NULL").groupBy("bucket", "c.day").agg(F.sum("c.files").alias("files"), F.sum("c.bytes").alias("bytes"))
    span = events.select(F.sequence(F.min(day), F.max(day))).scalar()
    calendar = events.select("bucket").distinct().select("bucket", F.explode(span).alias("day"))
    so_far = Window.partitionBy("bucket").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(changes, ["bucket", "day"], "left").select(
        "bucket", "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(f"n_{c}") for c in ("files", "bytes")])
