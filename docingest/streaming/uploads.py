"""Stored files ingested as their upload notifications arrive (full profile).

Notifications (``upload_events``) are delivered at least once and in no
order, so each micro-batch, in ``foreachBatch``:

1. logs the batch's **version flags** (finalized? deleted?) under
   ``versions_log/batch_id=N``, partitioned by a hash bucket of the document
   key like every log below (one file per bucket and batch), so a batch
   reads only its keys' buckets;
2. recomputes the **live version** of every name the batch touched from all
   flags logged so far for those names, and logs it (or its absence, after
   a delete) under ``live_log/batch_id=N``, partitioned by a hash bucket of
   the document key;
3. **decodes** live versions that no earlier batch decoded, reading their
   content from the object table, and logs the decoded rows (no content)
   under ``decoded_log/batch_id=N``, also partitioned by key bucket;
4. **recomputes** every document key the batch touched from all current
   live documents of that key (written once under ``docs_log``, as the plan
   reads them several times), with the same plan as the batch run, and
   logs the parts and catalog updates under ``parts_log`` and
   ``catalog_log``.

Each batch overwrites only its own ``batch_id=N`` folders and reads earlier
batches' folders only, so a replayed batch leaves the same state, and the
checkpoint makes a restart resume where it stopped. The current parts and
catalog are read as in :class:`~docingest.streaming.ingest.ExtractedStream`:
per key, the latest batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docingest.functions import dates as DT
from docingest.functions import names as N
from docingest.functions import parts as PF
from docingest.operators import uploads as U
from docingest.plans import stored_files as O
from docingest.sources.tables import read_table
from docingest.streaming.ingest import ExtractedStream, _has_data, only_keys

NAME_KEYS = ["bucket", "name"]
VERSION_KEYS = ["bucket", "name", "generation"]

# A batch naming at most this many new versions has its keys broadcast to the
# object table scan, so no file content is shuffled; above it, a shuffle join.
BROADCAST_VERSIONS = 200_000


class UploadStream(ExtractedStream):
    """Streaming full-profile ingestion of stored files, driven by upload notifications.

    ``tables_dir`` holds ``bucket_objects``, ``file_catalog`` and
    ``stored_parts``; ``source`` (default: its ``upload_events`` table) is
    the file or folder the notifications arrive in; ``work`` is a folder
    shared by the cluster that keeps the checkpoint and the logs.
    """

    SOURCE_TABLE = "upload_events"

    def _key_bucket(self, file_id) -> "F.Column":
        return F.pmod(F.xxhash64(file_id), F.lit(self.key_buckets)).cast("int")

    def prepared(self, rows: DataFrame) -> DataFrame:
        """Notifications are processed as they come."""
        return rows

    def valid_batches(self, touched: DataFrame) -> DataFrame:
        """``file_id, batch_id``: the last batch that touched the key."""
        return touched.groupBy("file_id").agg(F.max("batch_id").alias("batch_id"))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tag = f"batch_id={batch_id}"
        if batch.isEmpty():
            return

        # 1. version flags of this batch, logged by key bucket
        U.version_flags(batch).withColumn(
            "key_bucket", self._key_bucket(N.file_id("name"))
        ).repartition("key_bucket").write.mode("overwrite").partitionBy("key_bucket").parquet(
            f"{self._log('versions_log')}/{tag}"
        )
        logged = spark.read.parquet(f"{self._log('versions_log')}/{tag}")
        touched_names = logged.select(*NAME_KEYS).distinct()
        name_buckets = [r[0] for r in logged.select("key_bucket").distinct().collect()]

        # 2. live version of every touched name, from all flags logged so far
        flags = spark.read.parquet(self._log("versions_log")).where(
            (F.col("batch_id") <= batch_id) & F.col("key_bucket").isin(name_buckets)
        )
        flags = flags.join(touched_names, NAME_KEYS, "left_semi").drop("batch_id", "key_bucket")
        live = U.live_versions(U.version_flags(flags))
        state = touched_names.join(live.select(*VERSION_KEYS), NAME_KEYS, "left").withColumn(
            "file_id", N.file_id("name")
        ).withColumn("key_bucket", self._key_bucket(F.col("file_id")))
        state.repartition("key_bucket").write.mode("overwrite").partitionBy("key_bucket").parquet(
            f"{self._log('live_log')}/{tag}"
        )
        state = spark.read.parquet(f"{self._log('live_log')}/{tag}")

        # 3. decode live versions no earlier batch decoded; decoded rows are
        # logged by key bucket, so later batches read only their keys' buckets
        touched = state.select("file_id", "key_bucket").distinct()
        buckets = [r[0] for r in touched.select("key_bucket").distinct().collect()]
        uploaded = read_table(spark, self.tables_dir, "bucket_objects")
        new = state.where(F.col("generation").isNotNull()).select(*VERSION_KEYS)
        decoded_schema = O.decode_files(uploaded.limit(0), "full", materialize=False).withColumn(
            "key_bucket", F.lit(0)
        ).withColumn("batch_id", F.lit(0)).schema
        if _has_data(spark, self._log("decoded_log")):
            # An explicit schema reads the log even if no batch has written rows yet.
            done = spark.read.schema(decoded_schema).parquet(self._log("decoded_log")).where(
                (F.col("batch_id") < batch_id) & F.col("key_bucket").isin(buckets)
            )
            new = new.join(done.select(*VERSION_KEYS), VERSION_KEYS, "left_anti")
        n_new = new.count()
        keys = F.broadcast(new) if n_new <= BROADCAST_VERSIONS else new
        files = uploaded.join(keys, VERSION_KEYS, "left_semi")
        decoded = O.decode_files(files, "full", materialize=False).withColumn(
            "key_bucket", self._key_bucket(N.file_id("name"))
        )
        decoded.repartition("key_bucket").write.mode("overwrite").partitionBy("key_bucket").parquet(
            f"{self._log('decoded_log')}/{tag}"
        )

        # 4. recompute every touched key from its current live documents
        live_all = (
            spark.read.parquet(self._log("live_log"))
            .where((F.col("batch_id") <= batch_id) & F.col("key_bucket").isin(buckets))
            .join(touched.select("file_id"), "file_id", "left_semi")
        )
        latest = live_all.groupBy(*NAME_KEYS).agg(
            F.max_by(F.struct("generation", "file_id"), "batch_id").alias("_v")
        ).select(*NAME_KEYS, F.col("_v.generation").alias("generation"))
        current = latest.where(F.col("generation").isNotNull())
        # The plan reads the key's documents several times: write them once.
        uploaded.drop("content").join(current, VERSION_KEYS).write.mode("overwrite").parquet(
            f"{self._log('docs_log')}/{tag}"
        )
        docs = spark.read.parquet(f"{self._log('docs_log')}/{tag}")
        all_decoded = spark.read.schema(decoded_schema).parquet(self._log("decoded_log")).where(
            (F.col("batch_id") <= batch_id) & F.col("key_bucket").isin(buckets)
        ).drop("batch_id", "key_bucket").join(docs.select("object_id"), "object_id", "left_semi")
        catalog = only_keys(read_table(spark, self.tables_dir, "file_catalog"),
                            touched.select(F.col("file_id").alias("FileID")), ["FileID"])
        plan = O.plan_stored_files(docs, catalog, all_decoded, "full", self.max_bytes, self.boundary)
        day = DT.resolve_run_date(spark, self.run_date)
        touched.select("file_id").write.mode("overwrite").parquet(f"{self._log('touched_log')}/{tag}")
        plan.parts.withColumn("file_id", F.col("DocumentID")).write.mode("overwrite").parquet(
            f"{self._log('parts_log')}/{tag}"
        )
        plan.catalog_updates.withColumn("POCCreateDate", DT.processing_date(day)).write.mode(
            "overwrite"
        ).parquet(f"{self._log('catalog_log')}/{tag}")


def batch_equivalent(spark, tables_dir: str, max_bytes: int = PF.DEFAULT_MAX_BYTES) -> O.StoredFilesPlan:
    """The full-profile batch plan over the live version of every uploaded name.

    This is what the stream's state equals once it has read every
    notification: the manifest of live versions replaces "the greatest
    generation stored".
    """
    uploaded = read_table(spark, tables_dir, "bucket_objects")
    manifest = U.pending_uploads(read_table(spark, tables_dir, "upload_events"))
    live = uploaded.join(manifest.select(*VERSION_KEYS), VERSION_KEYS, "left_semi")
    decoded = O.decode_files(live, "full")
    return O.plan_stored_files(live, read_table(spark, tables_dir, "file_catalog"), decoded, "full",
                          max_bytes)
