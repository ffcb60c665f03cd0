"""The flagship ingestion as a restartable Structured Streaming query.

Decoded page rows arrive as files. A state store keeps the pages of every
document (``bucket, name``) seen so far, so a micro-batch gets the whole
documents that it touches from their own state and reads nothing else of
what came before. Each batch, in ``foreachBatch``, then:

1. **cuts** the touched documents whole, never from a prefix;
2. **upserts** the parts by writing them under ``parts_log/batch_id=N``,
   with the documents they belong to under ``touched_log/batch_id=N``;
3. **updates the catalog last**, under ``catalog_log/batch_id=N``.

State is versioned by batch and every write of batch ``N`` overwrites its own
``batch_id=N`` folder, so a batch replayed after a failure (foreachBatch is
at-least-once) leaves the same state; the checkpoint makes a restart resume
where it stopped. The current tables are read by merging the logs: of the
documents that share a key, the latest modified one counts, from the last
batch that cut it (:meth:`ExtractedStream.current_parts`), and
:meth:`ExtractedStream.compact` writes them out as plain tables.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from docingest.functions import dates as DT
from docingest.functions import parts as PF
from docingest.operators import catalog as C
from docingest.operators import stored_parts as SP
from docingest.plans import ingest as I
from docingest.session import checkpoint_dir, ship_package
from docingest.sources.tables import PART_COLUMNS, SCHEMAS, folder_names, read_table, table_path

KEY_BUCKETS = 64
# Of the documents that share a key, the one with the greatest values counts.
VERSION = ["source_modified", "name", "bucket"]


def file_source(spark: SparkSession, path: str, schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming Parquet source over a folder, or over one file of a folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if folder_names(spark, path) is None:
        folder, base = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", base).parquet(folder)
    return reader.parquet(path)


def _has_data(spark: SparkSession, path: str) -> bool:
    return any(name.startswith("batch_id=") for name in folder_names(spark, path) or ())


# A batch touching at most this many keys has them broadcast to the static
# tables it reads, which are then filtered where they are scanned.
BROADCAST_KEYS = 200_000


def only_keys(table: DataFrame, keys: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``table`` whose ``cols`` are among ``keys``.

    The keys are broadcast when a count shows they are few, so a large static
    table is filtered as it is read rather than shuffled for every batch.
    """
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return table.join(keys, cols, "left_semi")


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BODY = -1  # stands for the missing page number of a body row, as state keys are not null


class WholeDocuments(StatefulProcessor):
    """Keeps each document's pages and gives out all of them whenever some arrive.

    A page that arrives again replaces itself. The modification time is the
    latest of all rows seen, as in a batch run over them.
    """

    ROWS_AT_ONCE = 256
    # The columns that the batches read; when a page was extracted is kept in state alone.
    OUTPUT = "bucket string, name string, page_number int, page_text string, source_modified timestamp"

    def init(self, handle) -> None:
        self.pages = handle.getMapState("pages", "page_number int", "page_text string, extracted_at timestamp")
        self.modified = handle.getValueState("modified", "source_modified timestamp")

    def handleInputRows(self, key, rows, timerValues):
        import pandas as pd

        known = self.modified.get()
        latest = known[0] if known else None
        arrived, n_frames = {}, 0
        for frame in rows:
            numbers = (BODY if pd.isna(number) else int(number) for number in frame["page_number"])
            texts = (None if pd.isna(text) else text for text in frame["page_text"])
            arrived = dict(zip(numbers, zip(texts, frame["extracted_at"])))
            for number, page in arrived.items():
                self.pages.updateValue((number,), page)
            newest = frame["source_modified"].max().to_pydatetime()
            latest = newest if latest is None else max(latest, newest)
            n_frames += 1
        self.modified.update((latest,))
        if known is None and n_frames == 1:
            # A new document that came in one piece need not be read back from the store.
            yield self._frame(key, [(number, text) for number, (text, _) in arrived.items()], latest)
            return
        waiting = []
        for (number,), (text, _) in self.pages.iterator():
            waiting.append((number, text))
            if len(waiting) == self.ROWS_AT_ONCE:
                yield self._frame(key, waiting, latest)
                waiting = []
        if waiting:
            yield self._frame(key, waiting, latest)

    @staticmethod
    def _frame(key: tuple, pages: list, modified: _dt.datetime):
        import pandas as pd

        bucket, name = key
        numbers = pd.array([None if number == BODY else number for number, _ in pages], "Int32")
        return pd.DataFrame({"bucket": bucket, "name": name, "page_number": numbers,
                             "page_text": pd.Series([text for _, text in pages], dtype=object), "source_modified": modified})

    def close(self) -> None:
        pass


class ExtractedStream:
    """Streaming ingestion of decoded page rows into parts and catalog updates.

    ``tables_dir`` holds ``pdf_info``, ``file_catalog`` and ``stored_parts``;
    ``source`` (default: the ``extracted_pages`` table of ``tables_dir``) is
    the file or folder the page rows arrive in; ``work`` is a folder shared by
    the cluster that keeps the checkpoint and the logs.
    """

    # Table whose rows the stream reads.
    SOURCE_TABLE = "extracted_pages"

    def __init__(self, spark: SparkSession, tables_dir: str, work: str,
                 max_bytes: int = PF.DEFAULT_MAX_BYTES, boundary: str = "drop",
                 run_date: _dt.date | str | None = None, source: str | None = None,
                 max_files_per_trigger: int | None = None, key_buckets: int = KEY_BUCKETS,
                 materialize: bool = True):
        self.spark = spark
        self.tables_dir = tables_dir
        self.work = work.rstrip("/")
        self.max_bytes = max_bytes
        self.boundary = boundary
        self.run_date = run_date
        self.source = source or table_path(tables_dir, self.SOURCE_TABLE)
        self.max_files_per_trigger = max_files_per_trigger
        self.key_buckets = key_buckets
        # Checkpoint each batch's counted documents once (see
        # plans.ingest.plan_parts); the parts and the catalog updates of a
        # batch then do not each recompute them.
        self.materialize = materialize

    # ------------------------------------------------------------------ layout
    @property
    def checkpoint(self) -> str:
        return f"{self.work}/checkpoint"

    def _log(self, name: str) -> str:
        return f"{self.work}/{name}"

    # ------------------------------------------------------------------ batch
    def prepared(self, rows: DataFrame) -> DataFrame:
        """What the batches consist of: all pages of every document that new rows belong to."""
        ship_package(self.spark)
        return rows.groupBy("bucket", "name").transformWithStateInPandas(
            WholeDocuments(), WholeDocuments.OUTPUT, "Update", "None")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Cut the touched documents, upsert their parts, then update the catalog, for one batch."""
        spark = batch.sparkSession
        # The plan reads the pages several times; the state store should be asked once.
        pages = batch.checkpoint(eager=True)
        docs = pages.select("bucket", "name").distinct()
        # Only the touched documents' catalog rows and Info entries matter to this batch.
        catalog = only_keys(read_table(spark, self.tables_dir, "file_catalog"),
                            C.with_file_id(docs).select(F.col("file_id").alias("FileID")).distinct(), ["FileID"])
        info = only_keys(read_table(spark, self.tables_dir, "pdf_info"), docs, ["bucket", "name"])
        plan = I.plan_parts(pages, info, catalog, self.max_bytes, self.boundary, materialize=self.materialize)
        day = DT.resolve_run_date(spark, self.run_date)
        plan.counted.select("file_id", *VERSION).write.mode("overwrite").parquet(
            f"{self._log('touched_log')}/batch_id={batch_id}"
        )
        plan.parts.withColumn("file_id", F.col("DocumentID")).write.mode("overwrite").parquet(
            f"{self._log('parts_log')}/batch_id={batch_id}"
        )
        plan.catalog_updates.withColumn("POCCreateDate", DT.processing_date(day)).write.mode(
            "overwrite"
        ).parquet(f"{self._log('catalog_log')}/batch_id={batch_id}")

    # ------------------------------------------------------------------ query
    def start(self, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        """Start the streaming query with its checkpoint."""
        checkpoint_dir(self.spark)
        src = file_source(self.spark, self.source, SCHEMAS[self.SOURCE_TABLE],
                          self.max_files_per_trigger)
        writer = self.prepared(src).writeStream.outputMode("update").foreachBatch(self.process_batch).option(
            "checkpointLocation", self.checkpoint
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        # The query keeps the settings it starts with; the session gets its own back.
        before = self.spark.conf.get(STATE_STORE)
        self.spark.conf.set(STATE_STORE, ROCKSDB)
        try:
            return writer.start()
        finally:
            self.spark.conf.set(STATE_STORE, before)

    def run_available(self) -> None:
        """Process everything available now, then stop."""
        self.start(available_now=True).awaitTermination()

    # ------------------------------------------------------------------ state
    def valid_batches(self, touched: DataFrame) -> DataFrame:
        """``file_id, batch_id``: the last batch that cut the document which counts for the key."""
        latest = touched.groupBy("file_id").agg(F.max(F.struct(*VERSION, "batch_id")).alias("v"))
        return latest.select("file_id", "v.batch_id")

    def _latest(self, log: str) -> DataFrame:
        """Rows of a log from the batch that is valid for their key."""
        valid = self.valid_batches(self.spark.read.parquet(self._log("touched_log")))
        return self.spark.read.parquet(self._log(log)).join(valid, ["file_id", "batch_id"])

    def current_parts(self) -> DataFrame:
        """Parts produced by the stream so far, per key from its latest batch."""
        cols = ["part_key", "part_number"] + PART_COLUMNS[1:]
        if not _has_data(self.spark, self._log("parts_log")):
            schema = "part_key string, part_number int, " + ", ".join(
                s for s in SCHEMAS["stored_parts"].split(", ") if not s.startswith("part_key ")
            )
            return self.spark.createDataFrame([], schema)
        return self._latest("parts_log").select(*cols)

    def current_stored_parts(self) -> DataFrame:
        """The part table: earlier records with the stream's parts upserted by key."""
        stored = read_table(self.spark, self.tables_dir, "stored_parts")
        return SP.upsert_parts(stored, self.current_parts().drop("part_number"))

    def current_catalog(self) -> DataFrame:
        """The catalog with the stream's updates applied, latest per key."""
        catalog = read_table(self.spark, self.tables_dir, "file_catalog")
        if not _has_data(self.spark, self._log("catalog_log")):
            return catalog
        updates = self._latest("catalog_log")
        return C.apply_updates(catalog, updates, None, set_chars=True)

    def compact(self, out_dir: str) -> dict[str, str]:
        """Write the current part table and catalog as plain tables under ``out_dir``."""
        parts = f"{out_dir.rstrip('/')}/stored_parts"
        catalog = f"{out_dir.rstrip('/')}/file_catalog"
        self.current_stored_parts().write.mode("overwrite").parquet(parts)
        self.current_catalog().write.mode("overwrite").parquet(catalog)
        return {"stored_parts": parts, "file_catalog": catalog}
