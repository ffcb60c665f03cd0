"""Reading stored files whole, as rows.

A *bucket* is any filesystem root that ``pyarrow.fs`` can open (a local
folder, HDFS, an object store). Files are read on the executors, in Arrow
batches, so file content never passes through the driver.

* :func:`fetch_documents` reads the files named by a manifest
  ``(bucket, name)``; every row comes back, with an ``error`` instead of
  content when the read fails.
* :func:`scan_documents` finds and reads every file under a root.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from fnmatch import fnmatch
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docingest.session import checkpoint_dir, local_path, ship_package
from docingest.sources.tables import shared_path

# A worker passes on the files it has read or decoded once they hold this many bytes.
BYTES_AT_ONCE = 4 << 20
FETCH_SCHEMA = "bucket string, name string, content binary, error string"


def _open_root(root: str):
    from pyarrow import fs

    root = re.sub("^s3[an]://", "s3://", local_path(root))
    if "://" in root:
        return fs.FileSystem.from_uri(root)
    return fs.LocalFileSystem(), root


def object_path(base: str, bucket: str, name: str) -> str:
    """Where ``name`` of ``bucket`` lives below ``base``."""
    return f"{base.rstrip('/')}/{bucket}/{name}" if bucket else f"{base.rstrip('/')}/{name}"


def _fetch_batches(base: str, max_bytes: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _open_root(base)
        for batch in batches:
            buckets = batch.column("bucket").to_pylist()
            names = batch.column("name").to_pylist()
            contents, errors, begin, held = [], [], 0, 0
            for end, (b, n) in enumerate(zip(buckets, names), 1):
                try:
                    path = object_path(root, b or "", n)
                    info = filesystem.get_file_info(path)
                    if max_bytes is not None and info.size is not None and info.size > max_bytes:
                        raise ValueError(f"file larger than {max_bytes} bytes")
                    with filesystem.open_input_stream(path) as f:
                        contents.append(f.read())
                    errors.append(None)
                except Exception as exc:  # a bad file becomes a reject row, not a failed job
                    contents.append(None)
                    errors.append(f"read_failed: {type(exc).__name__}: {exc}")
                held += len(contents[-1] or b"")
                if held < BYTES_AT_ONCE and end < len(names):
                    continue
                rows = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("bucket"), rows.column("name"),
                     pa.array(contents, pa.binary()), pa.array(errors, pa.string())],
                    names=["bucket", "name", "content", "error"],
                )
                contents, errors, begin, held = [], [], end, 0
    return run


def fetch_documents(manifest: DataFrame, base: str, max_bytes: int | None = None) -> DataFrame:
    """Read the files a manifest names: ``bucket, name, content, error``.

    ``base`` is the root that holds one folder per bucket. Reads run on the
    executors; a failed read gives ``error`` and null ``content``.
    """
    ship_package(manifest.sparkSession)
    m = manifest.select(F.col("bucket").cast("string"), F.col("name").cast("string"))
    return m.mapInArrow(_fetch_batches(shared_path(manifest.sparkSession, base), max_bytes), FETCH_SCHEMA)


LISTING = "name string, is_folder boolean, size bigint, modification_time timestamp"
SCANNED = "name string, content binary, size bigint, modification_time timestamp"
BYTES_PER_TASK = 128 << 20


def _list(base: str, glob: str | None):
    """List what lies right below each folder, in batches of rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        filesystem, root = _open_root(base)
        for batch in batches:
            for folder in batch.column("name").to_pylist():
                path = object_path(root, "", folder) if folder else root
                if filesystem.get_file_info(path).type != fs.FileType.Directory:
                    continue
                found = [i for i in filesystem.get_file_info(fs.FileSelector(path))
                         if i.type == fs.FileType.Directory or glob is None or fnmatch(i.base_name, glob)]
                for at in range(0, len(found), 10_000):
                    part = found[at:at + 10_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([i.path[len(root.rstrip("/")) + 1:] for i in part], pa.string()),
                         pa.array([i.type == fs.FileType.Directory for i in part], pa.bool_()),
                         pa.array([i.size for i in part], pa.int64()), pa.array([i.mtime for i in part], pa.timestamp("us", "UTC"))],
                        names=["name", "is_folder", "size", "modification_time"])
    return run


def list_documents(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file below ``root``: ``name`` (path below the root), ``size`` and ``modification_time``.

    Folders are listed level by level on the executors, each folder by one task, and the names stay in the
    cluster's checkpoint folder; the driver only learns whether there is a further level.
    """
    ship_package(spark)
    checkpoint_dir(spark)
    root, files = shared_path(spark, root), []
    folders = spark.createDataFrame([("",)], "name string")
    while not folders.isEmpty():
        listed = folders.mapInArrow(_list(root, glob), LISTING).checkpoint(eager=True)
        files.append(listed.where("not is_folder").drop("is_folder"))
        folders = listed.where("is_folder").select("name").repartition(spark.sparkContext.defaultParallelism)
    return reduce(DataFrame.unionByName, files)


def _scan(base: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _open_root(base)
        for batch in batches:
            for i, name in enumerate(batch.column("name").to_pylist()):
                with filesystem.open_input_stream(object_path(root, "", name)) as f:
                    content = f.read()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("name")[i:i + 1], pa.array([content], pa.binary()), pa.array([len(content)], pa.int64()),
                     batch.column("modification_time")[i:i + 1]],
                    names=["name", "content", "size", "modification_time"])
    return run


def scan_documents(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file below ``root``: ``name`` (path below the root), ``content``, size and time.

    Empty files and names that start with ``_`` or ``.`` are included. Files are found by :func:`list_documents` and dealt out
    by their number and size, so neither a flat folder nor a deep one falls to one task.
    """
    files = list_documents(spark, root, glob)
    n_files, n_bytes = files.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    tasks = max(min(n_files, 4 * spark.sparkContext.defaultParallelism), n_bytes // BYTES_PER_TASK, 1)
    dealt = files.select("name", "modification_time").repartition(tasks)
    return dealt.mapInArrow(_scan(shared_path(spark, root)), SCANNED)


def read_files(spark: SparkSession, root: str, paths: DataFrame) -> DataFrame:
    """Read back files written under ``root``: ``path, content, n_bytes``, and ``error`` for those that are not there."""
    manifest = paths.select(F.lit("").alias("bucket"), F.col("path").alias("name"))
    got = fetch_documents(manifest, root)
    return got.select(
        F.col("name").alias("path"), "content", F.length("content").cast("bigint").alias("n_bytes"), "error"
    )


def as_stored_files(files: DataFrame, bucket: str, destination: str | None = None) -> DataFrame:
    """Files read from a folder, shaped as the stored-object table the plans take.

    ``files`` is :func:`scan_documents` (or :func:`fetch_documents` with a
    ``modification_time``) output. Each file is one version: ``object_id``
    is a hash of bucket and name, ``generation`` the modification time in
    microseconds, and ``destination`` the given value for every file.
    """
    mtime = F.col("modification_time")
    return files.select(
        F.xxhash64(F.lit(bucket), F.col("name")).alias("object_id"),
        F.lit(bucket).alias("bucket"),
        "name",
        F.unix_micros(mtime.cast("timestamp")).alias("generation"),
        "content",
        F.length("content").cast("bigint").alias("size"),
        F.lit(None).cast("string").alias("content_type"),
        mtime.cast("timestamp").alias("modification_time"),
        F.lit(destination).cast("string").alias("destination"),
    )
