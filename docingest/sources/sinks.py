"""Writing ingestion outputs.

Tasks can be retried and executors lost, so every sink is idempotent:

* files are written under their final name through a temporary name in the
  same folder and renamed, so a reader never sees a half-written file and a
  retried task simply replaces it;
* tables (parts, catalogs) are never updated in place: the new version is
  written as a whole to a new location, and the caller switches to it.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docingest.session import ship_package, small_batches
from docingest.sources.files import _open_root, read_files
from docingest.sources.tables import shared_path

__all__ = ["check_paths", "fits_names", "read_files", "safe_relative_path", "write_files", "write_pieces",
           "write_table", "write_text_files"]

_WRITTEN = pa.schema([("path", pa.string()), ("n_bytes", pa.int64()), ("sha256", pa.string())])


def safe_relative_path(path) -> Column:
    """True for a relative path that stays below its root.

    Refused: null or empty paths, absolute paths, ``.``/``..`` segments,
    empty segments and backslashes.
    """
    p = F.col(path) if isinstance(path, str) else path
    return F.coalesce(
        (p != "")
        & ~p.startswith("/")
        & ~p.contains("\\")
        & ~F.regexp_like(p, F.lit(r"(^|/)\.{1,2}(/|$)"))
        & ~p.contains("//")
        & ~p.endswith("/"),
        F.lit(False),
    )


def fits_names(path) -> Column:
    """True if every segment of ``path`` has at most 255 bytes, the most that file systems store."""
    p = F.col(path) if isinstance(path, str) else path
    return F.forall(F.split(p, "/"), lambda name: F.octet_length(name) <= 255)


def check_paths(files: DataFrame, path_col: str = "path") -> None:
    """Fail before writing anything if a path would escape the output root."""
    bad = files.where(~safe_relative_path(path_col)).select(path_col).limit(5).collect()
    if bad:
        raise ValueError(f"refusing output names outside the root: {[r[0] for r in bad]}")


def _write_batches(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = _open_root(root)
        made_dirs = set()
        for batch in batches:
            paths, contents = batch.column(0), batch.column(1)
            for rel, data in zip(paths.to_pylist(), contents):
                target = posixpath.join(base, rel)
                folder = posixpath.dirname(target)
                if folder not in made_dirs:
                    filesystem.create_dir(folder, recursive=True)
                    made_dirs.add(folder)
                tmp = posixpath.join(folder, f".{uuid.uuid4().hex}.tmp")
                try:
                    with filesystem.open_output_stream(tmp) as out:
                        if data.is_valid:
                            out.write(data.as_buffer())
                    filesystem.move(tmp, target)
                except BaseException:
                    try:
                        filesystem.delete_file(tmp)
                    except Exception:
                        pass
                    raise
            yield pa.RecordBatch.from_arrays([paths], names=["path"])
    return run


def write_file_batches(files: DataFrame, root: str, make=None) -> None:
    """Write one file per row of ``path, content`` under ``root``, in one pass over ``files``.

    With ``make``, rows of any kind become files: it turns their Arrow batches into batches of ``path, content``, in
    the worker that writes them. The paths must be known to be safe; :func:`write_files` checks them first.
    """
    ship_package(files.sparkSession)
    write = _write_batches(shared_path(files.sparkSession, root))
    run = (lambda batches: write(make(batches))) if make else write
    with small_batches(files.sparkSession):
        files.mapInArrow(run, "path string").write.format("noop").mode("overwrite").save()


def write_files(files: DataFrame, root: str, path_col: str = "path", data_col: str = "content") -> None:
    """Write one file per row under ``root``: exact relative name, bytes unchanged.

    A string column is written as UTF-8; nothing is added to the content.
    """
    check_paths(files, path_col)
    write_file_batches(
        files.select(F.col(path_col).alias("path"), F.col(data_col).cast("binary").alias("content")), root)


def write_text_files(files: DataFrame, root: str, path_col: str = "path", text_col: str = "text") -> None:
    """Write one UTF-8 text file per row (``path``, ``text``), adding no newline."""
    encoded = files.select(path_col, F.encode(F.col(text_col), "UTF-8").alias("content"))
    write_files(encoded, root, path_col, "content")


def _write_pieces(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = _open_root(root)
        path = tmp = out = None
        size, digest = 0, None

        def close():
            out.close()
            filesystem.move(tmp, posixpath.join(base, path))
            return {"path": path, "n_bytes": size, "sha256": digest.hexdigest()}

        try:
            for batch in batches:
                written = []
                for rel, piece in zip(batch.column(0).to_pylist(), batch.column(1)):
                    if rel != path:
                        if out is not None:
                            written.append(close())
                        path, size, digest = rel, 0, hashlib.sha256()
                        folder = posixpath.dirname(posixpath.join(base, rel))
                        filesystem.create_dir(folder, recursive=True)
                        tmp = posixpath.join(folder, f".{uuid.uuid4().hex}.tmp")
                        out = filesystem.open_output_stream(tmp)
                    if piece.is_valid:
                        data = piece.as_buffer()
                        out.write(data)
                        digest.update(data)
                        size += data.size
                yield pa.RecordBatch.from_pylist(written, schema=_WRITTEN)
            if out is not None:
                yield pa.RecordBatch.from_pylist([close()], schema=_WRITTEN)
        except BaseException:
            if out is not None and not out.closed:
                out.close()
                filesystem.delete_file(tmp)
            raise
    return run


def write_pieces(pieces: DataFrame, root: str, order: list[str], report: str) -> str:
    """Write text files given in pieces (``path, piece``) under ``root``, each file's pieces in the order of ``order``.

    The pieces of a file are sorted by Spark and streamed into it, so a task holds one batch of pieces however large the
    file is. The table ``report`` gets a row for each file: ``path, n_bytes, sha256``; its location is returned. An
    unsafe path fails the job.
    """
    ship_package(pieces.sparkSession)
    path = F.when(safe_relative_path("path"), F.col("path")).otherwise(
        F.raise_error(F.concat(F.lit("refusing an output name outside the root: "), F.coalesce("path", F.lit("null")))))
    ordered = pieces.repartition("path").sortWithinPartitions("path", *order).select(path.alias("path"), "piece")
    written = ordered.mapInArrow(_write_pieces(shared_path(pieces.sparkSession, root)), "path string, n_bytes bigint, sha256 string")
    return write_table(written, report)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a whole table version to a new location and return it.

    The location must not hold an older version that ``df`` still reads;
    writing with ``overwrite`` keeps a retried write idempotent.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
