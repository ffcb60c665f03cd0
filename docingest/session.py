"""Session settings and the shared working folder of a run."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that suit the ingestion at any scale: adaptive execution re-plans
# joins and partition counts from runtime sizes, and splits skewed partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Files are decoded a batch at a time; small batches bound a task's memory
    # however large the files are (a batch also stops at maxBytesPerBatch).
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    # A union of inputs partitioned alike reports no partitioning of its own:
    # with adaptive execution the reported one can disagree with the actual
    # partition counts of its children, and a join over it then fails.
    "spark.sql.unionOutputPartitioning": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "docingest", **conf) -> SparkSession:
    """Create or reuse a session with the ingestion's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh folder is made and registered
    so that local runs work too; on a cluster the setting is required, since a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="docingest-checkpoint-")
    sc.setCheckpointDir(local)
    return local


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain local path; other paths unchanged."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint folder for one run's outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex}"


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, n_bytes: int = 4 << 20) -> Iterator[None]:
    """Jobs that run meanwhile pass rows to Python workers about ``n_bytes`` at a time.

    A worker holds up to two batches, and the executor one more for each worker, so the size of a batch and not that
    of the table decides how much memory they need.
    """
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, str(n_bytes))
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Operators that run Python on the executors (Arrow batch functions, file
    sinks) call this once per session: the package is zipped on the driver
    and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import os
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="docingest-pkg-")
    archive = os.path.join(out_dir, "docingest.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
