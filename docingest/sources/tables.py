"""Readers for the tables the ingestion consumes and produces.

Every table is read with an explicit schema so that a job never depends on
schema inference, and callers select only the columns they need: the
Parquet scan then reads just those columns and receives the filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column layouts of the input and output tables.
SCHEMAS = {
    "bucket_objects": (
        "object_id bigint, bucket string, name string, generation bigint, content binary, "
        "size bigint, content_type string, modification_time timestamp, destination string"
    ),
    "upload_events": (
        "event_id bigint, event_type string, bucket string, name string, generation bigint, "
        "size bigint, event_time timestamp, publish_time timestamp"
    ),
    "extracted_pages": (
        "bucket string, name string, page_number int, page_text string, "
        "source_modified timestamp, extracted_at timestamp"
    ),
    "pdf_info": "bucket string, name string, info_key string, info_value string",
    "file_catalog": (
        "FileID string, CaseID bigint, DocumentTypeID bigint, Path string, "
        "POCCreateDate date, CharsCount bigint"
    ),
    "stored_parts": (
        "part_key string, Path string, CaseID bigint, DocumentID string, CharsCount bigint, "
        "DocumentTypeID bigint, FileID string, Parts int, text string"
    ),
}

PART_COLUMNS = [
    "part_key",
    "Path",
    "CaseID",
    "DocumentID",
    "CharsCount",
    "DocumentTypeID",
    "FileID",
    "Parts",
    "text",
]

CATALOG_COLUMNS = ["FileID", "CaseID", "DocumentTypeID", "Path", "POCCreateDate", "CharsCount"]


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table: ``{tables_dir}/{name}.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def shared_path(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme; without one it lies on the cluster's default file system, as Spark reads it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(hadoop).toString()


def folder_names(spark: SparkSession, path: str) -> list[str] | None:
    """Names directly below a folder; null for a file or nothing. Errors of the file system are raised."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(hadoop) or not files.getFileStatus(hadoop).isDirectory():
        return None
    return [entry.getPath().getName() for entry in files.listStatus(hadoop)]
