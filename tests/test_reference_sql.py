"""The reference SQL files, run by DuckDB, against the Spark jobs."""

from __future__ import annotations

import os

import duckdb
import pytest

import compare
from table_folders import table_dirs
from docingest import jobs
from docingest import sql as reference_sql

TABLES = ["extracted_pages", "pdf_info", "file_catalog", "stored_parts", "upload_events",
          "bucket_objects"]


def duck(tables: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con


@pytest.mark.parametrize("tables", table_dirs()[1:], ids=os.path.basename)
@pytest.mark.parametrize("job", reference_sql.names())
def test_job_matches_reference_sql(spark, job, tables):
    df = getattr(jobs, job)(spark, tables)
    rows = [r.asDict() for r in df.collect()]
    rel = duck(tables).execute(reference_sql.load(job))
    names = [c[0] for c in rel.description]
    assert names == df.columns
    want = [dict(zip(names, r)) for r in rel.fetchall()]
    msg = compare.diff(rows, want, df.columns)
    assert not msg, msg
