"""Catalog versions: runs write their own updates alone, and reading gives the rows that a whole rewrite gives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import compare
from table_folders import table_dirs
from docingest.operators import catalog as C
from docingest.plans import ingest as I
from docingest.plans import run as RUN
from docingest.sources import catalog_versions as CV
from docingest.sources.tables import CATALOG_COLUMNS, read_table

DAYS = [dt.date(2026, 1, day) for day in range(1, 5)]


def rows(df):
    return [r.asDict() for r in df.select(*CATALOG_COLUMNS).collect()]


def same(got, want):
    assert not compare.diff(rows(got), rows(want), CATALOG_COLUMNS)


def batches(spark, catalog):
    """Made up for the test: overlapping updates with nulls and a key that has no row; the second sets no sizes."""
    keys = [r[0] for r in catalog.where("FileID is not null").select("FileID").distinct().orderBy("FileID").limit(9).collect()]
    for i, day in enumerate(DAYS):
        some = [(k, None if j == 1 else f"{day}/{k}.txt", None if j == 2 else 100 * i + j) for j, k in enumerate([*keys[i:i + 5], "absent"])]
        yield day, i != 1, spark.createDataFrame(some, "file_id string, Path string, CharsCount bigint")


def test_updates_fold_into_the_rows_of_a_rewrite(spark, tmp_path):
    for n, tables in enumerate(table_dirs()[:2]):
        want, root = read_table(spark, tables, "file_catalog"), str(tmp_path / str(n))
        first = version = CV.create(want, root)
        before = want
        for day, set_chars, updates in batches(spark, want):
            want = C.apply_updates(want, updates, day, set_chars)
            version = CV.update(spark, version, root, updates, day, set_chars, compact_after=3)
            same(CV.read(spark, version), want)
        same(CV.read(spark, first), before)  # the older version is still whole
        # The third update was folded into a new catalog, to which the fourth was added.
        assert [number for number, _ in CV._folders(spark, version)] == [0, 1]
        gone = spark.createDataFrame([(r[0],) for r in updates.select("file_id").limit(2).collect()] * 2, "file_id string")
        same(CV.read(spark, CV.withdraw(spark, version, root, gone)), C.clear_stamps(want, gone))


def test_updates_are_as_small_as_their_run(spark, tmp_path):
    catalog, root = read_table(spark, table_dirs()[0], "file_catalog"), str(tmp_path)
    first = CV.create(catalog, root)
    _, _, updates = next(batches(spark, catalog))
    second = CV.update(spark, first, root, updates, DAYS[0])
    (_, data), (_, added) = CV._folders(spark, second)
    assert data == CV._folders(spark, first)[0][1]
    assert spark.read.parquet(added).count() == updates.count() < catalog.count()


def test_empty_catalog_and_empty_updates(spark, tmp_path):
    catalog, root = read_table(spark, table_dirs()[0], "file_catalog"), str(tmp_path)
    _, _, updates = next(batches(spark, catalog))
    empty = CV.create(catalog.limit(0), root)
    assert CV.read(spark, CV.update(spark, empty, root, updates, DAYS[0])).isEmpty()
    same(CV.read(spark, CV.update(spark, CV.create(catalog, root), root, updates.limit(0), DAYS[0])), catalog)


def test_runs_update_a_version_of_the_catalog(spark, tmp_path):
    tables = table_dirs()[0]
    stored, catalog = read_table(spark, tables, "stored_parts"), read_table(spark, tables, "file_catalog")
    plan = I.plan_parts(read_table(spark, tables, "extracted_pages"), read_table(spark, tables, "pdf_info"), catalog)
    version = CV.create(catalog, str(tmp_path / "catalog"))
    events = read_table(spark, tables, "upload_events")
    whole, small = (RUN.run_parts(plan, stored, given, str(tmp_path / kind), DAYS[0])["file_catalog"]
                    for kind, given in (("whole", catalog), ("small", version)))
    stamped = spark.read.parquet(whole)
    assert stamped.where(F.col("POCCreateDate") == DAYS[0]).count()
    same(CV.read(spark, small), stamped)
    left, right = (RUN.run_withdrawal(events, stored, given, str(tmp_path / f"{kind}-gone"))
                   for kind, given in (("whole", stamped), ("small", small)))
    same(CV.read(spark, right["file_catalog"]), spark.read.parquet(left["file_catalog"]))
