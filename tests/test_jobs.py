"""Every job against its plain-Python twin, on each table folder."""

from __future__ import annotations

import os

import pytest

import compare
import expected
from table_folders import table_dirs
from docingest import jobs

JOBS = [
    "drop_empty_pages", "limit_pages", "page_rows", "concat_pages", "reverse_line_words",
    "reverse_rtl_lines", "char_count", "utf8_bytes", "document_text", "processing_date",
    "split_parts", "split_parts_lossless", "count_parts", "number_parts", "part_keys",
    "stale_parts", "parts_integrity_check", "reassemble_documents", "part_records",
    "metadata_value", "needs_ocr", "route_documents", "ocr_queue", "distinct_metadata",
    "catalog_conflicts", "lookup_case_id", "lookup_document_type", "missing_metadata",
    "scan_catalog", "update_where", "update_catalog", "update_catalog_preview",
    "ingest_extracted_to_parts", "ingest_run_report", "reingest_replace_document",
    "ingest_extracted_to_files", "ingest_extracted_preview", "pending_uploads",
    "write_text_files", "refresh_part_metadata", "case_readiness", "ingest_extracted_basic",
    "ingest_changed_documents", "withdraw_deleted_documents",
    "export_case_texts", "match_uncatalogued_documents", "search_index", "storage_history",
]

COLUMNS = {
    "ingest_extracted_to_parts": ["part_key", "part_number", "Path", "CaseID", "DocumentID",
                                  "CharsCount", "DocumentTypeID", "FileID", "Parts", "text"],
    "split_parts": ["bucket", "name", "part_number", "text", "n_bytes"],
    "document_text": ["bucket", "name", "text", "n_chars"],
    "update_catalog": ["FileID", "CaseID", "DocumentTypeID", "Path", "POCCreateDate", "CharsCount"],
    "pending_uploads": ["bucket", "name", "generation", "size", "uploaded_at"],
}


@pytest.mark.parametrize("tables", table_dirs(), ids=os.path.basename)
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_plain_python(spark, job, tables):
    df = getattr(jobs, job)(spark, tables)
    rows = [r.asDict() for r in df.collect()]
    want = getattr(expected, job)(tables)
    cols = df.columns
    if job in COLUMNS:
        assert cols == COLUMNS[job]
    msg = compare.diff(rows, want, cols)
    assert not msg, msg
