"""Command line: run one ingestion over a folder of tables and write its outputs.

Examples::

    python -m docingest --tables /data/tables --out /data/runs/2025-06-01 full
    python -m docingest --tables /data/tables --out /data/runs/p1 --source pages files
    python -m docingest --tables /data/tables --out /data/runs/p2 preview

``--source stored`` (the default) decodes the stored files of
``bucket_objects``: ``full`` sends each file to its requested destination
(parts or a text file), ``preview`` and ``basic`` write text files and OCR
hand-overs. ``--source pages`` starts from already decoded text
(``extracted_pages`` and ``pdf_info``): ``full`` writes parts, ``files``
text files, both under the full profile. Outputs go below ``--out``: text files
under ``text/``, OCR hand-overs under ``ocr/``, and new versions of
``stored_parts`` and ``file_catalog`` plus a ``rejects`` table. Under
``spark-submit``, the cluster's settings apply; ``spark.checkpoint.dir`` must
name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import json

from docingest.functions import dates as DT
from docingest.functions import parts as PF
from docingest.plans import ingest as I
from docingest.plans import stored_files as O
from docingest.plans import run as RUN
from docingest.session import build_session
from docingest.sources.tables import read_table


def main(argv: list[str] | None = None) -> dict[str, str]:
    parser = argparse.ArgumentParser(prog="docingest", description=__doc__.splitlines()[0])
    parser.add_argument("mode", choices=["full", "files", "preview", "basic"],
                        help="profile to run; files only with --source pages")
    parser.add_argument("--tables", required=True, help="folder holding {table}.parquet")
    parser.add_argument("--out", required=True, help="new folder for this run's outputs")
    parser.add_argument("--source", choices=["stored", "pages"], default="stored",
                        help="stored: stored files (bucket_objects); pages: decoded text")
    parser.add_argument("--run-date", default=None, help="YYYY-MM-DD; default: today")
    parser.add_argument("--max-bytes", type=int, default=PF.DEFAULT_MAX_BYTES,
                        help="largest part in UTF-8 bytes")
    parser.add_argument("--replace-document", action="store_true",
                        help="drop every older part of a re-ingested document")
    parser.add_argument("--master", default=None,
                        help="Spark master when not run by spark-submit, e.g. local[8]")
    args = parser.parse_args(argv)
    if (args.source, args.mode) not in {("stored", "full"), ("stored", "preview"),
                                        ("stored", "basic"), ("pages", "full"), ("pages", "files")}:
        parser.error(f"--source {args.source} does not support {args.mode}")

    spark = build_session(args.master)
    day = DT.resolve_run_date(spark, args.run_date)
    out = args.out.rstrip("/")
    catalog = read_table(spark, args.tables, "file_catalog")
    written: dict[str, str] = {}

    if args.source == "stored":
        uploaded = read_table(spark, args.tables, "bucket_objects")
        plan = O.plan_stored_files(uploaded, catalog, O.decode_files(uploaded, args.mode), args.mode,
                              args.max_bytes)
        if args.mode == "full":
            # Text files first; the parts run writes the catalog last, for both destinations.
            written.update(RUN.run_files(plan, None, f"{out}/text", out, day))
            stored = read_table(spark, args.tables, "stored_parts")
            written.update(RUN.run_parts(plan, stored, catalog, out, day, args.replace_document))
        else:
            use_catalog = catalog if args.mode == "preview" else None
            written.update(RUN.run_files(plan, use_catalog, f"{out}/text", out, day, set_chars=False))
    else:
        pages = read_table(spark, args.tables, "extracted_pages")
        info = read_table(spark, args.tables, "pdf_info")
        if args.mode == "full":
            plan = I.plan_parts(pages, info, catalog, args.max_bytes)
            stored = read_table(spark, args.tables, "stored_parts")
            written.update(RUN.run_parts(plan, stored, catalog, out, day, args.replace_document))
        else:
            plan = I.plan_files(pages, info)
            written.update(RUN.run_texts(plan.files, plan.rejects, out))
            written["file_catalog"] = RUN.run_catalog(catalog, plan.catalog_updates, out, day)
    print(json.dumps(written))
    return written


if __name__ == "__main__":
    main()
