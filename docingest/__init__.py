"""Turn collections of PDF and DOCX files into analysis-ready tables with Spark.

The package is organised by kind of building block:

* ``docingest.functions``  -- Column -> Column expressions (names, text, parts).
* ``docingest.operators``  -- DataFrame -> DataFrame operators (pages, routing,
  catalog, parts, stored parts, uploads, block-wise ordering).
* ``docingest.sources``    -- table readers, file reads and scans, the PDF/DOCX
  decoding job, and idempotent sinks.
* ``docingest.plans``      -- end-to-end runs from decoded text and from stored
  files, and the writers of a whole run (``plans.run``).
* ``docingest.streaming``  -- the same jobs as restartable Structured Streaming
  queries.
* ``docingest.jobs``       -- one function per named job, taking
  ``(spark, tables_dir)`` and returning a DataFrame.

``python -m docingest`` runs one ingestion over a folder of tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
