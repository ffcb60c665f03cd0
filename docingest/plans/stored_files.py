"""End-to-end ingestion straight from stored files, under the three profiles.

Input is a table of stored object versions (``bucket, name, generation,
content, modification_time`` and, for the ``full`` profile, the requested
``destination``) and the document catalog.

Plan shape:

1. **decode** (:func:`decode_files`): supported files are decoded where
   they are read, one Arrow batch at a time; content never crosses a
   shuffle. The result is materialized once (a reliable checkpoint in the
   session's shared checkpoint folder), since every output below reads it
   and decoding is the expensive step. Executors lost after that point
   cost no second decode.
2. **current versions**: per ``(bucket, name)`` the greatest generation is
   the file as it stands; older versions are reported as ``superseded``.
   This needs only the small key columns.
3. **documents**: decoded pages become rows shaped like decoded page text
   (``bucket, name, page_number, page_text``), so the text rules, the part
   cutter and the catalog lookups are the very operators used for decoded
   text, and a document is never gathered into one task to be split.
4. **outputs**: parts (``datastore``), text files (``storage``), OCR
   hand-overs, catalog updates, and one outcome row per object version.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docingest.functions import names as N
from docingest.functions import parts as PF
from docingest.functions import text as T
from docingest.operators import catalog as C
from docingest.operators import documents as D
from docingest.operators import parts as OP
from docingest.operators import routing as R
from docingest.plans.ingest import latest_per
from docingest.session import checkpoint_dir, small_batches
from docingest.sources import decode as DEC

DOC_KEYS = ["bucket", "name"]
VERSION = ["object_id", "bucket", "name", "generation"]  # an object version; object_id is its key

# Destinations a full-profile run accepts, compared exactly.
DESTINATIONS = ("datastore", "storage")

# Per profile: pages read from each PDF (None: all), and whether the OCR
# marker is matched ignoring case.
PROFILE_PAGES = {"full": None, "preview": 10, "basic": 10}
PROFILE_IGNORE_CASE = {"full": True, "preview": False, "basic": False}

HANDOVER_SCHEMA = "object_id bigint, bucket string, name string, generation bigint, path string, content binary"
PART_SCHEMA = (
    "part_key string, part_number int, Path string, CaseID bigint, DocumentID string, "
    "CharsCount bigint, DocumentTypeID bigint, FileID string, Parts int, text string"
)

OBJECT_COLUMNS = ["object_id", "bucket", "name", "generation", "modification_time", "destination"]


# Outcomes that set an object version aside, in the order they are tested.
REJECT_REASONS = ("unsupported_type", "superseded", "read_failed", "decode_failed",
                  "bad_destination", "missing_metadata")


def destination_target(destination) -> "F.Column":
    """``parts`` for ``datastore``, ``file`` for ``storage``, null for anything else."""
    d = F.col(destination) if isinstance(destination, str) else destination
    return F.when(d == "datastore", "parts").when(d == "storage", "file")


def _check_profile(profile: str) -> None:
    if profile not in PROFILE_PAGES:
        raise ValueError(f"unknown profile: {profile!r}")


def decode_files(uploaded: DataFrame, profile: str = "full", materialize: bool = True,
                   pdf_reader=None, docx_reader=None) -> DataFrame:
    """Decoded supported object versions, one row each.

    Files whose type is not ``pdf`` or ``docx`` are not read. PDFs that need
    OCR under the profile's rule are not read for text; their bytes are
    kept as ``handover``. With ``materialize`` the result is checkpointed
    to the shared checkpoint folder (eagerly), cutting the lineage back to
    the file reads. ``pdf_reader`` and ``docx_reader`` replace the built-in
    per-file readers (see :func:`docingest.sources.decode.decode_documents`).
    """
    _check_profile(profile)
    cols = [c for c in OBJECT_COLUMNS if c in uploaded.columns]
    files = _spread_small(uploaded.where(N.is_supported("name")).select(*cols, "content"))
    decoded = DEC.decode_documents(
        files,
        max_pages=PROFILE_PAGES[profile],
        skip_pages=DEC.creator_lacks_marker(R.OCR_MARKER, PROFILE_IGNORE_CASE[profile]),
        pdf_reader=pdf_reader,
        docx_reader=docx_reader,
        hand_over=profile != "full",  # the full profile leaves PDFs without OCR where they are
    )
    if materialize:
        checkpoint_dir(uploaded.sparkSession)
        with small_batches(uploaded.sparkSession):
            decoded = decoded.checkpoint(eager=True)
    return decoded


# Most rows of a key table that a join may broadcast (object ids and names,
# well under 100 bytes a row).
BROADCAST_ROWS = 200_000

# Inputs estimated below this size may be spread over all cores before
# decoding; larger ones are decoded where their scan splits them.
SPREAD_BELOW_BYTES = 256 * 1024 * 1024


def _spread_small(files: DataFrame) -> DataFrame:
    """``files``, spread over the session's cores when it is small and in few partitions.

    Decoding is CPU work per file. A large table is split by its scan into
    many partitions and decoded where it is read, with no shuffle of
    content. A small one (below :data:`SPREAD_BELOW_BYTES` by the
    optimizer's size estimate) can sit in a single partition; shuffling it
    costs little and lets every core decode.
    """
    spark = files.sparkSession
    cores = spark.sparkContext.defaultParallelism
    try:
        size = int(str(files._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:  # no estimate available: leave the input as it is
        return files
    if size < SPREAD_BELOW_BYTES and files.rdd.getNumPartitions() < cores:
        return files.repartition(cores)
    return files


def current_versions(uploaded: DataFrame) -> DataFrame:
    """``object_id`` and ``is_current`` of every object version.

    Per ``(bucket, name)`` exactly one version is current: the greatest
    ``(generation, object_id)``. Reads only the key columns, never the
    content, and the ``max`` combines partially before the shuffle, so a
    name with very many versions costs one row per task.
    """
    versions = uploaded.select(*VERSION)
    latest = versions.groupBy(*DOC_KEYS).agg(
        F.max(F.struct("generation", "object_id")).alias("_w")
    )
    return versions.join(latest, DOC_KEYS).select(
        "object_id", (F.col("object_id") == F.col("_w.object_id")).alias("is_current")
    )


def decoded_pages(decoded: DataFrame) -> DataFrame:
    """Decoded documents as page rows: ``bucket, name, page_number, page_text``.

    A PDF gives one row per page read (numbered from 0); a DOCX one row with
    a null ``page_number`` holding its body. One generator, no union, so the
    rows keep the partitioning they arrive in.
    """
    is_pdf = F.col("page_texts").isNotNull()
    texts = F.when(is_pdf, F.col("page_texts")).otherwise(F.array(F.col("body")))
    rows = decoded.where(is_pdf | F.col("body").isNotNull()).select(
        *DOC_KEYS, is_pdf.alias("_pdf"), F.posexplode(texts).alias("_pos", "page_text")
    )
    return rows.select(
        *DOC_KEYS,
        F.when(F.col("_pdf"), F.col("_pos")).cast("int").alias("page_number"),
        "page_text",
    )


def _texts(decoded: DataFrame, profile: str) -> DataFrame:
    """Text pieces of the decoded documents under the profile's PDF rule."""
    return D.document_pieces(decoded_pages(decoded), "full" if profile == "full" else "preview")


def _file_pieces(chosen: DataFrame, pieces: DataFrame) -> DataFrame:
    """The pieces of every file of ``chosen`` (``path`` and its document)."""
    return chosen.select("path", *DOC_KEYS).join(pieces, DOC_KEYS, "left").select("path", "seq", "piece")


@dataclass
class StoredFilesPlan:
    """DataFrames of one run over stored files."""

    outcomes: DataFrame         # per object version: bucket, name, generation, route, outcome, error
    parts: DataFrame            # part records of datastore documents (full profile)
    files: DataFrame            # path, text, n_chars, n_bytes
    handovers: DataFrame        # PDFs for OCR: bucket, name, generation, path, content
    catalog_updates: DataFrame  # file_id, Path[, CharsCount]
    profile: str
    pieces: DataFrame           # the same files in pieces: path, seq, piece; one with a null piece if empty
    counted: DataFrame | None = None  # documents cut into parts (full profile): file_id, ...


def _base(uploaded: DataFrame, decoded: DataFrame, profile: str) -> DataFrame:
    """Every object version with its decode result and route, no content."""
    cols = [c for c in OBJECT_COLUMNS if c in uploaded.columns]
    info = decoded.select(
        "object_id", "error", F.try_element_at("metadata", F.lit(R.CREATOR_KEY)).alias("creator")
    )
    base = (
        uploaded.select(*cols)
        .join(current_versions(uploaded), "object_id")
        .join(info, "object_id", "left")
    )
    ftype = N.file_type("name")
    ocr = R.needs_ocr(ftype, "creator", profile) & (ftype == "pdf")
    return base.withColumns({
        "source_modified": F.col("modification_time"),
        "route": F.when(~N.is_supported("name"), "reject")
        .when(F.col("error").isNotNull(), "reject")
        .when(ocr, "ocr").otherwise("extract"),
    })


def plan_stored_files(uploaded: DataFrame, catalog: DataFrame | None, decoded: DataFrame,
                 profile: str = "full", max_bytes: int = PF.DEFAULT_MAX_BYTES,
                 boundary: str = "drop", materialize: bool = True) -> StoredFilesPlan:
    """The outputs of one run over stored files under a profile.

    ``decoded`` is :func:`decode_files` of the same files and profile.
    With ``materialize``, the per-version facts every output starts from
    (one small row per object version, no text) are checkpointed once, so
    the outputs do not each repeat the version and route joins.

    * ``full``: each current version goes to its ``destination``:
      ``datastore`` documents are cut into parts keyed by the name before the
      first ``_`` and tagged from the catalog; ``storage`` documents become
      text files named by the name before its first ``.``. PDFs needing OCR
      (marker in any case) stay where they are. The catalog gets path, date
      and character count.
    * ``preview``: first ten pages, marker in lower case, text files and
      OCR hand-overs named from the base name; the catalog, keyed by the
      base name before its first ``.``, gets path and date on both routes.
    * ``basic``: as ``preview``, named from the whole name, no catalog.
    """
    _check_profile(profile)
    base = _base(uploaded, decoded, profile)
    if materialize:
        checkpoint_dir(base.sparkSession)
        base = base.checkpoint(eager=True)
    current = base.where(F.col("is_current"))
    ready = current.where(F.col("route") == "extract")
    ready_decoded = _decoded_of(decoded, ready)
    pieces = _texts(ready_decoded, profile)

    if profile == "full":
        return _plan_full(base, ready, pieces, catalog, max_bytes, boundary)
    return _plan_handover(base, ready, pieces, decoded, profile)


def _decoded_of(decoded: DataFrame, versions: DataFrame) -> DataFrame:
    """The decoded rows of ``versions`` (at most one version per name).

    Joined on the document name, with the version compared inside the join
    condition rather than used as a key: the decoded text is then shuffled
    once, by document, and the part cuts that follow reuse that partitioning.
    """
    chosen = versions.select(*DOC_KEYS, F.col("object_id").alias("_chosen"))
    same_version = F.coalesce(decoded["object_id"] == chosen["_chosen"], F.lit(False))
    on = [decoded[k] == chosen[k] for k in DOC_KEYS] + [same_version]
    return decoded.join(chosen, on).select(decoded["*"])


def _outcome_rows(base: DataFrame, later: DataFrame, later_outcome) -> DataFrame:
    """Outcome per object version; ``later`` flags documents for ``later_outcome``."""
    j = base.join(later, "object_id", "left")
    error_kind = F.substring_index(F.col("error"), ":", 1)
    outcome = (
        F.when(~N.is_supported("name"), "unsupported_type")
        .when(~F.col("is_current"), "superseded")
        .when(F.col("error").isNotNull(), error_kind)
        .when(F.col("route") == "ocr", "ocr")
    )
    for cond, value in later_outcome:
        outcome = outcome.when(cond, value)
    extra = ["destination"] if "destination" in base.columns else []
    return j.select(*VERSION, *extra, "route", outcome.alias("outcome"), "error")


def _plan_full(base, ready, pieces, catalog, max_bytes, boundary) -> StoredFilesPlan:
    dest = F.col("destination")
    good_dest = dest.isin(*DESTINATIONS)
    ready = ready.withColumns({"file_id": N.file_id("name", "full"), "stem": N.stem("name")})

    # datastore: lookup, one document per key, parts
    store = ready.where(dest == "datastore")
    meta = C.distinct_metadata(catalog).select(
        F.col("FileID").alias("file_id"), "CaseID", "DocumentTypeID"
    )
    # A key is catalogued for all its documents or for none, so the latest
    # document is chosen first and only one row per key meets the catalog.
    latest = latest_per(store, "file_id", ["object_id", "stem"])
    winners = latest.join(meta, "file_id")
    store_pieces = pieces.join(winners.select(*DOC_KEYS), DOC_KEYS, "left_semi")
    sizes = OP.document_sizes(store_pieces, DOC_KEYS, max_bytes, boundary)
    counted = winners.join(sizes, DOC_KEYS, "left").select(
        *DOC_KEYS, "object_id", "file_id", "stem", "source_modified", "CaseID", "DocumentTypeID",
        F.coalesce("n_chars", F.lit(0).cast("bigint")).alias("n_chars"),
        F.coalesce("n_bytes", F.lit(0).cast("bigint")).alias("n_bytes"),
        F.coalesce("parts", F.lit(0)).alias("parts"),
    )
    parts = OP.part_records(OP.cut_parts(store_pieces, DOC_KEYS, max_bytes, boundary), counted)

    # storage: one text file per output name
    files_in = ready.where(dest == "storage").withColumn("path", N.output_name("name", "full"))
    chosen = latest_per(files_in, "path", ["file_id", "object_id"])
    text = D.texts(pieces.join(chosen.select(*DOC_KEYS), DOC_KEYS, "left_semi"))
    written = chosen.join(text, DOC_KEYS, "left").withColumn("text", F.coalesce("text", F.lit("")))
    files = written.select(
        "path", "text", T.char_count("text").alias("n_chars"), T.utf8_length("text").alias("n_bytes")
    )

    # catalog: per key, the latest document written either way; it needs lengths alone
    file_sizes = OP.document_sizes(pieces, DOC_KEYS, max_bytes, boundary)
    done = counted.select(*DOC_KEYS, "file_id", "source_modified",
                          N.output_name("name", "full").alias("Path"),
                          F.col("n_chars").alias("CharsCount")).unionByName(
        chosen.join(file_sizes, DOC_KEYS, "left").select(
            *DOC_KEYS, "file_id", "source_modified", F.col("path").alias("Path"),
            F.coalesce("n_chars", F.lit(0).cast("bigint")).alias("CharsCount")))
    updates = latest_per(done, "file_id", ["Path", "CharsCount"]).select("file_id", "Path", "CharsCount")

    known = C.catalog_keys(catalog).withColumn("_catalogued", F.lit(True))
    flags = ready.join(known, "file_id", "left").select(
        "object_id", "_catalogued"
    ).join(
        counted.select("object_id", F.lit(True).alias("_counted"), "n_bytes"), "object_id", "left"
    ).join(
        chosen.select("object_id", F.lit(True).alias("_written")), "object_id", "left"
    )
    is_store = F.col("destination") == "datastore"
    outcomes = _outcome_rows(base, flags, [
        (~good_dest | dest.isNull(), "bad_destination"),
        (is_store & F.col("_catalogued").isNull(), "missing_metadata"),
        (is_store & F.col("_counted").isNull(), "superseded"),
        (is_store & (F.col("n_bytes") == 0), "empty"),
        (is_store, "parts"),
        (F.col("_written").isNull(), "superseded"),
    ]).withColumn("outcome", F.coalesce("outcome", F.lit("file")))
    spark = base.sparkSession
    handovers = spark.createDataFrame([], HANDOVER_SCHEMA)
    return StoredFilesPlan(outcomes, parts, files, handovers, updates, "full", _file_pieces(chosen, pieces), counted)


def _plan_handover(base, ready, pieces, decoded, profile) -> StoredFilesPlan:
    naming = profile
    ready = ready.withColumn("path", N.output_name("name", naming, ".txt"))
    # One document per output name, chosen before any text is assembled.
    chosen = latest_per(ready, "path", ["object_id"])
    text = D.texts(pieces.join(chosen.select(*DOC_KEYS), DOC_KEYS, "left_semi"))
    written = chosen.join(text, DOC_KEYS, "left").withColumn("text", F.coalesce("text", F.lit("")))
    files = written.select(
        "path", "text", T.char_count("text").alias("n_chars"), T.utf8_length("text").alias("n_bytes")
    )
    in_pieces = _file_pieces(chosen, pieces)

    ocr = base.where(F.col("is_current") & (F.col("route") == "ocr")).withColumn(
        "path", N.output_name("name", naming, ".pdf")
    )
    ocr_latest = latest_per(ocr, "path", ["object_id"])
    # The hand-over bytes sit in the decoded rows. Joining them to the chosen
    # versions by broadcasting the choice keeps the bytes where they are; the
    # choice is broadcast only below a counted size, else both sides shuffle.
    chosen = ocr_latest.select("object_id", "path")
    if chosen.count() <= BROADCAST_ROWS:
        chosen = F.broadcast(chosen)
    handovers = decoded.join(chosen, "object_id").select(
        *VERSION, "path", F.col("handover").alias("content")
    )

    if profile == "preview":
        done = written.select("bucket", "name", "source_modified", "path").unionByName(
            ocr_latest.select("bucket", "name", "source_modified", "path"))
        done = done.withColumn("file_id", N.file_id("name", "preview"))
        updates = latest_per(done, "file_id", ["path"]).select(
            "file_id", F.col("path").alias("Path")
        )
    else:
        updates = base.sparkSession.createDataFrame([], "file_id string, Path string")

    flags = written.select("object_id", F.lit(True).alias("_written")).unionByName(
        ocr_latest.select("object_id", F.lit(True).alias("_written"))
    )
    outcomes = _outcome_rows(base, flags, [
        (F.col("_written").isNull(), "superseded"),
        (F.lit(True), "file"),
    ])
    parts = base.sparkSession.createDataFrame([], PART_SCHEMA)
    return StoredFilesPlan(outcomes, parts, files, handovers, updates, profile, in_pieces)


def apply_catalog(catalog: DataFrame, plan: StoredFilesPlan, run_date: _dt.date) -> DataFrame:
    """The catalog after the run: path and date, and in ``full`` the character count."""
    return C.apply_updates(catalog, plan.catalog_updates, run_date,
                           set_chars=plan.profile == "full")
