"""Column expressions over file names: type, document keys and output names.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and can be pushed around freely by the optimizer.

Three ingestion *profiles* name things differently:

* ``full``    -- key is the name before the first ``_``; text goes to the
  name before the first ``.`` plus ``.txt``.
* ``preview`` -- key is the base name (after the last ``/``) before its first
  ``.``; text goes to the base name with its last suffix replaced.
* ``basic``   -- no key; text goes to the whole name with its last suffix
  replaced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docingest.functions.common import as_col

# File types the ingestion accepts; compared case-sensitively, as uploaded.
SUPPORTED_TYPES = ("pdf", "docx")

# Matches a last ".suffix" that follows at least one character of the same
# path segment, like the suffix of a path in Python's pathlib.
_LAST_SUFFIX = r"(?<=[^/])\.[^./]+$"


def file_type(name) -> Column:
    """Text after the last ``.`` of the name, or the whole name if it has none."""
    return F.substring_index(as_col(name), ".", -1)


def is_supported(name) -> Column:
    """True for names whose type is exactly ``pdf`` or ``docx``."""
    return file_type(name).isin(*SUPPORTED_TYPES)


def base_name(name) -> Column:
    """The name after its last ``/``."""
    return F.substring_index(as_col(name), "/", -1)


def stem(name) -> Column:
    """The name before its first ``.`` (folders included)."""
    return F.substring_index(as_col(name), ".", 1)


def file_id(name, rule: str = "full") -> Column:
    """Catalog key of a file.

    ``full``: the name before the first ``_`` (whole name if none).
    ``preview``: the base name before its first ``.``.
    ``stem``: the whole name before its first ``.``.
    """
    name = as_col(name)
    if rule == "full":
        return F.substring_index(name, "_", 1)
    if rule == "preview":
        return F.substring_index(base_name(name), ".", 1)
    if rule == "stem":
        return stem(name)
    raise ValueError(f"unknown file_id rule: {rule!r}")


def replace_suffix(name, suffix: str) -> Column:
    """Replace the last ``.suffix`` of the final path segment, or append one."""
    return F.concat(F.regexp_replace(as_col(name), _LAST_SUFFIX, ""), F.lit(suffix))


def output_name(name, profile: str = "full", suffix: str = ".txt") -> Column:
    """Name of the text (or hand-over) file written for a source file."""
    name = as_col(name)
    if profile == "full":
        return F.concat(stem(name), F.lit(suffix))
    if profile == "preview":
        return replace_suffix(base_name(name), suffix)
    if profile == "basic":
        return replace_suffix(name, suffix)
    raise ValueError(f"unknown profile: {profile!r}")


def join_path(bucket, name) -> Column:
    """``bucket/name``."""
    return F.concat_ws("/", as_col(bucket), as_col(name))


def split_path(path) -> tuple[Column, Column]:
    """Inverse of :func:`join_path`: the part before the first ``/`` and the rest."""
    path = as_col(path)
    return F.substring_index(path, "/", 1), F.substring(
        path, F.length(F.substring_index(path, "/", 1)) + 2, F.lit(2**31 - 1)
    )


def sanitize_bucket(bucket) -> Column:
    """Keep only ASCII letters, digits and ``-`` of an output root name.

    A null or blank name raises an error at run time, as a bad setting must
    fail the job rather than write somewhere unexpected.
    """
    bucket = as_col(bucket)
    cleaned = F.regexp_replace(bucket, "[^a-zA-Z0-9-]", "")
    return F.when(
        bucket.isNull() | (F.trim(bucket) == ""),
        F.raise_error(F.lit("output bucket must be a non-blank name")),
    ).otherwise(cleaned)
