"""The run's processing date: one value for every row of a run."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def resolve_run_date(spark: SparkSession, run_date=None) -> _dt.date:
    """The given date, or today in the session time zone, fixed once per run.

    Taking the date once on the driver keeps every row and every retried task
    of the run on the same day, even across midnight.
    """
    if run_date is None:
        return spark.range(1).select(F.current_date()).first()[0]
    if isinstance(run_date, str):
        return _dt.date.fromisoformat(run_date)
    if isinstance(run_date, _dt.datetime):
        return run_date.date()
    return run_date


def processing_date(run_date: _dt.date) -> Column:
    """The run date as a ``DATE`` literal."""
    return F.lit(run_date).cast("date")
