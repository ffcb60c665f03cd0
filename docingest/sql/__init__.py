"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``{job}.sql`` is a single query over the input tables, registered as
views under their own names. They are independent statements of the
results, used to test the Spark jobs.
"""

from __future__ import annotations

import os

_DIR = os.path.dirname(os.path.abspath(__file__))


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of a job."""
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()
