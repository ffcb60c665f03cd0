"""Where the tests find their tables: TEST_DATA_DIR names the folder."""

from __future__ import annotations

import os


def table_dirs() -> list[str]:
    base = os.environ["TEST_DATA_DIR"]
    dirs = [os.path.join(base, "sf0.001"), os.path.join(base, "sf0.01")]
    odd = os.path.join(base, "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs
