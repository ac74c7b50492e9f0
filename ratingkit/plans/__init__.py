"""End-to-end jobs: each reads the project's tables from a folder and returns a DataFrame.

Next to the jobs lie ``NAME.sql`` files: DuckDB statements that state, in
plain SQL over the same tables, what a job returns.  The test-suite runs both
and compares them.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """The reference SQL stating what job ``name`` returns."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
