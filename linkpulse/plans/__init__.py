"""Ready-to-run jobs of ``(spark, data_dir)`` with the default parameters.

Some jobs come with a reference SQL file of the same name beside them: an
independent statement of what the job returns, used by the test suite to
check the DataFrame plan against DuckDB over the same tables.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str | None:
    """Text of the reference SQL stated for job ``name``, or None if there is none."""
    path = os.path.join(_HERE, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
