"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<name>.sql`` file beside this module computes the same rows as the
query of that name, over views named after the tables.  Tests compare the
Spark result with DuckDB running this SQL.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
