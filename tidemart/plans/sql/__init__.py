"""Reference SQL for some jobs, written for DuckDB over the same tables.

Each ``.sql`` file here states, in plain SQL, what one job returns; the
tests run it on DuckDB views named like the tables and compare. The SQL
is a check of the Spark plans, not a second implementation to run.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """{job name: SQL} for every reference query in this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
