"""Reference SQL of queries whose result SQL can state, for DuckDB over the same tables.

Each ``<query>.sql`` file beside this module computes the named query from
the tables registered as views under their names. Tests compare the Spark
query with it.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file of this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
