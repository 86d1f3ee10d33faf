"""Reference SQL for the queries whose result plain SQL can state.

Each ``<query>.sql`` file computes the same rows as the query of that name,
written independently in portable SQL over views named after the tables.
The test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all queries with reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
