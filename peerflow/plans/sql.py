"""Reference SQL kept beside the operators, one file per query it states.

Each file is plain SQL over views named like the tables, with the default
parameters of the matching job; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``peerflow/operators/<name>.sql``."""
    return resources.files("peerflow.operators").joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of every query with reference SQL."""
    return sorted(
        p.name[:-4] for p in resources.files("peerflow.operators").iterdir() if p.name.endswith(".sql")
    )
