"""Reference SQL for the report queries, one file per query.

Each file states in plain SQL (DuckDB dialect, over views named like the
tables) what the query of the same name returns.  The tests run both and
compare them; the files are the executable statement of each result.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Names of all queries that have reference SQL here."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
