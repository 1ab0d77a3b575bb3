"""DuckDB reference queries for the non-approximate outputs, written for clarity, not scale."""

from __future__ import annotations

from importlib.resources import files


def load_query(name: str) -> str:
    """Load the query in ``<name>.sql``, which references the input tables by name."""
    return (files(__name__) / f"{name}.sql").read_text()
