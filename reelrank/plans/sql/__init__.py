"""DuckDB reference queries for the plans, written for clarity rather than for scale.

Each ``<plan>.sql`` references the input tables by name and may use the CTEs defined in
``_shared.sql``.
"""

from __future__ import annotations

from importlib.resources import files


def equivalent_queries() -> dict[str, str]:
    """Return a self-contained query for each plan that has one, keyed by plan name."""
    return {
        file.name.removesuffix(".sql"): with_shared_subqueries(file.read_text())
        for file in sorted(files(__name__).iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql") and not file.name.startswith("_")
    }


def with_shared_subqueries(query: str) -> str:
    """Prepend the shared CTEs to a query."""
    return f"{(files(__name__) / '_shared.sql').read_text()}SELECT * FROM (\n{query})"
