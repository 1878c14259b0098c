"""Reference SQL (DuckDB dialect) stating what some jobs return, over the tables registered as
views under their names. Used by the tests as an independent second formulation."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """SQL text of `name`.sql in this package's sql folder."""
    return resources.files("flowwatch.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("flowwatch.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
