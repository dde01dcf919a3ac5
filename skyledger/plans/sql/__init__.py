"""DuckDB SQL reference implementations that the tests compare each plan's output against.

The queries favour readability over performance and share no logic with the Spark code.
"""

from __future__ import annotations

from importlib.resources import files

_SHARED_CTES = "shared_terms"


def list_sql_plans() -> list[str]:
    """Return the names of the plans that have a reference query."""
    filenames = (file.name for file in files(__name__).iterdir())
    return sorted(
        {n.removesuffix(".sql") for n in filenames if n.endswith(".sql")}
        - {_SHARED_CTES}
    )


def get_plan_sql(plan_name: str) -> str:
    """Return a plan's self-contained query, which reads views named after the input tables."""
    return with_shared_ctes(_text(plan_name))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs (`usable`, `highs`, etc.) to `query`."""
    return f"{_text(_SHARED_CTES)}SELECT * FROM (\n{query})"


def _text(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text("utf-8")
