"""Look up queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from tastemesh.plans import (
    content,
    experiments,
    file_jobs,
    hashing,
    learning,
    loading,
    matrix,
    recommendations,
    similarities,
    streams,
    upkeep,
)

TOPIC_MODULES = (
    file_jobs,
    loading,
    matrix,
    similarities,
    recommendations,
    experiments,
    hashing,
    content,
    upkeep,
    streams,
    learning,
)

_SQL_DIR = files("tastemesh.plans") / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def list_queries_with_sql() -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_expected_sql(name: str) -> str:
    """Build the DuckDB statement for a query's expected result, over views named after the input tables.

    A file's ``-- uses:`` line lists CTEs from ``sql/shared``, which become its ``WITH`` clause.
    An ``alias=source`` entry exposes a CTE or table under an alias that later CTEs can read from.
    """
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> str:
        for entry in ", ".join(_USES_PATTERN.findall(sql)).split(", "):
            alias, _, source = entry.rpartition("=")
            shared_file = _SQL_DIR / "shared" / f"{source}.sql"
            if source not in ctes and shared_file.is_file():
                ctes[source] = resolve_dependencies(shared_file.read_text())
            if alias:
                ctes[alias] = f"SELECT * FROM {source}"
        return _USES_PATTERN.sub("", sql).strip()

    body = resolve_dependencies((_SQL_DIR / f"{name}.sql").read_text())
    with_clause = ",\n".join(
        f"{cte_name} AS (\n{cte_sql}\n)" for cte_name, cte_sql in ctes.items()
    )
    return f"WITH {with_clause}\nSELECT * FROM (\n{body}\n)" if ctes else body
