"""Look up a built-in query, or its plain SQL equivalent, by name."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from staylytics.queries import (
    channels,
    feed,
    finance,
    inventory,
    kpis,
    maintenance,
    models,
    portal,
    reports,
    revenue,
    streams,
    sync,
)

_QUERY_MODULES = (
    feed,
    sync,
    maintenance,
    kpis,
    finance,
    reports,
    portal,
    revenue,
    channels,
    inventory,
    streams,
    models,
)
_SQL_FOLDER = resources.files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_equivalent_sql(name: str) -> str:
    """Return a single DuckDB statement over the input tables that produces the same rows as the query.

    A SQL file references the result of another as `${other}`, which becomes a common table expression.
    """
    ctes: dict[str, str] = {}

    def resolve_include(cte_name: str) -> str:
        if cte_name not in ctes:
            sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
            ctes[cte_name] = _INCLUDE_PATTERN.sub(
                lambda match: resolve_include(match[1]), sql
            )
        return f"_{cte_name}"

    final_cte = resolve_include(name)
    definitions = ",\n".join(
        f"_{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {final_cte}"
