"""Discovery of the named queries and their DuckDB reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from moodwire.plans import (
    authors,
    dashboards,
    feed,
    hashtags,
    learning,
    report,
    store,
    topics,
    vocabulary,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    report,
    store,
    dashboards,
    topics,
    hashtags,
    authors,
    vocabulary,
    feed,
    learning,
)


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for ``query``, or None if it has none.

    The SQL reads the input tables and returns the same rows as ``query``, with naive UTC timestamps.
    """
    sql_file = files(query.__module__) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    body = sql_file.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})"
        for name, sql in _resolve_shared_views(body).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body


def _resolve_shared_views(sql: str) -> dict[str, str]:
    """Recursively load the ``shared`` views that ``sql`` references, in dependency order."""
    views = {}
    for name in dict.fromkeys(re.findall(r"\bv_\w+", sql)):
        view_sql = (
            files(__package__) / "shared" / f"{name.removeprefix('v_')}.sql"
        ).read_text(encoding="utf-8")
        views |= _resolve_shared_views(view_sql) | {name: view_sql}
    return views
