"""Discover the library's queries and load the reference SQL available for some of them."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from larderline import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Find the ``(spark, data_dir)`` queries in ``plans`` and ``streaming``, excluding readers."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, function in members:
                if _is_query(name, function):
                    queries[name] = function
    return dict(sorted(queries.items()))


def load_sql_statement(name: str) -> str:
    """Load a runnable DuckDB statement from ``sql/<name>.sql``, next to the query's module.

    These statements are simple reference implementations that the tests compare with the Spark
    code. Dependencies listed in a file's ``-- uses:`` line are inlined as CTEs.
    """
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{dep} AS (\n{load_sql_statement(dep)})" for dep in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"


def list_sql_names() -> list[str]:
    """List the names accepted by ``load_sql_statement``."""
    return sorted(_find_sql_files())


def _is_query(name: str, function: Callable) -> bool:
    first_params = list(inspect.signature(function).parameters)[:2]
    return first_params == ["spark", "data_dir"] and not name.startswith(
        ("_", "read_", "replay_")
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
