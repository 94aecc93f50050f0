"""Registry of the built-in queries and the reference SQL for their expected results.

The SQL is written for DuckDB over the input tables and is stored in the ``sql`` directory next to
each ``queries`` module. It never runs in production: it is an independent implementation that the
tests compare with Spark's output. ``{{name}}`` includes the SQL file of that name.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

STAGE_MODULES = (
    "plans.ingestion",
    "plans.quality",
    "plans.exploration",
    "plans.modelling",
    "plans.refresh",
    "plans.analytics",
    "plans.learning",
    "streaming",
)


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes a Spark session and the input table directory."""
    registry = {}
    for stage in STAGE_MODULES:
        module = import_module(f"clearwell.{stage}.queries")
        for name, member in vars(module).items():
            is_local_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_local_function and not name.startswith("_"):
                registry[name] = member
    return registry


def load_sql_definitions() -> dict[str, str]:
    """Load the reference SQL for each query whose result can be expressed exactly in SQL."""
    return {
        name: _expand_sql_includes(name)
        for name in queries()
        if name in _find_sql_files()
    }


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _expand_sql_includes(name: str) -> str:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: "\n" + _expand_sql_includes(match[1]), sql
    )
