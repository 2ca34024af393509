"""Predefined queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

The `sql` directory contains equivalent DuckDB SQL for most of them, used to cross-check results.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from tallywatch.queries import (
    controls,
    jobs,
    predictions,
    rules,
    spending,
    steps,
    streams,
    timing,
)

_MODULES = (rules, jobs, streams, steps, spending, timing, controls, predictions)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_cross_check_sql(name: str) -> str:
    """Load `sql/<name>.sql`, replacing each `{{other}}` with that file's SQL as a subquery."""
    template = (
        files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_cross_check_sql(match[1])})",
        template,
    )
