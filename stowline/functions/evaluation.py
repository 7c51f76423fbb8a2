"""Helpers for quoting column names and avoiding repeated expression evaluation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, transform


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def once(expr: Column) -> Column:
    """Wrap a top-level column expression in an optimization barrier so it is evaluated once.

    Predicate pushdown copies a projected expression into the filter, which doubles the cost of
    parsing or splitting. Predicates on a generator's output are not pushed down.
    """
    return explode(array(expr))


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once even if ``func`` uses it in a lambda."""
    return transform(array(expr), lambda x: func(x))[0]
