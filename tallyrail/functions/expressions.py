"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_all(values: Iterable[str]) -> str:
    """Return comma-separated string literals for use in ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(quote, values))


def named_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument: ``df.agg(*named_columns(n="count(*)"))``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def struct(**expressions: str) -> str:
    """Build a struct with one field per keyword argument."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in expressions.items())
        + ")"
    )


def collect_ordered_list(value: str, order_by: str, where: str | None = None) -> str:
    """Collect ``value`` into an array sorted by ``order_by`` ascending. Each group must fit in a single row."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"sort_array(collect_list({struct(place=order_by, value=value)}){filter_clause}).value"


def named_columns_once(**expressions: str) -> Column:
    """Like :func:`named_columns`, but avoids re-evaluating expensive expressions.

    Predicate pushdown copies a regular column's expression into the filter. Filters can't be pushed through the
    ``inline`` generator, so its output columns are evaluated once per row regardless of how they are used downstream.
    """
    return expr(f"inline(array({struct(**expressions)}))")


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression that returns the value of the first matching (condition, value) pair."""
    return (
        "CASE "
        + " ".join(f"WHEN {cond} THEN {value}" for cond, value in cases)
        + f" ELSE {otherwise} END"
    )


def all_matching_cases(cases: Iterable[tuple[str, str]]) -> str:
    """Build an array of the values of all matching (condition, value) pairs."""
    return (
        "array_compact(array("
        + ", ".join(f"if({cond}, {value}, NULL)" for cond, value in cases)
        + "))"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR. The expression is false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )
