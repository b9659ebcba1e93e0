"""Calendar period helpers for ``timestamp_ntz`` values. All are independent of the session time zone."""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

# Each function returns the period's half-open date range for an as-of date. The as-of date is always excluded.
NAMED_PERIODS = {
    "last_quarter": lambda as_of: last_quarter(as_of),
    "last_month": lambda as_of: (
        (as_of.replace(day=1) - timedelta(days=1)).replace(day=1),
        as_of.replace(day=1),
    ),
    "last_30_days": lambda as_of: (as_of - timedelta(days=30), as_of),
    "month_to_date": lambda as_of: (as_of.replace(day=1), as_of),
    "quarter_to_date": lambda as_of: (_first_day_of_quarter(as_of), as_of),
    "year_to_date": lambda as_of: (date(as_of.year, 1, 1), as_of),
}


class Period(NamedTuple):
    """A named date range from ``start`` (inclusive) to ``end`` (exclusive), with both bounds at midnight."""

    name: str
    start: date
    end: date


def resolve_periods(
    names: Sequence[str],
    as_of: date,
    start: date | None = None,
    end: date | None = None,
) -> tuple[Period, ...]:
    """Resolve period names relative to ``as_of``, adding a ``custom`` period if ``start`` and ``end`` are given."""
    if unknown := [name for name in names if name not in NAMED_PERIODS]:
        raise ValueError(
            f"Unknown period {unknown[0]!r}; choose from {', '.join(NAMED_PERIODS)}"
        )
    if (start or end) and not (start and end and start <= end):
        raise ValueError("A period needs a start, and an end that is not before it")
    periods = tuple(Period(name, *NAMED_PERIODS[name](as_of)) for name in names)
    return (*periods, Period("custom", start, end)) if start else periods


def epoch_minutes(timestamp: str) -> str:
    """Convert a timestamp to minutes since the Unix epoch."""
    return f"1440L * unix_date(CAST({timestamp} AS date)) + 60 * hour({timestamp}) + minute({timestamp})"


def hour_start(timestamp: str) -> str:
    return f"CAST(CAST({timestamp} AS date) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"


def month_start(timestamp: str) -> str:
    return f"trunc(CAST({timestamp} AS date), 'month')"


def quarter_start(timestamp: str) -> str:
    return f"trunc(CAST({timestamp} AS date), 'quarter')"


def quarter_label(date_expr: str) -> str:
    """Format a date as a quarter label, such as ``2026-Q2``."""
    return f"concat(year({date_expr}), '-Q', quarter({date_expr}))"


def last_quarter(as_of: date) -> tuple[date, date]:
    """Return the start (inclusive) and end (exclusive) of the previous calendar quarter relative to ``as_of``."""
    end = _first_day_of_quarter(as_of)
    return _first_day_of_quarter(end - timedelta(days=1)), end


def in_time_range(timestamp: str, start: date, end: date) -> str:
    """Build a predicate for ``[start, end)`` from plain comparisons, so it can be pushed down to the Parquet scan."""
    return f"{timestamp} >= TIMESTAMP_NTZ '{start}' AND {timestamp} < TIMESTAMP_NTZ '{end}'"


def month_overlaps(first_of_month: str, start: date, end: date) -> str:
    """Build a predicate that checks whether the month starting on ``first_of_month`` overlaps ``[start, end)``."""
    overlaps = f"{first_of_month} >= DATE '{start.replace(day=1)}' AND {first_of_month} < DATE '{end}'"
    return overlaps if start < end else "false"


def _first_day_of_quarter(day: date) -> date:
    return date(day.year, day.month - (day.month - 1) % 3, 1)
