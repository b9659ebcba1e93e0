"""Glossary metrics for arbitrary periods, computed from payments partitioned by month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyrail.catalog import AS_OF_DATE
from tallyrail.functions.expressions import case_when, quote
from tallyrail.functions.periods import Period, resolve_periods
from tallyrail.plans.analytics.breakdown import Breakdown
from tallyrail.plans.analytics.payments import GLOSSARY_METRICS
from tallyrail.plans.warehouse.payments_store import (
    get_deduplicated_payments,
    write_monthly_partitions,
)
from tallyrail.sources.scratch import new_scratch_path
from tallyrail.sources.stored import StoredTable
from tallyrail.sources.tables import MonthlyTables, Tables

REPORT_METRICS = (*GLOSSARY_METRICS, "transacting_users")
DEFAULT_PERIODS = ("last_quarter", "quarter_to_date", "last_30_days")


def report_periods(
    tables: Tables, periods: Sequence[Period], group_by: Sequence[str] = ("region",)
) -> DataFrame:
    """Return one row per period and group that has payments. Periods may overlap and share one scan of their months.

    Disputes are attributed to the period of the disputed payment, regardless of when they were opened.
    """
    if not periods:
        raise ValueError("Name at least one period")
    report = Breakdown(
        REPORT_METRICS, ("period", *group_by), periods=tuple(periods)
    ).run(tables)
    bound_exprs = (
        case_when(
            (f"period = {quote(period.name)}", f"DATE '{getattr(period, bound)}'")
            for period in periods
        )
        + f" AS period_{bound}"
        for bound in ("start", "end")
    )
    return report.selectExpr(
        "period AS period_name", *group_by, *bound_exprs, *REPORT_METRICS
    )


def period_report(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    as_of: date = AS_OF_DATE,
    period: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Report volume, GMV, rates and transacting users by region, pruning monthly partitions outside the periods.

    Unless ``period`` or both ``start`` and ``end`` are given, the periods are the last quarter, the quarter to date and
    the last 30 days, relative to ``as_of``. An existing ``store`` is not modified; a missing one is first built from
    the landed payments.
    """
    periods = resolve_periods(
        [period] if period else [], as_of, start, end
    ) or resolve_periods(DEFAULT_PERIODS, as_of)
    store = store or new_scratch_path(spark, "monthly")
    if not StoredTable(spark, store).exists():
        write_monthly_partitions(
            get_deduplicated_payments(Tables(spark, folder)), store
        )
    return report_periods(MonthlyTables(spark, folder, store), periods)
