"""User activity metrics, based on the account's active flag and on payment history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyrail.catalog import AS_OF_DATE
from tallyrail.functions.expressions import named_columns
from tallyrail.functions.periods import last_quarter, month_start, in_time_range
from tallyrail.plans.analytics.breakdown import Breakdown
from tallyrail.sources.scratch import new_scratch_path
from tallyrail.sources.stored import StoredTable
from tallyrail.sources.tables import Tables

# 2^14 registers give a standard error of 0.8%, in at most 16 KiB per sketch.
SKETCH_BITS = 14


def active_users_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Rank home regions by the number of accounts flagged active."""
    regions = Breakdown(
        ("active_users",), ("region",), subject="users", known_only=True
    ).run(Tables(spark, folder))
    return regions.filter("active_users > 0").selectExpr(
        "*", "row_number() OVER (ORDER BY active_users DESC, region) AS rank_no"
    )


def recent_vs_flagged_active_users(
    spark: SparkSession, folder: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Count users per segment who are flagged active, who transacted in the last calendar quarter, or both."""
    tables = Tables(spark, folder)
    recent_df = tables.landed("payments").filter(
        in_time_range("transaction_ts", *last_quarter(as_of))
    )
    return (
        tables.landed("users")
        .join(
            recent_df.select("user_id")
            .distinct()
            .selectExpr("user_id", "true AS has_paid"),
            "user_id",
            "left",
        )
        .groupBy("user_segment")
        .agg(
            *named_columns(
                n_users="count(*)",
                flagged_users="count_if(is_active)",
                transacting_users="count_if(has_paid)",
                both_users="count_if(is_active AND has_paid)",
            )
        )
    )


def payer_sketches(payments: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of payers per month and state. Sketches ignore duplicates, so no dedup is needed."""
    return (
        payments.filter(
            "user_id IS NOT NULL AND state_code IS NOT NULL AND transaction_ts IS NOT NULL"
        )
        .groupBy(
            *named_columns(month_start=month_start("transaction_ts")), "state_code"
        )
        .agg(*named_columns(payers=f"hll_sketch_agg(user_id, {SKETCH_BITS})"))
    )


def estimate_payers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct payers over the cube of month and state. Null keys mark subtotals and the grand total."""
    merged = sketches.cube("month_start", "state_code").agg(
        *named_columns(payers="hll_union_agg(payers)")
    )
    estimates = merged.selectExpr(
        "month_start", "state_code", "hll_sketch_estimate(payers) AS approx_users"
    )
    return estimates.filter("approx_users > 0")


def approx_transacting_users(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write payer sketches and estimate distinct payers from them. Unlike exact counts, sketches can be rolled up."""
    sketch_table = StoredTable(
        spark, output or new_scratch_path(spark, "payer-sketches")
    )
    return estimate_payers(
        sketch_table.replace(payer_sketches(Tables(spark, folder).landed("payments")))
    )
