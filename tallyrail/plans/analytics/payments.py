"""Payment volume, value and success metrics. Rows are deduplicated, and strings are compared exactly."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from tallyrail.catalog import AS_OF_DATE
from tallyrail.functions.expressions import named_columns
from tallyrail.functions.numbers import percent
from tallyrail.functions.periods import last_quarter, quarter_start
from tallyrail.operators.frames import combine_by_key, union_all
from tallyrail.operators.id_sets import count_distinct_ids
from tallyrail.plans.analytics.breakdown import Breakdown
from tallyrail.sources.tables import Tables

GLOSSARY_METRICS = ("volume", "gmv", "success_rate_pct", "dispute_rate_pct")
BUSINESS_DIMENSIONS = (
    "total",
    "rail",
    "region",
    "category",
    "category_group",
    "settlement_bank",
    "issuing_bank",
    "segment",
    "quarter",
)


def metrics_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the four glossary metrics by each business dimension. Each dimension's volumes sum to the total."""
    return Breakdown(GLOSSARY_METRICS, BUSINESS_DIMENSIONS).run_each(
        Tables(spark, folder)
    )


def overall_payment_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gross merchandise value (GMV), the failure rate, and total disputes per 100 successful payments."""
    tables = Tables(spark, folder)
    payment_metrics = Breakdown(("gmv", "failed_pct", "success_count")).run(tables)
    dispute_count = count_distinct_ids(
        tables.landed("disputes"), "dispute_id", [], "dispute_count"
    )
    return combine_by_key(payment_metrics, dispute_count).selectExpr(
        "gmv",
        "failed_pct",
        f"{percent('dispute_count', 'success_count', 18, 4)} AS dispute_rate_pct",
    )


def success_rate_upi_vs_card(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the success rates of UPI and card payments."""
    breakdown = Breakdown(("success_rate_pct",), ("transaction_type",))
    return breakdown.narrow("transaction_type", "UPI", "CARD").run(
        Tables(spark, folder)
    )


def rail_volume_and_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the transaction count and average amount for each payment rail."""
    rail_metrics = Breakdown(("volume", "avg_amount"), ("transaction_type",)).run(
        Tables(spark, folder)
    )
    return rail_metrics.withColumnRenamed("volume", "transaction_count")


def gmv_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Compute GMV by the region where the payments were made."""
    return (
        Breakdown(("gmv",), ("region",), known_only=True)
        .narrow("status", "SUCCESS")
        .run(Tables(spark, folder))
    )


def category_group_volume_gmv(spark: SparkSession, folder: str) -> DataFrame:
    """Compute volume and GMV by merchant category group (essential or discretionary)."""
    group_metrics = Breakdown(
        ("volume", "gmv"), ("category_group",), known_only=True
    ).run(Tables(spark, folder))
    return group_metrics.withColumnRenamed("volume", "transaction_count")


def last_quarter_volume_by_state(
    spark: SparkSession, folder: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Count payments by state code for the calendar quarter before the one containing ``as_of``."""
    state_volumes = Breakdown(
        ("volume",), ("state_code",), period=last_quarter(as_of)
    ).run(Tables(spark, folder))
    return state_volumes.withColumnRenamed("volume", "transaction_count")


def top_merchants_by_volume(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Return the top ``n`` merchant names by volume. A chain's outlets share a name and are aggregated together."""
    return _top_by_volume(Tables(spark, folder), "merchant_name", n).selectExpr(
        "row_number() OVER (ORDER BY volume DESC, merchant_name NULLS LAST) AS rank_no",
        "merchant_name",
        "volume AS txn_count",
    )


def top_settlement_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Return the settlement bank with the highest payment volume."""
    return _top_by_volume(Tables(spark, folder), "settlement_bank", 1).toDF(
        "bank_name", "txn_count"
    )


def issuing_vs_settlement_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute card payment volume and GMV for each pair of issuing bank and settlement bank."""
    tables = Tables(spark, folder)
    breakdown = Breakdown(
        ("volume", "gmv"), ("issuing_bank_id", "settlement_bank_id"), known_only=True
    )
    bank_pairs = breakdown.narrow("rail", "CARD").run(tables)
    banks = tables.landed("banks")
    for role in ("issuing_bank", "settlement_bank"):
        bank_pairs = bank_pairs.join(
            banks.selectExpr(f"bank_id AS {role}_id", f"bank_name AS {role}"),
            f"{role}_id",
        )
    return bank_pairs.selectExpr(
        *breakdown.by,
        "issuing_bank",
        "settlement_bank",
        "volume AS transaction_count",
        "gmv",
    )


def quarter_over_quarter_gmv(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each merchant's GMV per calendar quarter and its growth over the immediately preceding quarter."""
    successful_payments = Tables(spark, folder).once(
        "payments",
        "merchant_id",
        f"{quarter_start('transaction_ts')} AS quarter_start",
        "amount",
        where="status = 'SUCCESS' AND merchant_id IS NOT NULL AND amount IS NOT NULL AND transaction_ts IS NOT NULL",
    )
    merchant_window = "OVER (PARTITION BY merchant_id ORDER BY quarter_start)"
    is_consecutive = (
        f"lag(quarter_start) {merchant_window} = add_months(quarter_start, -3)"
    )
    growth_expr = percent("gmv - previous_gmv", "previous_gmv", 22, 2)
    return (
        successful_payments.groupBy("merchant_id", "quarter_start")
        .agg(*named_columns(gmv="sum(amount)"))
        .selectExpr(
            "*",
            f"if({is_consecutive}, lag(gmv) {merchant_window}, NULL) AS previous_gmv",
        )
        .selectExpr("*", f"if(previous_gmv > 0, {growth_expr}, NULL) AS growth_pct")
    )


def narrowed_breakdowns(
    spark: SparkSession, folder: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Run four common breakdowns, each with a follow-up that filters it to one dimension value."""
    tables = Tables(spark, folder)
    group_gmv = Breakdown(("gmv",), ("category_group",), known_only=True).narrow(
        "status", "SUCCESS"
    )
    topics = {
        "rail_volume": (Breakdown(("volume",), ("transaction_type",)), "UPI"),
        "group_gmv": (group_gmv, "Essential"),
        "dispute_status": (
            Breakdown(("dispute_count",), ("status",), subject="disputes"),
            "OPEN",
        ),
        "state_volume": (
            Breakdown(("volume",), ("state_code",), period=last_quarter(as_of)),
            "KA",
        ),
    }
    return union_all(
        breakdown.run_with_follow_up(tables, breakdown.by[0], filter_value).selectExpr(
            f"'{topic}' AS topic",
            "turn_no",
            f"{breakdown.by[0]} AS group_value",
            f"CAST({breakdown.metrics[0]} AS decimal(22,2)) AS metric_value",
        )
        for topic, (breakdown, filter_value) in topics.items()
    )


def _top_by_volume(tables: Tables, dimension: str, n: int) -> DataFrame:
    volumes = Breakdown(("volume",), (dimension,), known_only=True).run(tables)
    return volumes.orderBy(desc("volume"), asc_nulls_last(dimension)).limit(n)
