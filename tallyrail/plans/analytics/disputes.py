"""Reports on dispute counts, rates, reasons and amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyrail.functions.expressions import named_columns
from tallyrail.functions.numbers import percent
from tallyrail.functions.periods import quarter_start
from tallyrail.operators.bloom import apply_bloom_filter
from tallyrail.operators.frames import fits_broadcast
from tallyrail.operators.id_sets import (
    count_distinct_ids,
    build_id_bitmaps,
    explode_id_bitmaps,
    semi_join_ids,
)
from tallyrail.operators.joins import join_dimension, materialize_unless_small
from tallyrail.plans.analytics.breakdown import Breakdown
from tallyrail.sources.tables import Tables


def join_payments(disputes: DataFrame, payments: DataFrame) -> DataFrame:
    """Inner join ``disputes`` to their payments. Only ``payments`` may contain duplicates.

    Few payments are disputed, so they are filtered before deduplication. If the id bitmaps can be broadcast, no
    undisputed payments are shuffled. Otherwise, a size-bounded Bloom filter drops nearly all of them before the shuffle.
    """
    id_bitmaps = materialize_unless_small(build_id_bitmaps(disputes, "transaction_id"))
    if not fits_broadcast(id_bitmaps):
        n_ids = (
            id_bitmaps.agg(*named_columns(n="coalesce(sum(bit_count(id_mask)), 0)"))
            .first()
            .n
        )
        payments = apply_bloom_filter(
            payments,
            "transaction_id",
            explode_id_bitmaps(id_bitmaps, "transaction_id"),
            n_ids,
        )
    disputed_payments = semi_join_ids(payments, "transaction_id", id_bitmaps).distinct()
    return join_dimension(
        disputes, disputed_payments, "transaction_id", spread_by=["dispute_id"]
    )


def open_disputes_with_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Return open disputes with their reason and payment amount, ordered by amount descending."""
    tables = Tables(spark, folder)
    open_disputes = tables.once(
        "disputes", "transaction_id", "reason", where="status = 'OPEN'"
    )
    amounts = tables.landed("payments").selectExpr("transaction_id", "amount")
    disputed_amounts = join_payments(open_disputes, amounts).select(
        "dispute_id", "reason", "amount"
    )
    return disputed_amounts.orderBy(desc("amount"), "dispute_id")


def dispute_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Count disputes by reason and by status."""
    return Breakdown(
        ("dispute_count",), ("reason", "status"), subject="disputes"
    ).run_each(Tables(spark, folder))


def dispute_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return disputes per merchant category, as a count and as a percentage of successful payments."""
    breakdown = Breakdown(
        ("success_count", "dispute_count", "dispute_rate_pct"),
        ("category",),
        known_only=True,
    )
    return breakdown.run(Tables(spark, folder)).withColumnRenamed(
        "category", "category_name"
    )


def dispute_rate_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return disputes opened in each calendar quarter as a percentage of that quarter's successful payments."""
    tables = Tables(spark, folder)
    disputes = (
        tables.landed("disputes")
        .filter("opened_date IS NOT NULL")
        .selectExpr(
            f"{quarter_start('opened_date')} AS quarter_start",
            "true AS is_dispute",
            "dispute_id AS id",
        )
    )
    successful_payments = (
        tables.landed("payments")
        .filter("status = 'SUCCESS' AND transaction_ts IS NOT NULL")
        .selectExpr(quarter_start("transaction_ts"), "false", "transaction_id")
    )
    return (
        count_distinct_ids(
            disputes.union(successful_payments),
            "id",
            ["quarter_start", "is_dispute"],
            "n",
        )
        .groupBy("quarter_start")
        .agg(
            *named_columns(
                dispute_count="sum(if(is_dispute, n, 0))",
                success_count="sum(if(is_dispute, 0, n))",
            )
        )
        .selectExpr(
            "*",
            f"{percent('dispute_count', 'success_count', 18, 4)} AS dispute_rate_pct",
        )
    )
