"""Maintain the payments table: upsert newer exports and partition it by month."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyrail.catalog import PAYMENTS
from tallyrail.functions.expressions import any_of, case_when, named_columns
from tallyrail.functions.periods import month_start
from tallyrail.operators.duplicates import top_n_per_group
from tallyrail.operators.frames import literal_frame
from tallyrail.plans.warehouse.export import (
    POSITION_COLUMNS,
    parse_records,
    get_distinct_records,
)
from tallyrail.session import run_concurrently
from tallyrail.sources.scratch import materialize, new_scratch_path
from tallyrail.sources.stored import StoredTable
from tallyrail.sources.tables import Tables
from tallyrail.sources.text_files import read_lines


def merge_export(
    target: StoredTable, lines: DataFrame, quarantine: StoredTable
) -> DataFrame:
    """Upsert the export's payments into ``target`` and return the merged table with each row's ``change_kind``.

    The latest valid record for a payment replaces its entire row. Only new or changed rows are written, so merging
    the same export again leaves the table untouched.
    """
    rejection_cases = [
        ("malformed", "'malformed'"),
        ("size(bad_columns) > 0", "'bad_value'"),
        ("transaction_id IS NULL", "'missing_key'"),
    ]
    parsed = parse_records(get_distinct_records(lines, PAYMENTS), PAYMENTS)
    records = parsed.selectExpr("*", f"{case_when(rejection_cases)} AS reason")
    latest = top_n_per_group(
        records.filter("reason IS NULL"),
        ["transaction_id"],
        "file_id DESC, line_no DESC",
        1,
    )
    updates, _ = run_concurrently(
        target.spark,
        lambda: materialize(latest.selectExpr(*PAYMENTS.columns)),
        lambda: quarantine.replace(
            records.filter("reason IS NOT NULL").selectExpr(
                *POSITION_COLUMNS, "reason", "line_text"
            )
        ),
    )

    # The materialized updates have a known size, so Spark can broadcast a small export instead of shuffling the target.
    row_struct = f"struct({', '.join(PAYMENTS.columns)})"
    existing = target.read().selectExpr("transaction_id", f"{row_struct} AS stored")
    matched = existing.join(updates, "transaction_id", "left_semi")
    changes = materialize(
        updates.join(matched, "transaction_id", "left")
        .filter(f"NOT {row_struct} <=> stored")
        .selectExpr(
            *PAYMENTS.columns,
            "if(stored IS NULL, 'inserted', 'updated') AS change_kind",
        )
    )
    if not changes.isEmpty():
        target.upsert(changes.drop("change_kind"), ["transaction_id"])
    merged = target.read().join(
        changes.select("transaction_id", "change_kind"), "transaction_id", "left"
    )
    return merged.fillna({"change_kind": "unchanged"})


def payments_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the payments export into the table at ``output``, first creating it from the landed payments if missing."""
    output = output or new_scratch_path(spark, "payments")
    target = StoredTable(spark, f"{output}/payments")
    if not target.exists():
        target.replace(get_deduplicated_payments(Tables(spark, folder)))
    return merge_export(
        target,
        read_lines(spark, folder, ".csv"),
        StoredTable(spark, f"{output}/quarantine"),
    )


def write_monthly_partitions(
    payments: DataFrame, output: str, months: Collection[date | None] | None = None
) -> None:
    """Write payments partitioned by calendar month, overwriting the whole table or only the partitions in ``months``.

    Each entry in ``months`` is the first day of a month, or None for payments with no timestamp. An overwritten
    partition with no remaining payments is dropped. Filtering on ``month_start`` prunes partitions.
    """
    table = StoredTable(payments.sparkSession, output)
    monthly = payments.selectExpr(
        "*", f"{month_start('transaction_ts')} AS month_start"
    )
    # Rebalancing writes one file for a small month and splits a large one, which a plain repartition would send to one task.
    if months is None:
        table.replace(
            monthly.hint("rebalance", "month_start"), partition_by="month_start"
        )
        return
    month_literals = (f"DATE '{month}'" if month else "NULL" for month in months)
    selected_payments = monthly.filter(
        any_of(f"month_start <=> {literal}" for literal in month_literals)
    ).hint("rebalance", "month_start")
    target_partitions = literal_frame(
        payments.sparkSession, [(month,) for month in months], "month_start date"
    )
    table.replace_partitions(selected_payments, "month_start", also=target_partitions)


def payments_monthly_store(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all payments partitioned by calendar month, then read them back and return monthly aggregates."""
    output = output or new_scratch_path(spark, "monthly")
    write_monthly_partitions(get_deduplicated_payments(Tables(spark, folder)), output)
    return (
        StoredTable(spark, output)
        .read()
        .groupBy("month_start")
        .agg(
            *named_columns(
                payment_count="count(*)",
                amount_sum="sum(amount)",
                min_id="min(transaction_id)",
                max_id="max(transaction_id)",
            )
        )
    )


def get_deduplicated_payments(tables: Tables) -> DataFrame:
    """Return deduplicated payments with column defaults applied."""
    return tables.once("payments").selectExpr(*PAYMENTS.columns_with_defaults)
