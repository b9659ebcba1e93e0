"""Tests for partition pruning by period and for pre-filtering payments before the disputes join."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyrail.functions.periods import resolve_periods, last_quarter
from tallyrail.operators.bloom import apply_bloom_filter
from tallyrail.plans.analytics.breakdown import Breakdown
from tallyrail.plans.analytics.disputes import join_payments
from tallyrail.plans.analytics.payments import last_quarter_volume_by_state
from tallyrail.plans.analytics.periods import period_report
from tallyrail.plans.warehouse.load import Warehouse, seed_load
from tallyrail.sources.tables import MonthlyTables, Tables
from tests.support import (
    append_rows,
    assert_same_rows,
    get_plan_metrics,
    run_duckdb_sql,
    get_sample_data_dir,
    to_sorted_tuples,
)


def get_month_partition_counts(df):
    df.collect()
    scans = get_plan_metrics(df, "FileSourceScanExec")
    return [
        metrics["numPartitions"]
        for description, metrics in scans
        if "month_start" in description
    ]


def test_period_queries_prune_partitions_without_rewriting_files(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.001")
    store_dir = str(tmp_path)
    assert get_month_partition_counts(period_report(spark, data_dir, store_dir)) == [5]
    files_before = set(tmp_path.rglob("*"))
    assert len(list(tmp_path.glob("*/month_start=*"))) > 20

    quarter = last_quarter(date(2026, 8, 10))
    by_state = Breakdown(
        ("volume", "gmv", "transacting_users"), ("state_code",), period=quarter
    )
    assert get_month_partition_counts(
        by_state.run(MonthlyTables(spark, data_dir, store_dir))
    ) == [3]
    assert to_sorted_tuples(
        by_state.run(MonthlyTables(spark, data_dir, store_dir))
    ) == to_sorted_tuples(by_state.run(Tables(spark, data_dir)))
    assert get_month_partition_counts(
        period_report(
            spark, data_dir, store_dir, start=date(2025, 12, 31), end=date(2026, 2, 1)
        )
    ) == [2]
    assert (
        to_sorted_tuples(
            period_report(
                spark, data_dir, store_dir, as_of=date(1990, 1, 1), period="last_month"
            )
        )
        == []
    )
    assert set(tmp_path.rglob("*")) == files_before


def test_last_quarter_query_scans_three_warehouse_partitions(spark, tmp_path):
    seed_load(spark, get_sample_data_dir("sf0.01"), str(tmp_path))
    assert get_month_partition_counts(
        last_quarter_volume_by_state(spark, Warehouse(spark, tmp_path).tables.folder)
    ) == [3]


def test_periods_handle_boundaries_overlaps_nulls_and_duplicates(spark, tmp_path):
    columns = (
        "transaction_id",
        "transaction_ts",
        "user_id",
        "state_code",
        "status",
        "amount",
    )
    payments = [
        (1, datetime(2026, 6, 30, 23, 59, 59, 999999), 1, "A", "SUCCESS", Decimal(10)),
        *[(2, datetime(2026, 7, 1), 1, "A", "SUCCESS", Decimal(20))] * 2,
        (3, datetime(2026, 7, 11), 1, "B", "success", Decimal(40)),
        (4, datetime(2026, 7, 11), None, "?", "SUCCESS", None),
        (5, datetime(2026, 8, 10), 2, "A", "SUCCESS", Decimal(80)),
        (6, None, 2, "A", "SUCCESS", Decimal(160)),
    ]
    append_rows(tmp_path, "payments", [dict(zip(columns, row)) for row in payments])
    append_rows(
        tmp_path, "states", [{"state_code": code, "region": "North"} for code in "AB"]
    )
    disputes = [
        {"dispute_id": dispute_id, "transaction_id": txn_id}
        for dispute_id, txn_id in ((1, 2), (1, 2), (2, 3))
    ]
    report_df = period_report(spark, append_rows(tmp_path, "disputes", disputes))
    assert to_sorted_tuples(report_df.drop("period_start", "period_end")) == [
        ("last_30_days", "North", 1, None, 0, None, 1),
        ("last_30_days", None, 1, None, 100, 0, 0),
        ("last_quarter", "North", 1, 10, 100, 0, 1),
        ("quarter_to_date", "North", 2, 20, 50, 200, 1),
        ("quarter_to_date", None, 1, None, 100, 0, 0),
    ]
    periods = resolve_periods(["quarter_to_date", "last_30_days"], date(2026, 8, 10))
    volume_df = Breakdown(("volume",), ("period",), periods=periods).run(
        Tables(spark, str(tmp_path))
    )
    assert to_sorted_tuples(volume_df) == [("last_30_days", 2), ("quarter_to_date", 3)]


def test_resolves_named_periods_and_rejects_invalid_periods():
    names = ["last_month", "last_quarter", "month_to_date", "year_to_date"]
    as_of = date(2024, 1, 1)
    start_dates = [date(2023, 12, 1), date(2023, 10, 1), as_of, as_of]
    assert resolve_periods(names, as_of) == tuple(
        (name, start, as_of) for name, start in zip(names, start_dates)
    )
    for invalid_args in (
        (["someday"], as_of),
        ([], as_of, as_of),
        ([], as_of, as_of, date(2023, 1, 1)),
    ):
        with pytest.raises(ValueError, match="period"):
            resolve_periods(*invalid_args)


def test_disputes_join_shuffles_few_payments_without_broadcast(no_broadcast):
    tables = Tables(no_broadcast, get_sample_data_dir("sf0.1"))
    payments_df = tables.landed("payments").select("transaction_id", "amount")
    joined_df = join_payments(tables.once("disputes", "transaction_id"), payments_df)
    expected_sql = "SELECT DISTINCT transaction_id, dispute_id, amount FROM disputes JOIN payments USING (transaction_id)"
    assert_same_rows(
        [row.asDict() for row in joined_df.collect()],
        run_duckdb_sql(tables.folder, expected_sql),
    )
    shuffles = get_plan_metrics(joined_df, "ShuffleExchangeExec")
    assert (
        0
        < max(metrics["shuffleRecordsWritten"] for _, metrics in shuffles)
        < 0.04 * payments_df.count()
    )


def test_bloom_filter_has_no_false_negatives_at_any_size(spark):
    df = spark.range(-50_000, 50_000)
    keys_df = spark.range(-50_000, 50_000, 25).selectExpr("int(id) AS id")
    for max_bytes, max_rows in ((1 << 20, 5500), (2048, 22_000), (1000, 100_000)):
        counts = (
            apply_bloom_filter(df, "id", keys_df, 4000, max_bytes)
            .selectExpr("count_if(id % 25 = 0)", "count(*)")
            .first()
        )
        assert counts[0] == 4000 and counts[1] <= max_rows
