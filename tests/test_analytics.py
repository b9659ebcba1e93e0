from datetime import datetime
from decimal import Decimal

import pytest

from tallyrail.cli import build_parser, main
from tallyrail.equivalent_sql import equivalent_sql
from tallyrail.plans.analytics import listings, payments, users
from tallyrail.plans.analytics.breakdown import Breakdown
from tallyrail.sources.tables import Tables
from tests.support import (
    append_rows,
    assert_same_rows,
    records,
    run_duckdb_sql,
    get_sample_data_dir,
    to_sorted_tuples,
)


@pytest.fixture
def tables(spark):
    return Tables(spark, get_sample_data_dir("sf0.001"))


def test_rejects_unknown_metrics_and_dimensions():
    with pytest.raises(ValueError, match="Unknown metric 'profit'"):
        Breakdown(("profit",))
    with pytest.raises(ValueError, match="Unknown dimension 'colour'"):
        Breakdown(("gmv",), ("region",)).narrow("colour", "red")


def test_filter_on_grouped_dimension_matches_post_aggregation_filter(tables):
    unfiltered = Breakdown(("gmv", "dispute_rate_pct"), ("category_group",))
    expected_df = unfiltered.run(tables).filter("category_group = 'Essential'")
    assert_same_rows(
        unfiltered.narrow("category_group", "Essential").run(tables), expected_df
    )


def test_multiple_joined_dimensions_and_filters(no_broadcast, tables):
    breakdown = Breakdown(
        ("volume", "gmv"), ("segment", "quarter", "region", "state_code")
    )
    breakdown = breakdown.narrow("category_group", "Essential").narrow(
        "quarter", "2026-Q1", "2026-Q2"
    )
    reference_sql = """
        SELECT user_segment AS segment, '2026-Q' || quarter(transaction_ts) AS quarter, region, p.state_code,
               count(*) AS volume, sum(amount) FILTER (status = 'SUCCESS') AS gmv
        FROM (SELECT DISTINCT * FROM payments) p
        JOIN merchants USING (merchant_id) JOIN merchant_categories USING (category_id)
        LEFT JOIN users USING (user_id) LEFT JOIN states ON states.state_code = p.state_code
        WHERE category_group = 'Essential' AND transaction_ts >= '2026-01-01' AND transaction_ts < '2026-07-01'
        GROUP BY ALL"""
    assert_same_rows(
        breakdown.run(tables), run_duckdb_sql(tables.folder, reference_sql)
    )


def test_follow_up_can_filter_on_ungrouped_dimension(tables):
    breakdown = Breakdown(("volume",), ("rail",))
    turns_df = breakdown.run_with_follow_up(tables, "state_code", "KA")
    expected = "SELECT transaction_type AS rail, count(DISTINCT transaction_id) AS volume FROM payments"
    expected = run_duckdb_sql(
        tables.folder, f"{expected} WHERE state_code = 'KA' GROUP BY 1"
    )
    assert_same_rows(turns_df.filter("turn_no = 2").drop("turn_no"), expected)


def test_metrics_by_dimension_scans_payments_once(no_broadcast, tables):
    result_df = payments.metrics_by_dimension(no_broadcast, tables.folder)
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("FileScan parquet [transaction_id")
        == 1
    )
    assert_same_rows(
        result_df, run_duckdb_sql(tables.folder, equivalent_sql("metrics_by_dimension"))
    )


def test_period_filter_is_pushed_down_to_scan(spark, tables, capsys):
    payments.last_quarter_volume_by_state(spark, tables.folder).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(transaction_ts,2026-04-01" in plan
    assert (
        "ReadSchema: struct<transaction_id:bigint,state_code:string,transaction_ts:timestamp_ntz>"
        in plan
    )


def test_global_aggregates_return_one_row_for_empty_tables(spark, tmp_path):
    for name in ("payments", "disputes", "users", "merchants"):
        append_rows(tmp_path, name, [])
    assert to_sorted_tuples(listings.headline_counts(spark, str(tmp_path))) == [
        (0, 0, 0, 0)
    ]
    assert to_sorted_tuples(payments.overall_payment_kpis(spark, str(tmp_path))) == [
        (None, None, None)
    ]


def test_growth_requires_positive_gmv_in_previous_quarter(spark, tmp_path):
    amounts = {(2025, 1): "-5", (2025, 4): "800", (2025, 7): "799.96", (2026, 1): "7"}
    rows = [
        {"merchant_id": 1, "status": "SUCCESS"}
        | {
            "transaction_id": i,
            "amount": Decimal(amount),
            "transaction_ts": datetime(*year_month, 1),
        }
        for i, (year_month, amount) in enumerate(amounts.items())
    ]
    result_df = payments.quarter_over_quarter_gmv(
        spark, append_rows(tmp_path, "payments", rows * 2)
    ).orderBy("quarter_start")
    assert [(row["previous_gmv"], row["growth_pct"]) for row in records(result_df)] == [
        (None, None),
        (-5, None),
        (800, Decimal("-0.01")),
        (None, None),
    ]


def test_approx_transacting_users_is_close_to_exact_counts(spark):
    data_dir = get_sample_data_dir("sf0.1")
    exact_sql = """
        SELECT date_trunc('month', transaction_ts)::DATE AS month_start, state_code, count(DISTINCT user_id)
        FROM payments WHERE user_id NOTNULL AND state_code NOTNULL AND transaction_ts NOTNULL
        GROUP BY CUBE (month_start, state_code)"""
    expected = {
        (month, state): n
        for month, state, n in to_sorted_tuples(run_duckdb_sql(data_dir, exact_sql))
    }
    actual = {
        (month, state): n
        for month, state, n in to_sorted_tuples(
            users.approx_transacting_users(spark, data_dir)
        )
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=3)


def test_command_line(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyrail.cli.build_session", lambda _: spark)
    main(
        [
            "metrics",
            tables.folder,
            "volume",
            "--by",
            "rail",
            "--where",
            "rail",
            "UPI",
            "--save",
            str(tmp_path / "a"),
        ]
    )
    assert [
        row[0] for row in to_sorted_tuples(spark.read.parquet(str(tmp_path / "a")))
    ] == ["UPI"]
    args = build_parser().parse_args(
        ["last_quarter_volume_by_state", tables.folder, "--as-of", "2001-01-01"]
    )
    assert args.command(spark, args).isEmpty()
