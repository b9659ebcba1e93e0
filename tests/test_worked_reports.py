"""Test payment, quality and trace reports against hand-calculated results.

The input is synthetic data with nulls, ties and duplicates.
"""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyrail.jobs import find_jobs
from tests.support import append_rows, to_sorted_tuples

APRIL = datetime(2026, 4, 1)
JULY = datetime(2026, 7, 1)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("reports")
    default_date = date(2026, 1, 1)

    def write_table(name, columns, rows, copies=1, **defaults):
        append_rows(
            data_dir,
            name,
            [defaults | dict(zip(columns.split(), row)) for row in rows] * copies,
        )

    write_table(
        "states",
        "state_code state_name region",
        [("KA", "Kavela", "South"), ("😀😀", "", "north")],
    )
    write_table(
        "banks",
        "bank_id bank_name bank_code",
        [(1, "One", "1"), (2, "Two", "2")],
        bank_type="NBFC",
    )
    categories = [(1, "Essential"), (2, "Discretionary")]
    write_table(
        "merchant_categories",
        "category_id category_group",
        categories,
        category_name="",
    )
    user_defaults = {
        "full_name": "",
        "email": "",
        "phone": "",
        "signup_date": default_date,
        "user_segment": "SME",
        "is_active": True,
    }
    write_table(
        "users",
        "user_id state_code",
        [(1, "KA"), (2, "😀😀"), (3, None)],
        **user_defaults
    )
    merchant_defaults = {
        "merchant_name": "",
        "state_code": "KA",
        "onboarded_date": default_date,
        "is_active": True,
    }
    write_table(
        "merchants",
        "merchant_id category_id settlement_bank_id",
        [(1, 1, 1), (2, 2, 2), (3, 9, 9)],
        **merchant_defaults
    )
    card_defaults = {
        "user_id": 1,
        "card_network": "VISA",
        "issued_date": default_date,
        "is_active": True,
    }
    write_table(
        "cards",
        "card_id bank_id card_type",
        [(1, 1, "DEBIT"), (2, 9, None)],
        **card_defaults
    )
    payments = [
        (1, "CARD", "SUCCESS", Decimal(5), 1, 1, 1, "KA", APRIL),
        (2, "CARD", "SUCCESS", Decimal(5), 1, 1, 2, "KA", APRIL),
        (3, "CARD", "success", Decimal(7), 1, 2, 1, "KA ", APRIL),
        (4, "CARD", "SUCCESS", None, 2, 2, 3, "KA", JULY),
        (5, "CARD", None, Decimal(1), 1, 3, 1, "KA", None),
        (6, "CARD", "SUCCESS", Decimal(-2), None, 1, 1, "KA", APRIL),
        (7, "upi", "success", Decimal(1), None, 1, 1, "KA", APRIL),
        (8, "UPI", "PENDING", Decimal(1), 1, 1, 1, "KA", JULY),
    ]
    columns = "transaction_id transaction_type status amount card_id merchant_id user_id state_code transaction_ts"
    write_table("payments", columns, payments, 2, currency="INR")
    disputes = [
        (1, 1, "OPEN", date(2026, 6, 30)),
        (2, 99, "OPEN", date(2026, 3, 31)),
        (3, 1, "Open", None),
    ]
    write_table(
        "disputes",
        "dispute_id transaction_id status opened_date",
        disputes,
        2,
        reason="",
    )

    events = [
        ("node_start", "a", 900),
        *(("node_end", "a", ms) for ms in (1, 4, 4, None)),
        ("node_error", "a", 11),
    ]
    lines = [
        json.dumps(dict(zip(("event", "node", "elapsed_ms"), event)))
        for event in [*events, ("node_start", "A")]
    ]
    lines += [None, lines[1][:-1], '{"event": "node_end", "node": 5}']
    write_table(
        "file_lines",
        "line_no line_text",
        list(enumerate(lines, 1)),
        2,
        file_id=1,
        file_name="t.jsonl",
    )
    return lambda job_name: set(
        to_sorted_tuples(find_jobs()[job_name](spark, str(data_dir)))
    )


def test_success_rates_keep_unknown_statuses_in_the_denominator(run):
    assert run("success_rate_upi_vs_card") == {("CARD", Decimal("66.67")), ("UPI", 0)}


def test_follow_up_turn_filters_breakdown_to_one_row(run):
    first_turn_breakdowns = {
        "rail_volume": {"UPI": 1, "CARD": 6, "upi": 1},
        "group_gmv": {"Essential": 8, "Discretionary": None},
        "dispute_status": {"OPEN": 2, "Open": 1},
        "state_volume": {"KA": 4, "KA ": 1},
    }
    assert run("narrowed_breakdowns") == {
        (topic, turn_no, *group)
        for topic, groups in first_turn_breakdowns.items()
        for index, group in enumerate(groups.items())
        for turn_no in ([1] if index else [1, 2])
    }


def test_issuing_vs_settlement_excludes_unmatched_banks(run):
    assert run("issuing_vs_settlement_bank") == {
        (1, 1, "One", "One", 2, 10),
        (1, 2, "One", "Two", 1, None),
    }


def test_disputes_are_grouped_by_quarter_opened(run):
    assert run("dispute_rate_by_quarter") == {
        (date(2026, 1, 1), 1, 0, None),
        (date(2026, 4, 1), 1, 3, Decimal("33.3333")),
        (date(2026, 7, 1), 0, 1, 0),
    }


def test_length_checks_count_code_points_and_empty_strings_are_not_null(run):
    assert run("required_and_length_violations") == {
        ("users", "3", "state_code", "null"),
        ("cards", "2", "card_type", "null"),
        ("payments", "3", "state_code", "too_long"),
        ("payments", "4", "amount", "null"),
        ("payments", "5", "status", "null"),
        ("payments", "5", "transaction_ts", "null"),
        ("disputes", "3", "opened_date", "null"),
    }


def test_allowed_values_require_exact_match(run):
    assert run("allowed_value_violations") == {
        ("states", "region", "north", 1),
        ("payments", "transaction_type", "upi", 1),
        ("payments", "status", "success", 2),
        ("disputes", "status", "Open", 1),
    }


def test_result_comparison_detects_mismatched_occurrence_counts(run):
    assert run("large_result_comparison") == {
        ("South", 5, 2, 1),
        ("north", 5, 0, 1),
        ("South", None, 1, 0),
    }


def test_node_latencies_use_end_and_error_events(run):
    assert run("trace_node_stats") == {
        ("a", 1, 4, 1, 5.0, 4.0, 11.0),
        ("A", 1, 0, 0, None, None, None),
    }
