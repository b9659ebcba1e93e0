"""Test jobs against hand-calculated results, using synthetic data with nulls, ties and duplicates."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyrail.jobs import find_jobs
from tests.support import append_rows, to_sorted_tuples


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")

    def write_table(name, columns, rows, copies=1):
        append_rows(
            data_dir, name, [dict(zip(columns.split(), row)) for row in rows] * copies
        )

    write_table("states", "state_code state_name region", [("KA", "Kavela", "South")])
    write_table("banks", "bank_id bank_name", [(1, "One")])
    write_table(
        "merchant_categories",
        "category_id category_name",
        [(1, "Food"), (2, "Food"), (3, "Toys")],
    )
    users = [
        (1, "Zed", "KA"),
        (2, None, "KA"),
        (3, "Ann", "KA"),
        (4, "Bob", "ka"),
        (5, "Cy", None),
    ]
    write_table(
        "users",
        "user_id full_name state_code user_segment",
        [(*user, "Premium") for user in users],
    )
    merchants = [(1, "b", 1), (2, None, 2), (3, "B", 3), (4, "b", 1), (5, "lost", 9)]
    write_table(
        "merchants",
        "merchant_id merchant_name category_id settlement_bank_id",
        [(*row, 1) for row in merchants],
    )
    write_table("cards", "card_id user_id bank_id", [(1, 1, None), (2, -64, 1)])
    payments = [
        (10, 1, 1, "SUCCESS", Decimal(5)),
        (11, 4, 65, "FAILED", None),
        (12, 2, 65, "SUCCESS", Decimal(7)),
        (13, 3, None, "success", Decimal(1)),
        (14, 5, 1, "SUCCESS", Decimal(1)),
        (15, 77, 1, "SUCCESS", Decimal(1)),
        (16, None, 1, "SUCCESS", Decimal(1)),
    ]
    write_table(
        "payments", "transaction_id merchant_id user_id status amount", payments, 2
    )
    disputes = [
        (1, 10, "OPEN"),
        (2, 10, "OPEN"),
        (3, 11, "OPEN"),
        (4, 12, "OPEN"),
        (5, 13, None),
        (6, 2**40, "OPEN"),
    ]
    write_table(
        "disputes",
        "dispute_id transaction_id status",
        [*disputes, (7, None, "OPEN")],
        2,
    )

    call = {
        "provider": "borel",
        "model": "borel-4",
        "call_name": "sql",
        "input_tokens": 1000,
        "output_tokens": 100,
    }
    token_usage = [
        [call, call, None],
        [call | {"model": None, "output_tokens": None}],
        None,
    ]
    requests = [
        (request_id, calls, datetime(2026, 6, 1))
        for request_id, calls in enumerate(token_usage)
    ]
    write_table("chat_requests", "request_id token_usage request_ts", requests, 2)

    write_table(
        "context_docs",
        "doc_id doc_type title body",
        [(1, "table", "tea", "tea"), (2, "table", "jam", "jam")],
    )
    result_rows = [[{"kind": "int", "val": "1"}]]
    eval_items = [
        (
            "after",
            1,
            "tea",
            None,
            None,
            False,
            ["tea", "jam", "jam", None],
            result_rows,
        ),
        ("after", 2, "jam", 1, "down", False, ["jam"], result_rows),
        ("after", 3, "?", 2, None, False, ["tea"], []),
        ("after", 4, "self", 4, None, False, [None], result_rows),
        ("before", 1, "old", None, None, True, ["old"], result_rows),
        ("before", 2, "old", 9, None, True, None, result_rows),
        ("before", 3, "new", 1, None, False, None, result_rows),
    ]
    columns = "run_label item_id question depends_on crash_error agent_failed expected_titles agent_rows"
    write_table(
        "eval_records",
        f"{columns} gold_rows expected_reject category",
        [(*i, result_rows, False, i[0]) for i in eval_items],
        2,
    )
    return lambda job_name: find_jobs()[job_name](spark, str(data_dir))


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("merchant_directory", [3, 1, 4, 2]),
        ("premium_users_with_region", [3, 1, 2]),
        ("open_disputes_with_amount", [4, 1, 2, 3]),
    ],
)
def test_output_is_sorted_with_nulls_last(run, name, ids):
    assert [row[0] for row in run(name).collect()] == ids


EXPECTED = {
    "foreign_key_orphans": [
        ("cards", "user_id", "-64", "users", 1),
        ("disputes", "transaction_id", str(2**40), "payments", 1),
        ("merchants", "category_id", "9", "merchant_categories", 1),
        ("payments", "merchant_id", "77", "merchants", 1),
        ("payments", "user_id", "65", "users", 2),
        ("users", "state_code", "ka", "states", 1),
    ],
    "top_merchants_by_volume": [(1, "b", 2), (2, "B", 1), (3, "lost", 1), (4, None, 1)],
    "dispute_rate_by_category": [("Food", 2, 4, Decimal(200)), ("Toys", 0, 1, None)],
    "token_cost": [
        (date(2026, 6, 1), "borel", "borel-4", "sql", 2, 2000, 200, Decimal("0.007")),
        (date(2026, 6, 1), "borel", None, "sql", 1, 1000, 0, Decimal("0.003")),
    ],
    "eval_item_regressions": [
        (1, "after", "fixed", "guardrail"),
        (3, "after", "broken", "result"),
    ],
    "eval_dependency_threads": [
        ("after", 1, 1, 0, 0, "tea"),
        ("after", 2, 1, 1, 1, "tea jam"),
        ("after", 3, 1, 2, 1, "tea ?"),
        ("after", 4, 4, 0, 0, "self"),
        ("before", 1, 1, 0, 0, "old"),
        ("before", 2, 2, 0, 0, "old"),
        ("before", 3, 1, 1, 1, "old new"),
    ],
    "retrieval_recall_by_k": [
        (1, 3, Decimal("0.444")),
        *((k, 3, Decimal("0.667")) for k in range(2, 9)),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_output_matches_expected_rows(run, name):
    assert to_sorted_tuples(run(name)) == EXPECTED[name]
