"""Conversations and benchmark runs whose turns use newly generated answers. All questions and replies are synthetic."""

import re
import time
from datetime import datetime
from decimal import Decimal

import pytest

from tallyrail.catalog import BUSINESS_TABLES
from tallyrail.plans.evaluation.fresh_run import benchmark_call_ledger
from tallyrail.sources.stored import StoredTable
from tests.support import append_rows, count_started_jobs, records, to_sorted_tuples

COUNT_SQL = "SELECT count(*) FROM payments"
COUNT_BY_TYPE_SQL = "SELECT transaction_type, count(*) FROM payments GROUP BY 1"
REPLIES = {
    "how many": [f"```sql\n{COUNT_SQL};\n```"],
    "by rail": ["SELECT typo", COUNT_BY_TYPE_SQL],
    "wipe": ["DELETE FROM users"],
}


@pytest.fixture
def folder(tmp_path):
    types_and_states = [("UPI", "KA"), ("UPI", "XY"), ("CARD", "KA")]
    payments = [
        {"transaction_id": n, "transaction_type": txn_type, "state_code": code}
        for n, (txn_type, code) in enumerate(types_and_states)
    ]
    for name in BUSINESS_TABLES:
        append_rows(tmp_path, name, payments * 2 if name == "payments" else [])
    context_doc = {
        "doc_id": 1,
        "doc_type": "table",
        "title": "payments",
        "body": "one row each",
    }
    append_rows(tmp_path, "context_docs", [context_doc])
    recorded_replies = [
        {
            "reply_id": 1,
            "question": question,
            "attempt_no": attempt_no,
            "model_reply": reply,
        }
        for question, replies in REPLIES.items()
        for attempt_no, reply in enumerate(replies, 1)
    ]
    append_rows(
        tmp_path,
        "model_replies",
        [row | {"reply_id": n} for n, row in enumerate(recorded_replies)],
    )
    return tmp_path


def make_requests(conversation_id, first_id, *questions):
    """Build request rows one minute apart. A question of None produces a reset request."""
    return [
        {
            "request_id": n,
            "conversation_id": conversation_id,
            "request_ts": datetime(2026, 1, 1, *divmod(n, 60)),
        }
        | {"request_type": "ask" if question else "reset", "question": question}
        for n, question in enumerate(questions, first_id)
    ]


def items(parent_ids, question="how many"):
    defaults = {
        "run_label": "a",
        "category": "c",
        "expected_reject": False,
        "question": question,
        "gold_sql": COUNT_SQL,
    }
    return [
        defaults | {"item_id": item_id, "depends_on": parent_id}
        for item_id, parent_id in parent_ids.items()
    ]


def test_chained_items_count_history_tokens_with_few_extra_jobs(spark, folder):
    def run_benchmark(label):
        jobs_before = count_started_jobs(spark)
        ledger_df = benchmark_call_ledger(
            spark, str(folder), str(folder / "out"), label
        )
        return {
            (row["item_id"], row["call_no"]): row for row in records(ledger_df)
        }, count_started_jobs(spark) - jobs_before

    extra_items = [*items({50: None}, "by rail"), *items({51: 99}, "unrecorded")]
    append_rows(
        folder,
        "eval_records",
        [
            item | {"run_label": "b"}
            for item in items(dict.fromkeys(range(20))) + extra_items
        ],
    )
    independent_calls, independent_jobs = run_benchmark("alone")
    append_rows(folder, "eval_records", items({n: n - 1 for n in range(20)}))
    chained_calls, chained_jobs = run_benchmark("chained")
    assert chained_jobs < 1.25 * independent_jobs

    # Word counts: 7 for headings, 5 for the document, 9 for empty history, and 6 per history turn plus its two texts.
    columns = ("call_name", "input_tokens", "output_tokens")
    assert {
        key: tuple(map(row.get, columns))
        for key, row in chained_calls.items()
        if key[0] in (0, 19, 50, 51)
    } == {
        (0, 1): ("generate_sql", 12 + 9 + 2, 5),
        (0, 2): ("summarize", 2 + 4, 3),
        (19, 1): ("generate_sql", 12 + 19 * (6 + 2 + 4) + 2, 5),
        (19, 2): ("summarize", 2 + 4, 3),
        (50, 1): ("generate_sql", 23, 2),
        (50, 2): ("generate_sql", 23, 9),
        (50, 3): ("summarize", 2 + 9, 3),
        (51, 1): ("generate_sql", 22, 0),
    }
    assert independent_calls[19, 1]["cost_usd"] == Decimal(23 * 3 + 5 * 15) / 10**6
    assert all(row["elapsed_ms"] >= 0 for row in chained_calls.values())
    summary_df = StoredTable(spark, folder / "out" / "summary", "json").read()
    assert to_sorted_tuples(
        summary_df.select("run_label", "input_tokens", "cost_is_real")
    ) == [
        (label, sum(row["input_tokens"] for row in calls.values()), False)
        for label, calls in (("alone", independent_calls), ("chained", chained_calls))
    ]
