"""Test conversation sessions. All chat turns and model replies are synthetic."""

import pytest

from tallyrail.equivalent_sql import equivalent_sql
from tallyrail.plans.conversations.sessions import session_store_state
from tests.support import (
    append_rows,
    assert_same_rows,
    make_synthetic_requests,
    records,
    run_duckdb_sql,
    get_sample_data_dir,
)


@pytest.fixture(scope="module")
def busy_log(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("log")
    for name in ("payments", "disputes", "merchants", "merchant_categories"):
        append_rows(
            data_dir,
            name,
            run_duckdb_sql(get_sample_data_dir("sf0.001"), f"FROM {name}"),
        )
    bodies = ["100% upi", None, "x"]
    context_docs = [
        {"doc_id": i, "doc_type": "table", "title": "t", "body": body}
        for i, body in enumerate(bodies)
    ]
    append_rows(data_dir, "context_docs", context_docs)
    return append_rows(data_dir, "chat_requests", make_synthetic_requests())


def test_rerun_overwrites_session_store(no_broadcast, busy_log, tmp_path):
    first_run = session_store_state(no_broadcast, busy_log, str(tmp_path)).toArrow()
    assert_same_rows(
        first_run.drop_columns("session_id"),
        run_duckdb_sql(busy_log, equivalent_sql("sessions_without_minted_ids")),
    )
    assert len(first_run["session_id"].unique()) == len(first_run)
    assert all(
        row["conversation_id"] in (None, row["session_id"])
        for row in records(first_run)
    )
    assert_same_rows(
        session_store_state(no_broadcast, busy_log, str(tmp_path)), first_run
    )
