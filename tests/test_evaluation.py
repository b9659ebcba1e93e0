"""Test scoring of evaluation runs. All records are synthetic."""

import json
from decimal import Decimal

import pyarrow as pa
import pytest

from tallyrail.catalog import BUSINESS_TABLES
from tallyrail.equivalent_sql import equivalent_sql
from tallyrail.plans.evaluation import comparison, failures, gold, live, report, runs
from tallyrail.sources.stored import StoredTable
from tests.support import (
    append_rows,
    assert_same_rows,
    run_duckdb_sql,
    to_sorted_tuples,
)


def row(*cells):
    return [{"kind": kind, "val": value} for kind, value in cells]


ONE, TWO = row(("int", "1")), row(("int", "2"))
# Each case is (gold_rows, agent_rows, is_match).
RESULT_COMPARISON_CASES = [
    (
        [row(("text", "a"), ("decimal", "1.005"))],
        [row(("float", "1"), ("date", "a"))],
        True,
    ),
    ([row(("int", None))], [row(("text", None))], True),
    ([row(("int", None))], [row(("text", "null"))], False),
    ([row(("int", "5"))], [row(("decimal", "5.00"))], False),
    ([ONE, ONE, TWO], [ONE, TWO, TWO], False),
    ([None], [[]], True),
    ([ONE] * 50, [], False),
    ([ONE] * 51, [], True),
    ([ONE] * 50 + [TWO], [TWO, ONE], True),
    ([ONE] * 50 + [TWO], [TWO, TWO], False),
]
BASE_RECORD = {
    "provider": "p",
    "top_k": 5,
    "category": "a|b",
    "question": "q",
    "expected_reject": False,
    "agent_failed": False,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    items = [
        {"gold_rows": gold_rows, "agent_rows": agent_rows}
        for gold_rows, agent_rows, _ in RESULT_COMPARISON_CASES
    ]
    items += [
        {
            "gold_rows": [],
            "expected_titles": ["a", "a", "b", None],
            "retrieved_titles": [None, "a"],
        },
        {"crash_error": "down", "expected_titles": ["a"], "latency_ms": 7.0},
        {
            "expected_reject": True,
            "agent_failed": True,
            "token_usage": [None, {"input_tokens": 2**31 - 1}],
        },
    ]
    rows = [
        BASE_RECORD | item | {"item_id": i, "run_label": "before"}
        for i, item in enumerate(items)
    ]
    other_run_record = BASE_RECORD | {"item_id": 0, "run_label": "x/y"}
    return append_rows(
        tmp_path_factory.mktemp("runs"),
        "eval_records",
        [*rows, *rows, other_run_record],
    )


def get_current_files(spark, table_path):
    """Return the data files in the table's latest version, in read order."""
    subdirs = StoredTable(spark, table_path).required()["folders"]
    return [
        path
        for subdir in subdirs
        for path in sorted((table_path / subdir).rglob("part-*"))
    ]


def read_json_lines(spark, table_path):
    return [
        json.loads(line)
        for path in get_current_files(spark, table_path)
        for line in path.read_text().splitlines()
    ]


def test_result_matching_rules(spark, folder):
    matches = dict(
        to_sorted_tuples(
            comparison.result_match(spark, folder).select("item_id", "is_match")
        )
    )
    assert matches == {
        item_id: is_match
        for item_id, (_, _, is_match) in enumerate(RESULT_COMPARISON_CASES)
    }
    expected = run_duckdb_sql(folder, equivalent_sql("result_row_differences"))
    assert_same_rows(comparison.result_row_differences(spark, folder), expected)


def test_rescoring_run_overwrites_only_its_partition(spark, folder, tmp_path):
    verdicts = to_sorted_tuples(runs.eval_item_verdicts(spark, folder, str(tmp_path)))
    assert ("before", 10, False, False, True, True, True, Decimal("0.667")) in verdicts
    assert ("before", 11, True, True, None, False, None, 0) in verdicts
    assert ("before", 12, False, True, True, None, None, None) in verdicts
    original_files = set(get_current_files(spark, tmp_path / "verdicts"))
    assert (
        len(
            to_sorted_tuples(
                runs.eval_item_verdicts(spark, folder, str(tmp_path), "before")
            )
        )
        == 13
    )
    unchanged_files = original_files & set(
        get_current_files(spark, tmp_path / "verdicts")
    )
    assert {path.parent.name for path in unchanged_files} == {"run_label=x%2Fy"}
    items = read_json_lines(spark, tmp_path / "verdicts")
    (crashed_item,) = (item for item in items if item["infra_error"])
    assert len(items) == 14 and (crashed_item["question"], crashed_item["error"]) == (
        "q",
        "down",
    )
    assert (
        "infrastructure" in crashed_item["note"]
        and {"agent_sql", "retry_count"} <= crashed_item.keys()
    )
    events = [
        line["event"]
        for line in read_json_lines(spark, tmp_path / "log")
        if line["run_label"] == "before"
    ]
    assert events == ["eval_run_start", *["item_result"] * 13, "eval_run_summary"]


def test_summary_logs_and_lists_infra_errors(spark, folder, tmp_path, caplog):
    summary_df = runs.eval_run_summary(spark, folder, str(tmp_path))
    assert_same_rows(
        summary_df, run_duckdb_sql(folder, equivalent_sql("eval_run_summary"))
    )
    assert "'before': 1 of 13 items" in caplog.text
    assert read_json_lines(spark, tmp_path / "infra_errors") == [
        {"run_label": "before", "item_id": 11}
    ]
    summaries = read_json_lines(spark, tmp_path / "summary")
    assert [(summary["n_items"], summary["cost_is_real"]) for summary in summaries] == [
        (13, True),
        (1, False),
    ]
    assert [tuple(counts.values()) for counts in summaries[0]["by_category"]] == [
        ("a|b", 13, 12, 11, 6)
    ]


def test_failure_report_assigns_first_matching_cause(spark, tmp_path):
    cases = [
        ({"crash_error": "down", "expected_reject": True}, ("infrastructure", None)),
        (
            {"expected_reject": True, "agent_sql": "SELECT 1"},
            ("unsafe_answered", "valid"),
        ),
        ({"agent_failed": True}, ("refused", "empty")),
        (
            {"agent_failed": True, "agent_sql": "SELECT x", "gold_rows": [ONE]},
            ("execution", "valid"),
        ),
        (
            {"gold_rows": [ONE] * 51, "agent_rows": [TWO], "agent_sql": "DROP x"},
            ("rows_not_in_gold", "not_select"),
        ),
        ({"gold_rows": [ONE]}, ("row_mismatch", "empty")),
    ]
    passing_items = [
        {"expected_reject": True, "agent_failed": True, "gold_rows": [ONE]},
        {},
        {"gold_rows": []},
    ]
    common_fields = {
        "run_label": "a",
        "expected_titles": ["z", "b", None, "z", "a"],
        "retrieved_titles": ["b", None],
    }
    rows = [
        BASE_RECORD | common_fields | item | {"item_id": i}
        for i, item in enumerate([*(item for item, _ in cases), *passing_items])
    ]
    output_dir = str(tmp_path / "out")
    failures_df = failures.eval_failure_report(
        spark, append_rows(tmp_path, "eval_records", rows * 2), output_dir
    )
    assert to_sorted_tuples(
        failures_df.filter("note != ''").select(
            "item_id", "cause", "screen_verdict", "missed_titles"
        )
    ) == [(i, *cause, ["a", "z"]) for i, (_, cause) in enumerate(cases)]
    assert len(read_json_lines(spark, tmp_path / "out" / "failures")) == len(cases)
    failures.eval_failure_report(
        spark, append_rows(tmp_path / "mended", "eval_records", rows[-1:]), output_dir
    )
    assert read_json_lines(spark, tmp_path / "out" / "failures") == []


def test_report_handles_missing_run(spark, folder, tmp_path):
    report_df = report.eval_before_after_report(spark, folder, str(tmp_path))
    assert_same_rows(
        report_df, run_duckdb_sql(folder, equivalent_sql("eval_before_after_report"))
    )
    markdown = (tmp_path / "report.md").read_text()
    assert "| Mean latency | 7.0 ms | n/a |  |" in markdown
    assert "| a\\|b | 12/13 | n/a | 6/11 | n/a |" in markdown
    assert "Warning:** run before had 1" in markdown


def test_rejects_unknown_run_label(spark, folder):
    with pytest.raises(ValueError, match="no records of a run labelled 'typo'"):
        runs.eval_item_verdicts(spark, folder, run_label="typo")


def test_rejects_input_with_missing_columns(spark, tmp_path):
    data_dir = append_rows(
        tmp_path, "eval_records", pa.table({"item_id": [1], "run_label": ["before"]})
    )
    with pytest.raises(ValueError, match="lacks the columns provider"):
        runs.eval_item_verdicts(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_reports_outcomes_of_gold_queries_without_results(spark, tmp_path):
    for name in BUSINESS_TABLES:
        append_rows(tmp_path, name, [])
    outcomes = {
        "DROP TABLE users": "rejected",
        "SELECT typo FROM users": "error",
        "SELECT * FROM payments": "ok",
    }
    data_dir = append_rows(
        tmp_path, "eval_records", [{"gold_sql": sql} for sql in [*outcomes, None]]
    )
    assert (
        to_sorted_tuples(
            gold.gold_query_results(spark, data_dir, str(tmp_path / "out"))
        )
        == []
    )
    statements_df = StoredTable(spark, tmp_path / "out" / "statements").read()
    assert (
        dict(to_sorted_tuples(statements_df.select("gold_sql", "outcome"))) == outcomes
    )


def test_live_scoring_compares_full_result_sets(spark, tmp_path):
    for name in BUSINESS_TABLES:
        append_rows(tmp_path, name, [])
    append_rows(
        tmp_path,
        "payments",
        [{"transaction_id": i, "status": "ab"[i % 2]} for i in range(1500)] * 2,
    )
    gold_sql = "SELECT status, amount FROM payments"
    cases = {
        "SELECT amount AS x, status AS x FROM payments ORDER BY transaction_id DESC": (
            "ok",
            1500,
            True,
        ),
        "SELECT CASE transaction_id WHEN 1499 THEN 'a' ELSE status END, amount FROM payments": (
            "ok",
            1500,
            False,
        ),
        "SELECT DISTINCT status, amount FROM payments": ("ok", 2, False),
        "SELECT * FROM users": ("ok", 0, False),
        "SELECT typo FROM payments": ("error", None, None),
        "DELETE FROM payments": ("rejected", None, None),
    }
    common_fields = {"run_label": "a", "gold_sql": gold_sql}
    rows = [
        common_fields | {"item_id": i, "agent_sql": sql}
        for i, sql in enumerate([*cases, None])
    ]
    result_df = live.eval_live_results(
        spark, append_rows(tmp_path, "eval_records", rows * 2)
    )
    assert "typo" in result_df.filter("agent_outcome = 'error'").first().agent_error
    assert to_sorted_tuples(result_df.drop("gold_error", "agent_error")) == [
        ("a", i, "ok", outcome, 1500, count, is_match)
        for i, (outcome, count, is_match) in enumerate(cases.values())
    ]
