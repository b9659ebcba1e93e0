"""Tests for trace log parsing and analysis. The malformed lines are synthetic."""

import json

import pytest

from tallyrail.equivalent_sql import equivalent_sql
from tallyrail.plans.traces import events, latency, spans
from tallyrail.sources.stored import StoredTable
from tests.support import (
    assert_same_rows,
    run_duckdb_sql,
    get_sample_data_dir,
    to_sorted_tuples,
)

START_EVENT = '{"event": "node_start", "node": "a"}'
INVALID_EVENT_LINES = [
    "",
    "Traceback (most recent call last):",
    START_EVENT[:-1],
    START_EVENT + " and more",
    START_EVENT + START_EVENT,
    START_EVENT + "," + START_EVENT,
    START_EVENT + "]}",
    f"[{START_EVENT}]",
    START_EVENT.replace('"', "'"),
    START_EVENT[:-1] + ', "elapsed_ms": 12abc}',
    '{"event": "node_start", "node": 5}',
    '{"event": "node_start", "node": null}',
    '{"event": "NODE_START", "node": "a"}',
    '{"Event": "node_start", "node": "a"}',
    "null",
]
# Pairs of optional input fields and the expected parsed (elapsed_ms, output_keys, output_preview, error).
FIELD_PARSING_CASES = [
    (
        {"elapsed_ms": 3, "output_keys": [], "error": 'a\n"é"', "other": {"x": [1]}},
        (3.0, [], None, 'a\n"é"'),
    ),
    (
        {"elapsed_ms": 1e-7, "output_keys": ["b", "1"], "output_preview": ""},
        (1e-7, ["b", "1"], "", None),
    ),
    (
        {
            "elapsed_ms": "3",
            "output_keys": ["b", 1],
            "output_preview": 5,
            "error": {"a": 1},
        },
        (None,) * 4,
    ),
    (
        {
            "elapsed_ms": True,
            "output_keys": "b",
            "output_preview": None,
            "error": ["x"],
        },
        (None,) * 4,
    ),
    ({"elapsed_ms": [1], "output_keys": ["b", None]}, (None,) * 4),
    (
        {"output_preview": "😀" * 2001},
        (None, None, "😀" * 2000 + "...(truncated)", None),
    ),
]


def test_invalid_events_are_quarantined_and_mistyped_fields_are_null(spark, tmp_path):
    lines = [
        " " + json.dumps({"node": "a", **fields, "event": "node_end"})
        for fields, _ in FIELD_PARSING_CASES
    ]
    (tmp_path / "run.jsonl").write_text("\n".join(lines + INVALID_EVENT_LINES))
    events_df = events.trace_events_parse(spark, str(tmp_path), str(tmp_path / "out"))
    assert to_sorted_tuples(events_df) == [
        (1, line_no, "node_end", "a", *expected)
        for line_no, (_, expected) in enumerate(FIELD_PARSING_CASES, 1)
    ]
    quarantine_df = (
        StoredTable(spark, tmp_path / "out").read().filter("kind = 'quarantine'")
    )
    assert {
        text for (text,) in to_sorted_tuples(quarantine_df.select("line_text"))
    } == set(INVALID_EVENT_LINES)


@pytest.mark.parametrize("query", [spans.trace_span_pairing, spans.trace_turn_paths])
def test_spans_and_turns_cross_block_boundaries(spark, no_broadcast, query):
    data_dir = get_sample_data_dir("sf0.01")
    assert_same_rows(
        query(spark, data_dir, lines_per_block=3),
        run_duckdb_sql(data_dir, equivalent_sql(query.__name__)),
    )


def test_approx_percentile_rank_error_is_within_half_a_percent(spark):
    data_dir = get_sample_data_dir("sf0.1")
    latencies_sql = "SELECT node, list(latency ORDER BY latency) FROM trace_events WHERE latency NOTNULL GROUP BY node"
    sorted_latencies = dict(
        to_sorted_tuples(
            run_duckdb_sql(
                data_dir, f"WITH {equivalent_sql('_trace_events')} {latencies_sql}"
            )
        )
    )
    actual = to_sorted_tuples(latency.approx_latency_percentiles(spark, data_dir))
    assert {node: n for node, n, *_ in actual} == {
        node: len(values) for node, values in sorted_latencies.items()
    }
    for node, n, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            allowed_range = sorted_latencies[node][
                int((quantile - 0.005) * (n - 1))
                - 1 : int((quantile + 0.005) * (n - 1))
                + 2
            ]
            assert allowed_range[0] <= estimate <= allowed_range[-1]
