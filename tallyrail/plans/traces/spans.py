"""Reconstruct spans and per-turn execution paths from the order of trace events."""

from pyspark.sql import DataFrame, SparkSession

from tallyrail.functions.expressions import (
    case_when,
    named_columns,
    collect_ordered_list,
)
from tallyrail.operators.sequences import Sequences
from tallyrail.plans.traces.events import trace_events
from tallyrail.sources.tables import Tables

# A single trace file can hold much of the data, so process files in blocks of lines to limit skew.
LINES_PER_BLOCK = 16_384

_IS_START = "event = 'node_start'"


def trace_span_pairing(
    spark: SparkSession, folder: str, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Pair each start with its node's next event in the file, and label the span ``ok``, ``error`` or ``unfinished``."""
    node_sequences = Sequences(
        ("file_id", "node"), ("line_no",), f"line_no DIV {lines_per_block}"
    )
    return (
        node_sequences.neighbors(
            trace_events(Tables(spark, folder)),
            "struct(event, line_no, latency_ms)",
            following=1,
        )
        .filter(_IS_START)
        .selectExpr(
            "file_id",
            "line_no AS start_line",
            "node",
            """CASE following.event WHEN 'node_end' THEN 'ok' WHEN 'node_error' THEN 'error'
                    ELSE 'unfinished' END AS outcome""",
            "if(following.event = 'node_start', NULL, following.line_no) AS end_line",
            "following.latency_ms AS elapsed_ms",
        )
    )


def trace_turn_paths(
    spark: SparkSession, folder: str, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Return each turn's route, retries, total latency and outcome. Each ``retrieve_context`` start begins a new turn."""
    file_sequences = Sequences(
        ("file_id",), ("line_no",), f"line_no DIV {lines_per_block}"
    )
    turn_start = f"if({_IS_START} AND node = 'retrieve_context', line_no, NULL)"
    outcome = case_when(
        [
            ("bool_or(event = 'node_error')", "'crash'"),
            ("bool_or(event = 'node_end' AND node = 'handle_failure')", "'fail'"),
            ("bool_or(event = 'node_end' AND node = 'summarize')", "'summarize'"),
        ],
        otherwise="'incomplete'",
    )
    return (
        file_sequences.running(
            trace_events(Tables(spark, folder)), "max", start_line=turn_start
        )
        .filter("start_line IS NOT NULL")
        .groupBy("file_id", "start_line")
        .agg(
            *named_columns(
                route=f"array_join({collect_ordered_list('node', 'line_no', where=_IS_START)}, '>')",
                retries=f"int(greatest(count_if({_IS_START} AND node = 'generate_sql') - 1, 0))",
                total_ms="coalesce(sum(latency_ms), 0)",
                outcome=outcome,
            )
        )
    )
