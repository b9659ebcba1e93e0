"""Streaming jobs over the assistant's requests and traces: sessions, SQL screening counts and node health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyrail.functions.expressions import named_columns, quote
from tallyrail.functions.periods import hour_start
from tallyrail.operators.frames import repartition_small_input
from tallyrail.plans.conversations.sessions import (
    extract_session_events,
    summarize_sessions,
)
from tallyrail.plans.guardrails.replies import ATTEMPT, DECISION, REPLIES, attempts_of
from tallyrail.plans.guardrails.screen import screen_in_bulk
from tallyrail.plans.traces.events import LATENCY, TRACE_SUFFIX, parse_lines
from tallyrail.plans.traces.latency import EVENT_COUNTS
from tallyrail.sources.scratch import new_scratch_path
from tallyrail.sources.stored import StoredTable
from tallyrail.sources.tables import Tables
from tallyrail.streaming.runtime import (
    BatchTable,
    upsert_totals,
    with_deduplication,
    start,
)
from tallyrail.streaming.session_store import SessionStore


def start_session_stream(
    tables: Tables, output: str, interval: str | None = None
) -> StreamingQuery:
    """Stream session events into the :class:`SessionStore` at ``output``. Micro-batches never read stored state."""
    store = SessionStore(tables.spark, output)
    return start(
        extract_session_events(tables.stream("chat_requests")),
        store.add,
        output,
        interval,
    )


def stream_session_store(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Summarize each session with at least one turn. Late turns and resets are applied in event-time order."""
    output = output or new_scratch_path(spark, "sessions-stream")
    start_session_stream(Tables(spark, folder), output).awaitTermination()
    return summarize_sessions(SessionStore(spark, output).histories())


def start_reply_stream(
    tables: Tables, output: str, interval: str | None = None
) -> StreamingQuery:
    """Screen new requests' SQL attempts, append them to ``audit`` partitioned by ``decision``, and update ``counts``."""
    group_columns = ["request_day", "verdict"]

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        spark = requests.sparkSession
        attempts = screen_in_bulk(
            attempts_of(repartition_small_input(requests)),
            "cleaned_sql",
            spread_by=ATTEMPT,
        ).selectExpr(
            *ATTEMPT,
            *group_columns,
            "offenders",
            "message",
            "cleaned_sql",
            f"{DECISION} AS decision",
        )
        audit_table = BatchTable(spark, f"{output}/audit", attempts.schema)
        audit_table.add(attempts, batch_id, "decision")
        grouped = audit_table.read(f"batch_id = {batch_id}").groupBy(*group_columns)
        batch_counts = grouped.agg(
            *named_columns(
                n_attempts="count(*)", n_requests="count(DISTINCT request_id)"
            )
        )
        aggregations = {"n_attempts": "sum", "n_requests": "sum"}
        upsert_totals(
            StoredTable(spark, f"{output}/counts"),
            batch_counts,
            group_columns,
            aggregations,
            batch_id,
        )

    request_stream = tables.stream("chat_requests").selectExpr(
        "request_id", "date(request_ts) AS request_day", REPLIES
    )
    return start(
        request_stream,
        with_deduplication(["request_id"], output, process_batch),
        output,
        interval,
    )


def stream_sql_screen(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return attempt and request counts per day and verdict."""
    output = output or new_scratch_path(spark, "screen-stream")
    start_reply_stream(Tables(spark, folder), output).awaitTermination()
    return StoredTable(spark, f"{output}/counts").read()


def start_trace_stream(
    tables: Tables, output: str, interval: str | None = None
) -> StreamingQuery:
    """Stream trace metrics into the ``health`` table. Each micro-batch upserts the affected hours and nodes."""
    dedup_key = ["file_id", "line_no"]
    group_columns = ["hour_start", "node"]
    aggregations = dict.fromkeys([*EVENT_COUNTS, "n_latencies", "total_ms"], "sum") | {
        "max_ms": "max"
    }

    def parse_events(lines: DataFrame) -> DataFrame:
        events = parse_lines(repartition_small_input(lines), "elapsed_ms").filter(
            "is_event"
        )
        return events.select(
            *dedup_key,
            "node",
            "event",
            *named_columns(hour_start=hour_start("written_ts"), ms=LATENCY),
        )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        count_exprs = (
            f"bigint(event = '{event_type}') AS {name}"
            for name, event_type in EVENT_COUNTS.items()
        )
        latency_exprs = (
            "bigint(ms IS NOT NULL) AS n_latencies",
            "ms AS total_ms",
            "ms AS max_ms",
        )
        metrics = events.selectExpr(*group_columns, *count_exprs, *latency_exprs)
        health_table = StoredTable(events.sparkSession, f"{output}/health")
        upsert_totals(
            health_table,
            metrics,
            group_columns,
            aggregations,
            batch_id,
            "try_divide(total_ms, n_latencies) AS mean_ms",
        )

    trace_stream = tables.stream("file_lines").filter(
        f"endswith(file_name, {quote(TRACE_SUFFIX)})"
    )
    return start(
        trace_stream,
        with_deduplication(dedup_key, output, process_batch, prepare=parse_events),
        output,
        interval,
    )


def stream_node_health(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return call counts, error counts and latency per hour and node.

    Late lines count toward their original hour, and malformed lines are skipped.
    """
    output = output or new_scratch_path(spark, "node-health")
    start_trace_stream(Tables(spark, folder), output).awaitTermination()
    health = StoredTable(spark, f"{output}/health").read()
    return health.selectExpr("hour_start", "node", *EVENT_COUNTS, "mean_ms", "max_ms")
