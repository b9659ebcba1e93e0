"""The conversation store, which holds each session's turns since its latest reset."""

from pyspark.sql import DataFrame, SparkSession

from tallyrail.functions.expressions import named_columns
from tallyrail.operators.joins import join_dimension
from tallyrail.plans.conversations.turns import MOMENT, conversation_events
from tallyrail.sources.scratch import new_scratch_path
from tallyrail.sources.stored import StoredTable
from tallyrail.sources.tables import Tables


def extract_session_events(requests: DataFrame) -> DataFrame:
    return conversation_events(
        requests, "nullif(conversation_id, '') AS conversation_id", "question"
    )


def get_latest_resets(events: DataFrame) -> DataFrame:
    return (
        events.filter("is_reset")
        .groupBy("session_id")
        .agg(*named_columns(last_reset=f"max({MOMENT})"))
    )


def get_turns_after_reset(turns: DataFrame, resets: DataFrame) -> DataFrame:
    """Deduplicate turns and keep those after their session's latest reset, if any."""
    turns_with_reset = join_dimension(
        turns.distinct(), resets, "session_id", "left", spread_by=["request_id"]
    )
    return turns_with_reset.filter(f"last_reset IS NULL OR {MOMENT} > last_reset").drop(
        "last_reset"
    )


def aggregate_sessions(turns: DataFrame, resets: DataFrame) -> DataFrame:
    """Return one row per session with its deduplicated ``turns`` since the latest reset, oldest first.

    Cleared turns are filtered out before ``collect_list``, so a task buffers only the turns that will be stored.
    """
    return (
        get_turns_after_reset(turns, resets)
        .groupBy("session_id", "conversation_id")
        .agg(
            *named_columns(
                turns="sort_array(collect_list(struct(request_ts, request_id, question)))"
            )
        )
    )


def summarize_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.selectExpr(
        "element_at(turns, 1).request_id AS first_request_id",
        "element_at(turns, -1).request_id AS last_request_id",
        "conversation_id",
        "bigint(size(turns)) AS n_turns",
        "turns.question AS questions",
        "session_id",
    )


def session_store_state(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replay all questions and resets, and store the sessions that still have turns at the end of the log."""
    events = extract_session_events(Tables(spark, folder).landed("chat_requests"))
    sessions = aggregate_sessions(
        events.filter("NOT is_reset"), get_latest_resets(events)
    )
    return summarize_sessions(
        StoredTable(spark, output or new_scratch_path(spark, "sessions")).replace(
            sessions
        )
    )
