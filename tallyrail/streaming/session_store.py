"""Incremental conversation store for streaming jobs. Each micro-batch writes only its own data.

A batch appends its turns to the ``turns`` log and upserts one row per affected session into the ``sessions`` table,
holding the event order (timestamp and request ID) of its last turn and last reset. Both values only increase, so the
upsert does not need to read existing rows, and readers take the maximum. A session whose last reset follows its last
turn is empty and is excluded on read. Results do not depend on the order in which requests arrive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyrail.functions.expressions import named_columns
from tallyrail.operators.frames import literal_frame
from tallyrail.plans.conversations.sessions import (
    aggregate_sessions,
    get_turns_after_reset,
)
from tallyrail.plans.conversations.turns import MOMENT
from tallyrail.sources.files import Location
from tallyrail.sources.stored import Versions
from tallyrail.streaming.runtime import BatchTable

_EVENT_ORDER_TYPE = "struct<request_ts:timestamp_ntz,request_id:bigint>"
_SCHEMAS = {
    "turns": "session_id string, conversation_id string, request_ts timestamp_ntz, request_id bigint, question string",
    "sessions": f"session_id string, last_turn {_EVENT_ORDER_TYPE}, last_reset {_EVENT_ORDER_TYPE}",
}


class SessionStore:
    """Session storage that supports one streaming writer, with concurrent readers and one compaction job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)
        self._compacted = Versions(spark, f"{path}/compacted")

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Idempotently write a batch of turns and resets. It becomes visible once its sessions are written."""
        turns = (
            events.filter("NOT is_reset")
            .drop("is_reset")
            .sortWithinPartitions("session_id")
        )
        event_filters = {"last_turn": "NOT is_reset", "last_reset": "is_reset"}
        agg_exprs = named_columns(
            **{
                name: f"max({MOMENT}) FILTER (WHERE {predicate})"
                for name, predicate in event_filters.items()
            }
        )
        for name, df in (
            ("turns", turns),
            ("sessions", events.groupBy("session_id").agg(*agg_exprs)),
        ):
            BatchTable(self.spark, f"{self.path}/{name}", _SCHEMAS[name]).add(
                df, batch_id
            )

    def sessions(self) -> DataFrame:
        """Return ``session_id``, ``last_turn`` and ``last_reset`` for non-empty sessions, without scanning turns."""
        return self._latest(self._folders()[0]).filter(
            "coalesce(last_turn > last_reset, last_turn IS NOT NULL)"
        )

    def histories(self, session_ids: Sequence[str] | None = None) -> DataFrame:
        """Return the given sessions (all by default) with their ``turns``.

        Files are sorted by session, so looking up a few IDs reads only a few Parquet pages.
        """
        path_templates, _ = self._folders()
        turns, resets = self._read("turns", path_templates), self._resets(
            path_templates
        )
        if session_ids is not None:
            turns, resets = (
                df.filter(df.session_id.isin(*session_ids)) for df in (turns, resets)
            )
        return aggregate_sessions(turns, resets)

    def compact(self) -> None:
        """Compact all committed batches, dropping duplicate and cleared turns. Readers then skip the originals."""
        (path_templates, last_batch), target = self._folders(), Versions.new_folder()
        turns = get_turns_after_reset(
            self._read("turns", path_templates), self._resets(path_templates)
        )
        turns.orderBy("session_id", "request_id").write.parquet(
            f"{self._compacted.path}/{target}/turns"
        )
        self._latest(path_templates).write.parquet(
            f"{self._compacted.path}/{target}/sessions"
        )
        self._compacted.commit(folder=target, last_batch=last_batch)

    def _folders(self) -> tuple[list[str], int]:
        """Return the active directories, with ``{}`` as a table name placeholder, and the last batch ID they cover."""
        compacted = self._compacted.latest() or {"last_batch": -1}
        names = Location(self.spark, f"{self.path}/sessions").names()
        committed_ids = (
            int(name.removeprefix("batch_id="))
            for name in names
            if name.startswith("batch_id=")
        )
        batch_ids = [
            batch_id for batch_id in committed_ids if batch_id > compacted["last_batch"]
        ]
        base = (
            [f"compacted/{compacted['folder']}/{{}}"] if "folder" in compacted else []
        )
        return base + [f"{{}}/batch_id={batch_id}" for batch_id in batch_ids], max(
            batch_ids, default=compacted["last_batch"]
        )

    def _read(self, table: str, path_templates: list[str]) -> DataFrame:
        if not path_templates:
            return literal_frame(self.spark, [], _SCHEMAS[table])
        paths = [f"{self.path}/{template.format(table)}" for template in path_templates]
        return self.spark.read.schema(_SCHEMAS[table]).parquet(*paths)

    def _latest(self, path_templates: list[str]) -> DataFrame:
        agg_exprs = named_columns(
            last_turn="max(last_turn)", last_reset="max(last_reset)"
        )
        return (
            self._read("sessions", path_templates).groupBy("session_id").agg(*agg_exprs)
        )

    def _resets(self, path_templates: list[str]) -> DataFrame:
        resets = self._read("sessions", path_templates).filter("last_reset IS NOT NULL")
        return resets.groupBy("session_id").agg(
            *named_columns(last_reset="max(last_reset)")
        )
