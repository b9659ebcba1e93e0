"""Cross-document line deduplication, backed by an incremental index that supports inserts and deletes.

A line's key is the line with ASCII whitespace trimmed and A to Z lowercased. A key is common if it has at least
``min_chars`` characters and appears in at least ``min_docs`` documents. Common lines are kept only in the document with
the largest id, the ``keeper``.

The index stores exact document-to-key references, an exact document count per key, and a cuckoo filter of the common
keys. A key is added to the filter when its count reaches the threshold and removed when it falls below. Lines are
looked up in the filter first, and only the hits are verified against the counts, so false positives never drop a line.
Documents are never modified in place: after some are deleted from the index, cleaning the rest again restores the lines
that were dropped because of them. The index can list the documents affected by a change, so only those need cleaning
again.

A null text is treated as one empty line. Rows with the same id are one document, so duplicate rows count once and are
cleaned identically. Null is a valid id and sorts lowest. Keys are compared by the first 128 bits of their SHA-256.
"""

import copy
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    split,
    substring,
    unhex,
    when,
    zip_with,
)

from tallyrail.functions.expressions import named_columns
from tallyrail.llm.columns import ascii_lower, column, document_key, let, null_to_empty
from tallyrail.llm.cuckoo import SHARD_SCHEMA, CuckooFilter, required_shard_count
from tallyrail.operators.joins import join_dimension, materialize_unless_small
from tallyrail.sources.revisions import Revisions
from tallyrail.sources.scratch import materialize, new_scratch_path
from tallyrail.sources.stored import Versions

MIN_CHARS = 20
MIN_DOCS = 3

_TABLES = {
    "references": ("digest binary, doc_id bigint", "doc_id"),
    "counts": (
        "digest binary, n_before bigint, n_docs bigint, keeper bigint",
        "digest",
    ),
    "filter": (SHARD_SCHEMA, "shard"),
}


class LineIndex:
    """A line index stored at ``path``, created if it doesn't exist. Concurrent writers are not supported.

    Each update writes only the affected references, counts and filter shards. All three are committed atomically, so an
    interrupted update leaves the index unchanged. Updates are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        *,
        min_chars: int = MIN_CHARS,
        min_docs: int = MIN_DOCS,
    ):
        self.min_chars = min_chars
        self.min_docs = min_docs
        self._versions = Versions(spark, path or new_scratch_path(spark, "line-index"))
        initial_state = {
            "rule": [min_chars, min_docs],
            "n_common": 0,
            "n_shards": 1,
            **dict.fromkeys(_TABLES, ()),
        }
        self._state = self._versions.latest() or initial_state
        self._is_draft = False
        if min_docs < 1:
            raise ValueError("A common line is in at least one document")
        if self._state["rule"] != initial_state["rule"]:
            raise ValueError(
                f"The index at {path} was made with min_chars and min_docs of {self._state['rule']}"
            )

    def insert(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> None:
        """Index the lines of these documents, keeping any lines already indexed under the same ids."""
        self._insert(self._lines(docs, id_column, text_column))

    def replace(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> None:
        """Upsert documents by id in a single commit, replacing their previously indexed lines.

        A document is deleted first only if one of its keys was removed, so a crawl's unchanged pages cause no writes.
        """
        lines = self._lines(docs, id_column, text_column)
        existing = self._references_of(
            _distinct_ids(docs.select(column(id_column)))
        ).selectExpr("*", "false AS stays")
        combined = existing.union(_line_references(lines).selectExpr("*", "true"))
        stale = (
            combined.groupBy("digest", "doc_id")
            .agg(*named_columns(stays="bool_or(stays)"))
            .filter("NOT stays")
        )
        draft = self.snapshot()
        draft._is_draft = True
        draft.delete(stale.select("doc_id"))
        draft._insert(lines)
        if draft._state != self._state:
            self._publish(**draft._state)

    def delete(self, ids: DataFrame) -> None:
        """Delete documents from the index, given a single-column DataFrame of ids. Unknown ids are ignored."""
        ids = _distinct_ids(ids)
        deltas = materialize(self._recount(self._references_of(ids)))
        if deltas.isEmpty():
            return
        references = self._table("references").change(removed=ids)
        orphaned_keys = materialize_unless_small(
            deltas.filter("keeper <=> largest").select("digest")
        )
        candidates = join_dimension(
            references.read(),
            orphaned_keys,
            "digest",
            "left_semi",
            spread_by=["doc_id"],
        )
        counts = deltas.join(
            candidates.groupBy("digest").agg(*named_columns(heir="max(doc_id)")),
            "digest",
            "left",
        ).selectExpr(
            "digest",
            "n_before",
            "n_before - n AS n_docs",
            "if(keeper <=> largest, heir, keeper) AS keeper",
        )
        self._commit(references, counts)

    def clean(
        self,
        docs: DataFrame,
        *,
        insert: bool = False,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Remove common lines from all documents but their keeper, and add ``n_lines`` and ``n_dropped`` to every row.

        If ``insert`` is set, the documents are indexed first, reusing the same pass over their texts.
        """
        lines = self._lines(docs, id_column, text_column)
        if insert:
            self._insert(lines)
        hits = materialize(self.filter().likely_members(lines, ["row_no"]))
        confirmed = join_dimension(
            hits,
            materialize_unless_small(self.common_keys()),
            "digest",
            spread_by=["row_no"],
        )
        dropped = confirmed.filter("NOT key.doc_id <=> keeper").groupBy("key")
        dropped = materialize(
            dropped.agg(*named_columns(dropped="sort_array(collect_set(line_no))"))
        )

        key_col, drop_col, lines_col = (f"_{uuid.uuid4().hex}" for _ in range(3))
        text = null_to_empty(column(text_column))
        keyed = docs.withColumn(key_col, document_key(id_column, text_column))
        joined = keyed.join(dropped.toDF(key_col, drop_col), key_col, "left")
        results = {
            text_column: when(isnull(drop_col), text).otherwise(
                _join_remaining_lines(col(lines_col), col(drop_col))
            ),
            "n_lines": size(lines_col).cast("long"),
            "n_dropped": coalesce(array_size(drop_col), lit(0)).cast("long"),
        }
        return (
            joined.withColumn(lines_col, split(text, "\n"))
            .withColumns(results)
            .drop(key_col, drop_col, lines_col)
        )

    def snapshot(self) -> "LineIndex":
        """Return a point-in-time view of the index for reading, unaffected by later updates and compactions."""
        return copy.copy(self)

    def affected_since(self, earlier: "LineIndex") -> DataFrame:
        """Return the indexed documents whose cleaned output changed since an ``earlier`` snapshot. No text is read.

        For each ``doc_id``, ``n_regained`` counts the keys whose lines are restored, and ``n_lost`` counts the keys
        whose lines are newly dropped.
        """
        before = earlier.common_keys().selectExpr("digest", "struct(keeper) AS before")
        after = self.common_keys().selectExpr("digest", "struct(keeper) AS after")
        changed = materialize(
            before.join(after, "digest", "full").filter("NOT before <=> after")
        )
        affected = join_dimension(
            self._table("references").read(), changed, "digest", spread_by=["doc_id"]
        ).selectExpr(
            "doc_id",
            "before IS NOT NULL AND NOT doc_id <=> before.keeper AS was_dropped",
            "after IS NOT NULL AND NOT doc_id <=> after.keeper AS is_dropped",
        )
        by_document = affected.filter("was_dropped != is_dropped").groupBy("doc_id")
        return by_document.agg(
            *named_columns(
                n_regained="count_if(was_dropped)", n_lost="count_if(is_dropped)"
            )
        )

    def common_keys(self) -> DataFrame:
        """Return ``digest``, ``n_docs`` and ``keeper`` for each common key."""
        ever_common = (
            self._table("counts")
            .history()
            .filter(f"n_docs >= {self.min_docs} OR n_before >= {self.min_docs}")
        )
        return _latest(ever_common).filter(f"n_docs >= {self.min_docs}")

    def filter(self) -> CuckooFilter:
        return CuckooFilter(self._table("filter").read(), self._state["n_shards"])

    def compact(self) -> None:
        """Rewrite the tables without deleted or superseded rows, so that later updates read less data."""
        counts = (
            _latest(self._table("counts").history())
            .filter("n_docs > 0")
            .selectExpr("*", "0L AS n_before")
        )
        current = {
            "references": self._table("references").read(),
            "counts": counts,
            "filter": self.filter().shards,
        }
        self._publish(
            **{
                name: self._table(name).restart(rows).steps
                for name, rows in current.items()
            }
        )

    def _lines(self, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
        """Materialize the document ``key``, ``line_no`` and ``digest`` of every line that meets ``min_chars``."""
        texts = docs.select(
            document_key(id_column, text_column).alias("key"),
            column(text_column).alias("text"),
        )
        lines = texts.select(
            "key", posexplode(split("text", "\n")).alias("line_no", "line")
        )
        trimmed = btrim("line", lit(" \t\x0b\x0c\r"))
        # Use explode as a pushdown barrier, so that the length filter doesn't trim each line a second time.
        lines = lines.select("key", "line_no", explode(array(trimmed)).alias("line"))
        digest = unhex(substring(sha2(ascii_lower(col("line")), 256), 1, 32)).alias(
            "digest"
        )
        row_no = monotonically_increasing_id().alias("row_no")
        return materialize(
            lines.filter(length("line") >= self.min_chars).select(
                "key", "line_no", digest, row_no
            )
        )

    def _references_of(self, ids: DataFrame) -> DataFrame:
        return (
            self._table("references")
            .read()
            .join(ids.toDF("id"), expr("doc_id <=> id"), "left_semi")
        )

    def _insert(self, lines: DataFrame) -> None:
        existing = self._table("references")
        incoming = _line_references(lines)
        new = (
            incoming.subtract(self._about(existing.read(), incoming))
            if existing.steps
            else incoming.distinct()
        )
        references = existing.change(new)
        if not references.last_added().isEmpty():
            counts = self._recount(references.last_added()).selectExpr(
                "digest",
                "n_before",
                "n_before + n AS n_docs",
                "greatest(keeper, largest) AS keeper",
            )
            self._commit(references, counts)

    def _recount(self, references: DataFrame) -> DataFrame:
        """Return each key's reference count ``n`` and ``largest`` id, with its prior ``n_before`` and ``keeper``."""
        deltas = references.groupBy("digest").agg(
            *named_columns(n="count(*)", largest="max(doc_id)")
        )
        counts = self._table("counts")
        previous = _latest(
            self._about(counts.history(), references)
            if counts.steps
            else counts.history()
        )
        return (
            deltas.join(previous, "digest", "left")
            .selectExpr("*", "coalesce(n_docs, 0) AS n_before")
            .drop("n_docs")
        )

    def _commit(self, references: Revisions, changed_counts: DataFrame) -> None:
        """Write the counts, update the cuckoo filter and commit. A full filter is rebuilt from the exact counts."""
        counts = self._table("counts").change(changed_counts)
        updates = counts.last_added().selectExpr(
            "*", f"n_docs >= {self.min_docs} AS is_member"
        )
        updates = updates.filter(f"is_member != (n_before >= {self.min_docs})").select(
            "digest", "is_member"
        )
        n_added, n_removed = updates.selectExpr(
            "count_if(is_member)", "count_if(NOT is_member)"
        ).first()
        cuckoo = self.filter()
        shards = self._table("filter")
        n_common = self._state["n_common"] + n_added - n_removed
        if not cuckoo.has_room_for(n_common):
            retained = (
                self.common_keys()
                .join(updates, "digest", "left_anti")
                .selectExpr("digest", "true")
            )
            updates = updates.filter("is_member").union(retained)
            cuckoo = CuckooFilter(
                cuckoo.shards.limit(0), required_shard_count(n_common)
            )
            shards = shards.restart(cuckoo.changed(updates))
        elif n_added or n_removed:
            updated_shards = materialize(cuckoo.changed(updates))
            shards = shards.change(
                updated_shards, removed=updated_shards if shards.steps else None
            )
        steps = {
            "references": references.steps,
            "counts": counts.steps,
            "filter": shards.steps,
        }
        self._publish(**steps, n_common=n_common, n_shards=cuckoo.n_shards)

    def _publish(self, **changes: object) -> None:
        if not self._is_draft:
            self._versions.commit(**(self._state | changes))
        self._state = self._state | changes

    def _table(self, name: str) -> Revisions:
        return Revisions(
            self._versions.spark,
            f"{self._versions.path}/{name}",
            *_TABLES[name],
            self._state[name],
        )

    @staticmethod
    def _about(stored: DataFrame, updates: DataFrame) -> DataFrame:
        """Semi-join ``stored`` to the keys in ``updates``. If they can be broadcast, unmatched rows aren't shuffled."""
        keys = materialize(updates.select("digest").distinct())
        return join_dimension(
            stored, keys, "digest", "left_semi", spread_by=stored.columns
        )


def _distinct_ids(ids: DataFrame) -> DataFrame:
    return materialize(
        ids.toDF("doc_id").selectExpr("bigint(doc_id) AS doc_id").distinct()
    )


def _line_references(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("digest", "bigint(key.doc_id) AS doc_id")


def _latest(counts: DataFrame) -> DataFrame:
    return counts.groupBy("digest").agg(
        *named_columns(n_docs="max_by(n_docs, step)", keeper="max_by(keeper, step)")
    )


def _join_remaining_lines(lines: Column, dropped: Column) -> Column:
    """Join ``lines`` with newlines, skipping the line numbers in ``dropped``, which must be sorted ascending."""
    lower = array_prepend(dropped, -1)
    upper = array_append(dropped, size(lines))
    slices = let(
        lines,
        lambda arr: zip_with(
            lower, upper, lambda prev, end: F.slice(arr, prev + 2, end - prev - 1)
        ),
    )
    return array_join(flatten(slices), "\n")
