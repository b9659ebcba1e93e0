"""Exact deduplication against a persistent index of text digests, using only built-in Spark operations.

Texts are compared after collapsing each run of ASCII whitespace to a single space. Null text is treated as empty.
Rows with the same id and text count as one document. Null ids sort last.
"""

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    unhex,
)

from tallyrail.llm.columns import (
    WHITESPACE,
    column,
    document_key,
    filter_documents,
    null_to_empty,
)
from tallyrail.operators.joins import join_dimension
from tallyrail.sources.files import Location
from tallyrail.sources.scratch import materialize, new_scratch_path

# Matches any run of whitespace except a single space, which is already normalized.
_IRREGULAR_SPACE = rf"[{WHITESPACE}]{{2,}}|[\x09-\x0D]"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the normalized text."""
    return unhex(sha2(regexp_replace(null_to_empty(text), _IRREGULAR_SPACE, " "), 256))


class DigestIndex:
    """A Parquet table of ``digest`` and ``keep_id``, bucketed and sorted by digest. Assumes one writer at a time.

    New digests are shuffled to match the index's buckets, so the index itself is never shuffled, regardless of size.
    The bucket count is fixed at creation and defaults to the session's shuffle partition count. It is stored with the
    data files, so later sessions can open the index with or without a persistent catalog.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ):
        self.spark = spark
        self.path = str(path or new_scratch_path(spark, "digest-index"))
        layout = Location(spark, f"{self.path}/_layout.json")
        if not layout.exists():
            layout.write_json(
                {
                    "buckets": buckets
                    or int(spark.conf.get("spark.sql.shuffle.partitions"))
                }
            )
        self.buckets = int(json.loads(layout.read_text())["buckets"])
        self._table = f"digest_index_{hashlib.sha256(self.path.encode()).hexdigest()[:24]}_{self.buckets}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION :path",
            {"path": Location(spark, self.path).uri()},
        )

    def __enter__(self) -> "DigestIndex":
        return self

    def __exit__(self, *_: object) -> None:
        """Drop the index from the session catalog. The table is external, so its files are preserved."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._table}")

    def entries(self) -> DataFrame:
        self.spark.catalog.refreshTable(self._table)
        return self.spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return each ``digest`` that is not yet indexed, with its smallest ``doc_id`` as ``keep_id``."""
        # Materialize so Spark can't push the join below the aggregation and send all copies of a text to one task.
        min_ids = materialize(
            digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
        )
        return min_ids.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def add(self, digests: DataFrame) -> None:
        """Append the unseen digests, writing one sorted file per bucket. Idempotent."""
        self.unseen(digests).write.insertInto(self._table)


def find_exact_duplicates(
    docs: DataFrame,
    index: DigestIndex,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    increments: int = 1,
) -> DataFrame:
    """Add the texts to the index and map each row to its canonical document.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (rows of ``docs`` with that text), ``kept`` and ``digest``. An
    already indexed text keeps its canonical id; a new text uses its smallest id. Rows with the same id and text get
    the same result. Ids are split into ``increments`` ascending ranges that are appended one at a time, which limits
    the work lost in a failed backfill without affecting the result.
    """
    resolved = _resolve_duplicates(
        _compute_digests(docs, id_column, text_column), index, increments
    )
    return resolved.select("doc_id", "keep_id", "group_size", "kept", "digest")


def drop_exact_duplicates(
    docs: DataFrame,
    index: DigestIndex,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    increments: int = 1,
) -> DataFrame:
    """Return one row, with all input columns, for each document that :func:`find_exact_duplicates` keeps."""
    digests = _compute_digests(docs, id_column, text_column)
    dropped = materialize(
        _resolve_duplicates(digests, index, increments)
        .filter("NOT kept")
        .select("key")
        .distinct()
    )
    return filter_documents(
        docs, document_key(id_column, text_column), digests, dropped
    )


def _compute_digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Compute and materialize each row's key and digest in a single pass over the texts."""
    key = document_key(id_column, text_column)
    digest = text_digest(column(text_column))
    row_no = monotonically_increasing_id().alias("row_no")
    return materialize(
        docs.select(key.alias("key"), digest.alias("digest"), row_no)
    ).select("*", "key.doc_id")


def _resolve_duplicates(
    digests: DataFrame, index: DigestIndex, increments: int
) -> DataFrame:
    for batch in _split_by_id_range(digests, increments):
        index.add(batch)
    groups = digests.groupBy("digest").agg(
        count("*").alias("group_size"), F.min("key").alias("first")
    )
    # Most documents are unique and canonical, so only duplicate groups are joined back to the rows.
    duplicate_groups = groups.join(index.entries().hint("merge"), "digest").filter(
        "group_size > 1 OR NOT keep_id <=> first.doc_id"
    )
    joined = join_dimension(
        digests, materialize(duplicate_groups), "digest", "left", spread_by=["row_no"]
    )
    return joined.selectExpr(
        "key",
        "doc_id",
        "if(group_size IS NULL, doc_id, keep_id) AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "group_size IS NULL OR if(keep_id <=> first.doc_id, key = first, doc_id <=> keep_id) AS kept",
        "digest",
    )


def _split_by_id_range(digests: DataFrame, n_ranges: int) -> list[DataFrame]:
    min_id, max_id = (
        digests.agg(F.min("doc_id"), F.max("doc_id")).first()
        if n_ranges > 1
        else (None, None)
    )
    if min_id is None:
        return [digests]
    boundaries = [
        min_id + (max_id - min_id) * i // n_ranges for i in range(1, n_ranges)
    ]
    range_idx = sum(
        (coalesce("doc_id", lit(max_id)) > boundary).cast("int")
        for boundary in boundaries
    )
    return [digests.filter(range_idx == i) for i in range(n_ranges)]
