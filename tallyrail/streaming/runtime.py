"""Utilities for exactly-once stream processing."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyrail.functions.expressions import named_columns
from tallyrail.operators.id_sets import build_id_bitmaps, anti_join_ids
from tallyrail.operators.joins import join_dimension
from tallyrail.session import run_concurrently
from tallyrail.sources.files import Location
from tallyrail.sources.scratch import materialize, scratch_scope
from tallyrail.sources.stored import StoredTable

BatchHandler = Callable[[DataFrame, int], None]


class BatchTable:
    """A Parquet table partitioned by ``batch_id``, so that replaying a micro-batch is idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = schema if isinstance(schema, str) else schema.toDDL()

    def add(
        self, df: DataFrame, batch_id: int, partition_by: str | None = None
    ) -> None:
        """Write a batch unless its partition already exists.

        Data is staged in an underscore-prefixed directory, which readers ignore, and renamed once complete.
        """
        target = Location(self.spark, f"{self.path}/batch_id={batch_id}")
        if not target.exists():
            staging = Location(self.spark, f"{self.path}/_draft-{uuid.uuid4().hex}")
            df.write.parquet(staging.path, partitionBy=partition_by)
            staging.publish_as(target)

    def read(self, batch_filter: str = "true") -> DataFrame:
        """Read the batches that match ``batch_filter``, a SQL predicate on ``batch_id``."""
        df = self.spark.read.schema(f"{self.schema}, batch_id bigint").parquet(
            self.path
        )
        return df.filter(batch_filter).drop("batch_id")


def start(
    stream_df: DataFrame, handler: BatchHandler, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch, resuming from the checkpoint under ``output_dir``.

    After a restart, the last batch may be replayed with the same rows and batch ID. Intermediate tables are cleaned up
    at the end of each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(checkpointLocation=f"{output_dir}/checkpoint")


def with_deduplication(
    key_columns: Sequence[str],
    output_dir: str,
    handler: BatchHandler,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> BatchHandler:
    """Wrap ``handler`` so that it receives each row once, in the first batch that contains it.

    The last of ``key_columns`` must be a bigint ID. Each batch's IDs are stored under ``output_dir`` as bitmaps, at
    about one bit per ID. ``prepare`` is a row-level transformation applied before the deduplication shuffle.
    """
    *scope_columns, id_column = key_columns

    def process_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        batch_bitmaps, new_rows = (
            build_id_bitmaps(batch_df, id_column, scope_columns),
            (prepare(batch_df) if prepare else batch_df).distinct(),
        )
        seen_ids = BatchTable(
            batch_df.sparkSession, f"{output_dir}/seen_ids", batch_bitmaps.schema
        )
        if batch_id > 0:
            prior_bitmaps = filter_by_keys(
                seen_ids.read(f"batch_id < {batch_id}"), batch_bitmaps.drop("id_mask")
            )
            merged_bitmaps = prior_bitmaps.groupBy(*scope_columns, "id_run").agg(
                *named_columns(id_mask="bit_or(id_mask)")
            )
            new_rows = anti_join_ids(new_rows, id_column, merged_bitmaps, scope_columns)
        run_concurrently(
            batch_df.sparkSession,
            lambda: handler(new_rows, batch_id),
            lambda: seen_ids.add(batch_bitmaps, batch_id),
        )

    return process_new_rows


def filter_by_keys(history: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large history table with a batch's distinct numeric ``keys``.

    The key range is pushed down to the scan to skip row groups with much older IDs. Materializing the keys provides
    size statistics, so they are usually broadcast and the history is not shuffled.
    """
    keys = materialize(keys)
    bounds = keys.agg(
        *named_columns(
            **{name: f"array(min({name}), max({name}))" for name in keys.columns}
        )
    ).first()
    for name, (min_key, max_key) in bounds.asDict().items():
        history = history.filter(history[name].between(min_key, max_key))
    return join_dimension(
        history, keys, keys.columns, "left_semi", spread_by=history.columns
    )


def upsert_totals(
    table: StoredTable,
    updates: DataFrame,
    key_columns: Sequence[str],
    aggregations: dict[str, str],
    batch_id: int,
    *derived_exprs: str,
) -> None:
    """Merge a batch's ``updates`` into a table of running totals, upserting only the affected keys.

    ``aggregations`` maps each column to its aggregate function, sum or max; ``derived_exprs`` are evaluated on the
    merged totals. The commit is labelled with the batch ID, so a replayed batch is not double-counted.
    """
    label = f"batch {batch_id}"
    if table.label() == label:
        return
    df = updates.selectExpr(*key_columns, *aggregations, "true AS is_changed")
    if table.exists():
        df = df.union(table.read().selectExpr(*key_columns, *aggregations, "false"))
    dtypes = dict(updates.dtypes)
    agg_exprs = {
        name: f"CAST({function}({name}) AS {dtypes[name]})"
        for name, function in aggregations.items()
    }
    merged = df.groupBy(*key_columns).agg(
        *named_columns(**agg_exprs, is_changed="bool_or(is_changed)")
    )
    table.upsert(
        merged.filter("is_changed").selectExpr(
            *key_columns, *aggregations, *derived_exprs
        ),
        key_columns,
        label=label,
    )
