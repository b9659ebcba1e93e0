"""DataFrame size estimation and general helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyrail.functions.expressions import named_columns

# Minimum estimated input per task for expensive row-level work. Kept low because Spark underestimates long strings.
MIN_BYTES_PER_TASK = 16 << 10
_ROW_GROUP_BYTES = 128 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def fits_broadcast_uncompressed(df: DataFrame) -> bool:
    """Return whether the uncompressed data is within the broadcast threshold.

    Measuring it triggers a job. File size alone is unreliable because repeated strings compress to a few bits per row.
    """
    if not fits_broadcast(df):
        return False
    size_bytes = df.selectExpr(
        "coalesce(sum(octet_length(string(struct(*)))), 0)"
    ).first()[0]
    return size_bytes <= get_broadcast_threshold(df.sparkSession)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive row-level work.

    A Parquet row group is read by one task and small shuffles are coalesced, which would leave most cores idle.
    Inputs with at least one row group per core are returned unchanged, without a shuffle.
    """
    size_bytes = estimate_size_bytes(df)
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // MIN_BYTES_PER_TASK,
    )
    return (
        df.repartition(n_partitions)
        if n_partitions > max(1, size_bytes // _ROW_GROUP_BYTES)
        else df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to ``c0``, ``c1``, etc. External queries may produce duplicate names or special characters."""
    return df.toDF(*(f"c{i}" for i in range(len(df.columns))))


def combine_by_key(*dfs: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Merge the columns of DataFrames with at most one row per ``key``, using an aggregation instead of joins."""
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return union_df.groupBy(*key).agg(
        *named_columns(
            **{name: f"max({name})" for name in union_df.columns if name not in key}
        )
    )


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_at_most(df: DataFrame, limit: int) -> list[Row]:
    """Collect all rows, raising ``ValueError`` instead of truncating if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} rows of {', '.join(df.columns)}")
    return rows
