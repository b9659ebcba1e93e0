"""Shared scratch storage for intermediate tables that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallyrail.sources.files import Location

_scoped_locations: ContextVar[list[Location]] = ContextVar("made_in_scope")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under ``spark.checkpoint.dir``. Only a local session may go without that setting."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = _local_root()
    return f"{root.rstrip('/')}/tallyrail/{name}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to the scratch directory and read it back.

    This truncates the lineage like a reliable checkpoint, but computes the DataFrame only once, allows column and
    partition pruning, and gives the optimizer the actual data size. The files are deleted when the enclosing
    :func:`scratch_scope` exits, or on application exit if no scope is active.
    """
    return df.sparkSession.read.schema(df.schema).parquet(
        _stage(df, partition_by, compression)
    )


class StagedParts:
    """An intermediate table built by appending DataFrames with the same schema and read in a single scan."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths = []
        self._schema = None

    def add(self, df: DataFrame) -> DataFrame:
        """Append ``df`` as a new part and read that part back, like :func:`materialize`."""
        self._paths.append(_stage(df))
        self._schema = df.schema
        return self._spark.read.schema(df.schema).parquet(self._paths[-1])

    def read(self) -> DataFrame:
        """Read all parts by explicit path, because Spark treats two scans of a growing directory as identical."""
        return self._spark.read.schema(self._schema).parquet(*self._paths)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this block's intermediate tables on exit. DataFrames backed by them must not be used afterwards."""
    locations: list[Location] = []
    token = _scoped_locations.set(locations)
    try:
        yield
    finally:
        _scoped_locations.reset(token)
        for location in locations:
            location.remove()


def _stage(
    df: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> str:
    location = Location(df.sparkSession, new_scratch_path(df.sparkSession, "stage"))
    df.write.parquet(location.path, partitionBy=partition_by, compression=compression)
    if (locations := _scoped_locations.get(None)) is None:
        location.remove_at_exit()
    else:
        locations.append(location)
    return location.path


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="tallyrail-")
