"""Utilities for limiting Python worker memory and caching objects across tasks."""

import ctypes
import sys
from collections.abc import Callable
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

Tool = TypeVar("Tool")

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    A batch of long texts is copied several times in both the JVM and Python, and neither releases that memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def release_memory() -> None:
    """Release this process's freed memory to the operating system.

    Arrow and the C allocator keep separate pools, so a worker reused across operators would otherwise retain the sum
    of their peak usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], Tool], definition: Any
) -> Callable[[], Tool]:
    """Return a getter for use inside tasks that lazily builds ``factory(definition)`` once per Python worker.

    ``definition`` is broadcast, so it must have a fixed size, like a vocabulary. The result is cached on the broadcast
    value, which workers retain across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_or_create() -> Tool:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["definition"])
            release_memory()
        return broadcast.value["built"]

    return get_or_create
