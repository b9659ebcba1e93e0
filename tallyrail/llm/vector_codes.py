"""Product quantization: encode each subvector as one byte, the index of its nearest codebook centroid.

The codebooks are fitted to all vectors with Lloyd's algorithm. Each task builds cover trees over its vectors once, and
the trees are materialized. Each iteration reads them, assigns whole subtrees where possible, and emits only a count
and sum per centroid, so vectors are never shuffled. Components are integers, which makes results exact and independent
of partitioning.

A vector is valid if it is non-null, contains only finite values, and matches the codebooks' dimensions. Rows with
invalid vectors are dropped. Duplicate rows are each counted and get identical codes.
"""

import hashlib
import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    conv,
    desc,
    flatten,
    forall,
    from_json,
    get,
    lit,
    size,
    struct,
    substring,
    transform,
)
from pyspark.sql.types import ArrayType, BinaryType, StructType

from tallyrail.llm.columns import column
from tallyrail.llm.cover_tree import CoverTree
from tallyrail.llm.workers import configure_arrow_batch_size
from tallyrail.sources.scratch import materialize
from tallyrail.sources.stored import Versions

NUM_SUBVECTORS = 8
CODEBOOK_SIZE = 16
NUM_ITERATIONS = 6
QUANTIZATION_SCALE = 4096


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids of shape (subvector, centroid, component). A component x is quantized to floor(scale * x)."""

    entries: np.ndarray
    scale: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load codebooks written by :meth:`save`. Raises on a checksum mismatch."""
        saved = Versions(spark, path).required()
        codebooks = cls(
            np.array(saved["entries"], np.int64).reshape(saved["shape"]), saved["scale"]
        )
        if codebooks.sha256() != saved["sha256"]:
            raise ValueError(f"The codebooks at {path} are damaged")
        return codebooks

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the codebooks for later batches. Never overwrites existing codebooks, as their codes depend on them."""
        versions = Versions(spark, path)
        state = {
            "sha256": self.sha256(),
            "scale": self.scale,
            "shape": list(self.entries.shape),
        }
        state["entries"] = self.entries.ravel().tolist()
        if not versions.exists():
            versions.commit(**state)
        elif versions.latest() != state:
            raise FileExistsError(f"{path} holds other codebooks")

    @property
    def dimensions(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        """Return the checksum that identifies these codebooks: the SHA-256 of their comma-separated values."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its code, mapping each integer to the midpoint of its quantization interval."""
        midpoints_json = json.dumps(((self.entries + 0.5) / self.scale).tolist())
        centroids = from_json(lit(midpoints_json), "array<array<array<double>>>")

        def lookup_centroid(codebook: Column, subvector_index: Column) -> Column:
            return get(
                codebook,
                conv(F.hex(substring(code, subvector_index + 1, lit(1))), 16, 10).cast(
                    "int"
                ),
            )

        return flatten(transform(centroids, lookup_centroid))


def compress_vectors(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    parts: int = NUM_SUBVECTORS,
    entries: int = CODEBOOK_SIZE,
    rounds: int = NUM_ITERATIONS,
    scale: int = QUANTIZATION_SCALE,
) -> tuple[DataFrame, Codebooks]:
    """Fit codebooks to the vectors and return the encoded rows (see :func:`encode_vectors`) and the codebooks.

    The dimension is the most common vector length divisible by ``parts``, preferring the shorter on a tie. Centroids
    are initialized from the valid vectors with the smallest IDs (nulls last, ties broken by vector). With fewer than
    ``entries`` vectors, the codebooks are smaller. Each iteration sets every centroid to the floor of its cluster's
    mean. Centroids of empty clusters are unchanged.
    """
    if not 1 <= entries <= 256 or parts < 1:
        raise ValueError(
            "A code has at least one part, and one byte can number 1 to 256 entries"
        )
    vector = column(vector_column)
    finite_df = vectors.filter(_is_finite(vector)).select(
        column(id_column).alias("id"), vector.alias("vector")
    )
    length_counts = (
        finite_df.groupBy(size("vector").alias("length"))
        .count()
        .filter(f"length > 0 AND length % {parts} = 0")
    )
    dimensions, _ = length_counts.orderBy(desc("count"), "length").first() or (parts, 0)
    seed_df = (
        finite_df.filter(size("vector") == dimensions)
        .orderBy(asc_nulls_last("id"), "vector")
        .limit(entries)
    )
    codebooks = Codebooks(
        _split_subvectors(
            seed_df.toArrow()["vector"].combine_chunks(), parts, dimensions, scale
        ),
        scale,
    )
    return refit_codebooks(vectors, codebooks, vector_column, rounds)


def refit_codebooks(
    vectors: DataFrame,
    codebooks: Codebooks,
    vector_column: str = "embedding",
    rounds: int = NUM_ITERATIONS,
) -> tuple[DataFrame, Codebooks]:
    """Like :func:`compress_vectors`, but warm-start from existing codebooks to continue fitting or adapt to drift.

    On the same vectors, splitting the iterations across two calls gives exactly the same result as a single call.
    """
    trees_df = materialize(_build_cover_trees(vectors, vector_column, codebooks))
    for _ in range(rounds if codebooks.entries.size else 0):
        previous = codebooks
        codebooks = _update_centroids(trees_df, codebooks)
        if np.array_equal(previous.entries, codebooks.entries):
            break
    return _encode(trees_df, vector_column, codebooks), codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, vector_column: str = "embedding"
) -> DataFrame:
    """Return the rows with a valid vector, replacing the vector with its ``code`` and integer squared ``error``.

    Ties between equidistant centroids go to the lowest index. Raises instead of overflowing if a component is so large
    that an error could exceed 63 bits.
    """
    if not codebooks.entries.size:
        raise ValueError(
            "These codebooks were fitted to no vector, so they have no entries"
        )
    return _encode(
        _build_cover_trees(vectors, vector_column, codebooks), vector_column, codebooks
    )


def _is_finite(vector: Column) -> Column:
    return forall(vector, lambda component: F.abs(component) < math.inf)


def _split_subvectors(
    vectors: pa.Array, num_subvectors: int, dimensions: int, scale: int
) -> np.ndarray:
    """Quantize and split the vectors into an integer array of shape (subvector, vector, component)."""
    scaled = np.floor(
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale
    )
    if np.abs(scaled).max(initial=0) >= math.isqrt(2**61 // dimensions):
        raise ValueError(
            f"Squared distances would not fit into 63 bits; choose a smaller scale than {scale}"
        )
    return (
        scaled.astype(np.int64)
        .reshape(len(vectors), num_subvectors, dimensions // num_subvectors)
        .swapaxes(0, 1)
        .copy()
    )


def _build_cover_trees(
    vectors: DataFrame, vector_column: str, codebooks: Codebooks
) -> DataFrame:
    """Return one row per batch of valid vectors, with its ``trees`` (one per subvector) and its source ``rows``."""
    configure_arrow_batch_size(vectors.sparkSession)
    vector = column(vector_column)
    split_args = (len(codebooks.entries), codebooks.dimensions, codebooks.scale)
    row_columns = (
        lit(True).alias(name) if name == vector_column else column(name)
        for name in vectors.columns
    )
    valid_df = vectors.filter(
        (size(vector) == codebooks.dimensions) & _is_finite(vector)
    )
    valid_df = valid_df.select(
        struct(*row_columns).alias("row"), vector.alias("vector")
    )

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            trees = [
                CoverTree.build(points).pack()
                for points in _split_subvectors(batch["vector"], *split_args)
            ]
            yield pa.record_batch(
                {
                    "rows": pa.ListArray.from_arrays([0, len(batch)], batch["row"]),
                    "trees": [trees],
                }
            )

    schema = StructType().add("rows", ArrayType(valid_df.schema["row"].dataType))
    return valid_df.mapInArrow(
        build_trees, schema.add("trees", ArrayType(ArrayType(BinaryType())))
    )


def _update_centroids(trees_df: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one Lloyd iteration. The driver collects only a count and the component sums for each centroid."""
    centroids = codebooks.entries
    shape = (*centroids.shape[:2], 1 + centroids.shape[2])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for trees in (trees.as_py() for batch in batches for trees in batch["trees"]):
            totals += [
                CoverTree.unpack(tree).totals(codebook)
                for tree, codebook in zip(trees, centroids)
            ]
        yield pa.record_batch({"slot": np.arange(totals.size), "total": totals.ravel()})

    partial_totals = trees_df.select("trees").mapInArrow(
        aggregate_partition, "slot bigint, total bigint"
    )
    slot_totals = (
        partial_totals.groupBy("slot")
        .agg(F.sum(col("total").cast("decimal(28)")))
        .collect()
    )
    totals = np.array([int(total) for _, total in sorted(slot_totals)], object).reshape(
        shape
    )
    counts, sums = totals[..., :1], totals[..., 1:]
    return Codebooks(
        np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(np.int64),
        codebooks.scale,
    )


def _encode(trees_df: DataFrame, vector_column: str, codebooks: Codebooks) -> DataFrame:
    centroids = codebooks.entries

    def assign_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, trees in (
            pair for batch in batches for pair in zip(batch["rows"], batch["trees"])
        ):
            indices, errors = zip(
                *(
                    CoverTree.unpack(tree).nearest(codebook)
                    for tree, codebook in zip(trees.as_py(), centroids)
                )
            )
            codes = list(map(bytes, np.column_stack(indices).astype(np.uint8)))
            yield pa.record_batch(
                {"row": rows.values, "code": codes, "error": sum(errors)}
            )

    row_type = trees_df.schema["rows"].dataType.elementType
    temp_column = f"_{uuid.uuid4().hex}"
    encoded_df = trees_df.mapInArrow(
        assign_codes,
        StructType().add("row", row_type).add("code", "binary").add("error", "long"),
    )
    encoded_df = encoded_df.select("row.*", struct("code", "error").alias(temp_column))
    return (
        encoded_df.drop(vector_column)
        .withColumns({name: col(temp_column)[name] for name in ("code", "error")})
        .drop(temp_column)
    )
