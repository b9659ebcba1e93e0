"""Spherical k-means: clustering vectors by cosine similarity.

MLlib's k-means converges on centroid movement, which does not bound the number of misassigned vectors, and it fails
on a cluster whose vectors sum to zero. This implementation converges on the measured fraction of misassigned vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyrail.functions.expressions import named_columns
from tallyrail.functions.matrices import (
    normalize_valid_rows,
    to_matrix,
    to_packed,
    l2_normalize,
)
from tallyrail.operators.nearest import Vectors

# Centroids are broadcast, so their total size is capped.
MAX_CENTRE_BYTES = 256 << 20
_MAX_SCORES_IN_MEMORY = 1 << 22


@dataclass(frozen=True)
class Cells:
    """K-means clusters. Vectors are assigned to the nearest of ``anchors``; ``centres`` are the resulting centroids."""

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray


def max_cells(dimensions: int) -> int:
    return MAX_CENTRE_BYTES // (8 * dimensions)


def find_nearest_anchors(matrix: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Return the index of the most similar anchor for each row."""
    chunks = np.array_split(
        matrix, 1 + len(matrix) * len(anchors) // _MAX_SCORES_IN_MEMORY
    )
    return np.concatenate(
        [(chunk @ anchors.T).argmax(axis=1) for chunk in chunks]
    ).astype(np.int32)


def sample_directions(vectors: Vectors, n: int) -> np.ndarray:
    """Sample up to ``n`` distinct unit vectors by hash, so the sample is deterministic and unbiased by duplicates."""
    dimensions = vectors.dimensions

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_coefficients = np.random.default_rng(0).integers(1 << 62, size=dimensions)
        for batch in batches:
            _, matrix = normalize_valid_rows(batch, dimensions)
            hashes, indices = np.unique(
                np.rint(matrix * 1e6).astype(np.int64) @ hash_coefficients,
                return_index=True,
            )
            yield pa.record_batch(
                {"lot": hashes[:n], "vector": to_packed(matrix[indices[:n]])}
            )

    candidates_df = vectors.map_batches(
        sample_batches, "lot bigint, vector binary"
    ).dropDuplicates(["lot"])
    return to_matrix(
        candidates_df.orderBy("lot").limit(n).toArrow()["vector"], dimensions
    )


def fit_cells(vectors: Vectors, seeds: np.ndarray, max_misplaced: float) -> Cells:
    """Run k-means from ``seeds`` until the fraction of vectors nearer another centroid is at most ``max_misplaced``."""
    if len(seeds) > max_cells(vectors.dimensions):
        raise ValueError(
            f"{len(seeds)} centres of {vectors.dimensions} dimensions are too many to broadcast"
        )
    if not len(seeds):
        return Cells(seeds, seeds, np.zeros(0, np.int64))
    cells, _ = _run_kmeans_step(vectors, seeds, None)
    if max_misplaced >= 1:
        return cells
    # Every iteration that reassigns a vector increases the total similarity, so the loop terminates.
    while True:
        next_cells, n_reassigned = _run_kmeans_step(
            vectors, cells.centres, cells.anchors
        )
        if n_reassigned <= max_misplaced * cells.sizes.sum():
            return cells
        cells = next_cells


def _run_kmeans_step(
    vectors: Vectors, anchors: np.ndarray, prev_anchors: np.ndarray | None
) -> tuple[Cells, int]:
    """Run one iteration from ``anchors``; return the cells and the reassignment count relative to ``prev_anchors``."""
    dimensions = vectors.dimensions
    shape = (len(anchors), dimensions + 2)
    broadcast_anchors = vectors.rows.sparkSession.sparkContext.broadcast(
        (anchors, prev_anchors)
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current, previous = broadcast_anchors.value
        totals = np.zeros(shape)
        for batch in batches:
            _, matrix = normalize_valid_rows(batch, dimensions)
            labels = find_nearest_anchors(matrix, current)
            reassigned = (
                np.zeros(len(labels))
                if previous is None
                else labels != find_nearest_anchors(matrix, previous)
            )
            np.add.at(
                totals,
                labels,
                np.column_stack([matrix, np.ones(len(labels)), reassigned]),
            )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"slot": nonzero_indices, "total": totals.ravel()[nonzero_indices]}
        )

    partial_sums_df = vectors.map_batches(
        compute_partial_sums, "slot bigint, total double"
    )
    aggregated = (
        partial_sums_df.groupBy("slot")
        .agg(*named_columns(total="sum(total)"))
        .toArrow()
    )
    broadcast_anchors.unpersist()
    totals = np.zeros(shape)
    totals.flat[aggregated["slot"].to_numpy()] = aggregated["total"].to_numpy()
    sums = totals[:, :-2]
    sizes = totals[:, -2].astype(np.int64)
    reassigned = totals[:, -1]
    return Cells(
        anchors, np.where(sizes[:, None] > 0, l2_normalize(sums), anchors), sizes
    ), int(reassigned.sum())
