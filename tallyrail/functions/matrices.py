"""NumPy matrix operations on the vector columns of Arrow batches.

A vector is either a list of numbers or a packed binary value of little-endian doubles. Spark copies lists element by
element on every shuffle, write and transfer to Python, so vectors that are only read by Python workers are packed.
"""

from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batch = TypeVar("Batch", pa.RecordBatch, pa.Array)

# Round cosine similarities to nine decimals before ranking, so floating-point noise never breaks a tie.
SIMILARITY_SCALE = 1e9
# Chunk sizes that keep the score matrix within a CPU core's cache.
_QUERY_ROWS, _CORPUS_ROWS = 512, 128
# Matrix operations allocate several temporary copies, so limit the vector data processed at a time.
MAX_BATCH_BYTES = 4 << 20


def split_batches(batches: Iterable[Batch], dimensions: int) -> Iterator[Batch]:
    """Split batches into zero-copy slices with at most ``MAX_BATCH_BYTES`` of vector data each."""
    max_rows = max(1, MAX_BATCH_BYTES // (8 * dimensions))
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert a column of vectors of length ``dimensions`` to a float64 matrix. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if _is_binary(vectors):
        return np.frombuffer(
            b"".join(vectors.to_numpy(zero_copy_only=False)), "<f8"
        ).reshape(-1, dimensions)
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64, copy=False)
        .reshape(-1, dimensions)
    )


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_packed(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow array of packed binary vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * 8 * matrix.shape[1]
    data = matrix.astype("<f8", copy=False).tobytes()
    return pa.Array.from_buffers(
        pa.binary(), len(matrix), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def normalize_valid_rows(
    rows: pa.Table | pa.RecordBatch, dimensions: int
) -> tuple[pa.Table, np.ndarray]:
    """Return the rows with a valid ``vector`` (expected length, finite, nonzero) and their L2-normalized vectors."""
    indices, matrix = normalize_valid_vectors(
        rows["vector"], np.arange(len(rows)), dimensions
    )
    return pa.table(rows if len(indices) == len(rows) else rows.take(indices)), matrix


def normalize_valid_vectors(
    vectors: pa.Array | pa.ChunkedArray, indices: np.ndarray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``indices`` with valid vectors and their L2-normalized matrix, which is the only full copy made."""
    if _is_binary(vectors):
        has_valid_length = pc.equal(pc.binary_length(vectors), 8 * dimensions)
    else:
        has_valid_length = pc.equal(pc.list_value_length(vectors), dimensions)
    indices = indices[
        has_valid_length.fill_null(False).to_numpy(zero_copy_only=False)[indices]
    ]
    matrix = np.empty((len(indices), dimensions))
    valid_indices = np.empty_like(indices)
    n_valid = 0
    for chunk in _pieces(indices, max(1, MAX_BATCH_BYTES // (8 * dimensions))):
        values = to_matrix(vectors.take(chunk), dimensions)
        is_valid = np.isfinite(values).all(axis=1) & values.any(axis=1)
        end = n_valid + np.count_nonzero(is_valid)
        matrix[n_valid:end], valid_indices[n_valid:end], n_valid = (
            l2_normalize(values[is_valid]),
            chunk[is_valid],
            end,
        )
    return valid_indices[:n_valid], matrix[:n_valid]


def top_k_matches(
    queries: np.ndarray,
    corpus: np.ndarray,
    k: int,
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's ``k`` most similar corpus rows as (query row, 1-based rank, corpus row, similarity).

    Both matrices must contain unit vectors. Each block pairs query row indices with the corpus row indices to search.
    Ties are broken by the lowest corpus index: similarity and index are packed into one exactly representable sort
    key, so a partial sort is enough to select the top k.
    """
    n = len(corpus)
    top_keys = np.full((len(queries), k), -np.inf)
    for query_rows, corpus_rows in blocks:
        corpus_chunks = _pieces(corpus_rows, _CORPUS_ROWS)
        for query_chunk in _pieces(query_rows, _QUERY_ROWS):
            query_vectors = queries[query_chunk].T
            chunk_top = top_keys[query_chunk]
            for corpus_chunk in corpus_chunks:
                scores = (corpus[corpus_chunk] * SIMILARITY_SCALE) @ query_vectors
                # Most later chunks can't beat a query's k-th best match, so prune on the chunk's maximum score.
                to_update = np.flatnonzero(
                    (np.rint(scores.max(axis=0)) + 1) * n > chunk_top.min(axis=1)
                )
                sort_keys = np.rint(scores.T[to_update]) * n + (n - 1 - corpus_chunk)
                chunk_top[to_update] = np.partition(
                    np.hstack([chunk_top[to_update], sort_keys]), -k, axis=1
                )[:, -k:]
            top_keys[query_chunk] = chunk_top
    top_keys = -np.sort(-top_keys, axis=1)
    query_idx, rank = np.nonzero(np.isfinite(top_keys))
    scaled_scores, reversed_idx = np.divmod(
        top_keys[query_idx, rank].astype(np.int64), max(n, 1)
    )
    return (
        query_idx,
        rank.astype(np.int32) + 1,
        n - 1 - reversed_idx,
        scaled_scores / SIMILARITY_SCALE,
    )


def _is_binary(vectors: pa.Array | pa.ChunkedArray) -> bool:
    return vectors.type in (pa.binary(), pa.large_binary())


def _pieces(indices: np.ndarray, chunk_size: int) -> list[np.ndarray]:
    return [
        indices[start : start + chunk_size]
        for start in range(0, len(indices), chunk_size)
    ]
