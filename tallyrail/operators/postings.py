"""Exact cosine search for sparse queries using an inverted index of posting lists.

A short query has about a dozen non-zero dimensions in its hashed embedding, and only these affect its similarities.
The index is therefore partitioned by dimension (``bucket``), and a search reads only the partitions its queries use.

Posting lists are split into blocks of vectors. A block directory stores each block's ids and the min and max weight of
each list, which bound any query's score in that block (see Ding and Suel, "Faster Top-k Document Retrieval Using
Block-Max Indexes", 2011). Blocks with the highest bounds are scored first, and those that cannot beat them are pruned.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyrail.functions.expressions import named_columns
from tallyrail.functions.matrices import (
    SIMILARITY_SCALE,
    top_k_matches,
    normalize_valid_rows,
    to_matrix,
)
from tallyrail.operators.nearest import (
    Matcher,
    Vectors,
    merge_top_k_hits,
    stage_valid_vectors,
)
from tallyrail.sources.scratch import StagedParts, materialize
from tallyrail.sources.stored import StoredTable

BLOCK_ROWS = 1024

_DIRECTORY_KEY = -1
_BLOCK_BATCH_SIZE = 256


class PostingLists:
    """The latest committed posting lists at a path. Vector ids must be unique."""

    def __init__(self, spark: SparkSession, path: str, dimensions: int):
        self._rows = StoredTable(spark, path).read()
        self._dimensions = dimensions

    @classmethod
    def build(
        cls,
        vectors: Vectors,
        path: str,
        *,
        block_rows: int = BLOCK_ROWS,
        label: str | None = None,
    ) -> "PostingLists":
        """Build and write the index. Each task builds posting lists locally, so only complete lists are shuffled."""
        dimensions = vectors.dimensions

        def build_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                valid_rows, matrix = normalize_valid_rows(
                    batch.sort_by("id"), dimensions
                )
                ids = valid_rows["id"].combine_chunks()
                for start in range(0, len(ids), block_rows):
                    yield _build_posting_lists(
                        ids[start : start + block_rows],
                        matrix[start : start + block_rows],
                    )

        schema = f"block {vectors.id_type}, bucket int, places binary, weights binary, ids array<{vectors.id_type}>"
        postings = vectors.map_batches(build_postings, schema).hint(
            "rebalance", "bucket"
        )
        StoredTable(postings.sparkSession, path).replace(
            postings, label=label, partition_by="bucket"
        )
        return cls(postings.sparkSession, path, dimensions)

    def search(self, queries: Vectors, k: int) -> DataFrame:
        """Return the same hits as :func:`nearest`. Queries are broadcast, so they are paged if they exceed a block."""
        schema = Matcher.between(
            queries, Vectors.of(self._rows, "block", "weights", self._dimensions), k
        ).schema
        if (block := queries.as_block()) is not None:
            return self._search_page(block, k, schema)
        (staged, n_queries), hits = stage_valid_vectors(queries), StagedParts(
            self._rows.sparkSession
        )
        n_pages = 1 + math.ceil(n_queries / queries.block_rows)
        paged_queries = materialize(
            staged.rows.selectExpr("*", f"int(pmod(xxhash64(id), {n_pages})) AS page"),
            "page",
        )
        for page in range(n_pages):
            hits.add(
                self._search_page(
                    paged_queries.filter(f"page = {page}").toArrow(), k, schema
                )
            )
        return hits.read()

    def blocks_within_reach(
        self, matrix: np.ndarray, thresholds: np.ndarray
    ) -> DataFrame:
        """Return each candidate ``block`` with the indices of the ``queries`` whose score threshold it may meet."""
        broadcast = self._rows.sparkSession.sparkContext.broadcast((matrix, thresholds))
        dimensions = self._dimensions

        def find_candidate_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for blocks, bounds in _iter_score_bounds(
                batches, broadcast.value[0], dimensions
            ):
                query_indices = list(
                    map(
                        np.flatnonzero,
                        bounds >= broadcast.value[1] - 1 / SIMILARITY_SCALE,
                    )
                )
                yield pa.record_batch(
                    {
                        "block": blocks,
                        "queries": pa.array(query_indices, pa.list_(pa.int64())),
                    }
                )

        candidates = self._directory().mapInArrow(
            find_candidate_blocks, f"{self._block_column()}, queries array<bigint>"
        )
        return candidates.filter("size(queries) > 0")

    def _search_page(self, page: pa.Table, k: int, schema: str) -> DataFrame:
        queries, matrix = normalize_valid_rows(page, self._dimensions)
        indexed_schema = f"query_id bigint, {schema.partition(', ')[2]}"
        initial_hits = self._score(
            self._most_promising(matrix),
            pa.array(np.arange(len(matrix))),
            matrix,
            k,
            indexed_schema,
        )
        kth_hits = initial_hits.filter(f"rank_no = {k}").toArrow()
        thresholds = np.full(len(matrix), -np.inf)
        thresholds[kth_hits["query_id"].to_numpy()] = kth_hits["similarity"].to_numpy()
        return self._score(
            self.blocks_within_reach(matrix, thresholds),
            queries["id"],
            matrix,
            k,
            schema,
        )

    def _most_promising(self, matrix: np.ndarray) -> DataFrame:
        broadcast = self._rows.sparkSession.sparkContext.broadcast(matrix)
        dimensions = self._dimensions

        def find_best_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for blocks, bounds in _iter_score_bounds(
                batches, broadcast.value, dimensions
            ):
                best_blocks = {
                    "block": blocks.take(bounds.argmax(axis=0)),
                    "bound": bounds.max(axis=0),
                }
                yield pa.record_batch(
                    best_blocks | {"query": np.arange(bounds.shape[1])}
                )

        candidates = self._directory().mapInArrow(
            find_best_blocks, f"{self._block_column()}, bound double, query bigint"
        )
        best_blocks = candidates.groupBy("query").agg(
            *named_columns(block="max_by(block, bound)")
        )
        return best_blocks.groupBy("block").agg(
            *named_columns(queries="collect_list(query)")
        )

    def _score(
        self,
        candidates: DataFrame,
        query_ids: pa.Array,
        matrix: np.ndarray,
        k: int,
        schema: str,
    ) -> DataFrame:
        """Return the top ``k`` hits for each query within its candidate blocks."""
        broadcast = self._rows.sparkSession.sparkContext.broadcast((query_ids, matrix))
        candidates = materialize(candidates)
        pruned_df = self._rows.filter(
            f"bucket IN ({', '.join(map(str, [_DIRECTORY_KEY, *np.flatnonzero(matrix.any(0))]))})"
        )
        postings = pruned_df.join(candidates.select("block"), "block", "left_semi")
        blocks = candidates.groupBy("block").cogroup(postings.groupBy("block"))
        return merge_top_k_hits(
            blocks.applyInArrow(
                lambda left, right: _search_block(left, right, *broadcast.value, k),
                schema,
            ),
            k,
        )

    def _directory(self) -> DataFrame:
        return self._rows.filter(f"bucket = {_DIRECTORY_KEY}").select(
            "block", "weights"
        )

    def _block_column(self) -> str:
        return self._rows.select("block").schema.toDDL()


def _build_posting_lists(ids: pa.Array, matrix: np.ndarray) -> pa.RecordBatch:
    """Build a block's directory row (min and max weights) followed by its posting lists, keyed by its first id."""
    buckets = np.flatnonzero(matrix.any(axis=0))
    row_indices = [
        np.flatnonzero(matrix[:, bucket]).astype("<u4") for bucket in buckets
    ]
    weights = [
        np.append(matrix.min(axis=0), matrix.max(axis=0)),
        *(matrix[index] for index in zip(row_indices, buckets)),
    ]
    return pa.record_batch(
        {
            "block": pa.repeat(ids[0], 1 + len(buckets)),
            "bucket": pa.array([_DIRECTORY_KEY, *buckets], pa.int32()),
            "places": [None, *(array.tobytes() for array in row_indices)],
            "weights": [array.tobytes() for array in weights],
            "ids": pa.ListArray.from_arrays([0, *[len(ids)] * (1 + len(buckets))], ids),
        }
    )


def _iter_score_bounds(
    directory: Iterator[pa.RecordBatch], queries: np.ndarray, dimensions: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield batches of block ids with an upper bound on each query's score in each block."""
    queries_by_sign = np.hstack([np.minimum(queries, 0), np.maximum(queries, 0)]).T
    for batch in directory:
        for start in range(0, len(batch), _BLOCK_BATCH_SIZE):
            chunk = batch.slice(start, _BLOCK_BATCH_SIZE)
            yield chunk["block"], to_matrix(
                chunk["weights"], 2 * dimensions
            ) @ queries_by_sign


def _search_block(
    block_queries: pa.Table,
    postings: pa.Table,
    query_ids: pa.Array,
    queries: np.ndarray,
    k: int,
) -> pa.Table:
    """Densify a block's posting lists and return the top ``k`` hits. Pruned dimensions stay zero, as in every query."""
    ids = postings["ids"].combine_chunks().flatten()
    query_indices = block_queries["queries"].combine_chunks().flatten().to_numpy()
    matrix = np.zeros((len(ids), queries.shape[1]))
    for bucket, row_indices, weights in zip(
        *postings.select(["bucket", "places", "weights"]).to_pydict().values()
    ):
        if bucket != _DIRECTORY_KEY:
            matrix[np.frombuffer(row_indices, "<u4"), bucket] = np.frombuffer(weights)
    all_pairs = [(np.arange(len(query_indices)), np.arange(len(ids)))]
    query_pos, rank_no, neighbor_pos, similarity = top_k_matches(
        queries[query_indices], matrix, k, all_pairs
    )
    columns = [
        query_ids.take(query_indices[query_pos]),
        rank_no,
        ids.take(neighbor_pos),
        similarity,
    ]
    return pa.table(columns, ["query_id", "rank_no", "neighbor_id", "similarity"])
