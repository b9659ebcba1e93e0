"""A persisted inverted-file (IVF) index for approximate nearest neighbour search.

The n vectors are clustered into cells by cosine similarity, sqrt(n) cells by default, and a query probes only the cells
with the nearest centroids. The number of probes needed depends on the data, so it is estimated at build time.

Cells are laid out contiguously and split into equal-sized shards to avoid skew: a cell with a third of all vectors
spans a third of the shards instead of one file and one task. Adjacent shards share a ``shelf`` partition directory.
Inserts go to existing cells and deletes are recorded as tombstones, so an update writes only the changed rows.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyrail.functions.matrices import (
    normalize_valid_rows,
    to_lists,
    to_matrix,
    to_packed,
)
from tallyrail.operators.clustering import (
    sample_directions,
    fit_cells,
    max_cells,
    find_nearest_anchors,
)
from tallyrail.operators.frames import literal_frame
from tallyrail.operators.nearest import (
    Matcher,
    Vectors,
    merge_top_k_hits,
    stage_valid_vectors,
)
from tallyrail.session import run_concurrently
from tallyrail.sources.revisions import Revisions
from tallyrail.sources.scratch import materialize
from tallyrail.sources.stored import Versions

MAX_SHELVES = 4096
_QUERY_BATCH_SIZE = 256
_CENTROID_SCHEMA = "cell_id int, size bigint, centre array<double>"


@dataclass(frozen=True)
class RecallTarget:
    """Target recall@k: the fraction of the true ``k`` nearest neighbours that a search should return.

    Recall is measured on ``trials`` sample queries, drawn from the indexed vectors by default. Set ``queries`` if
    searches follow a different distribution, such as short questions against long documents. The standard error of
    the measured recall is at most 0.5 / sqrt(trials), regardless of index size.
    """

    recall: float
    k: int
    queries: Vectors | None = None
    trials: int = 256


@dataclass(frozen=True)
class Layout:
    """Cell centroids and the mapping from cells to shards."""

    centres: np.ndarray
    sizes: np.ndarray
    shard_rows: int

    @property
    def shards(self) -> int:
        return max(1, math.ceil(self.sizes.sum() / self.shard_rows))

    @property
    def shards_per_shelf(self) -> int:
        return math.ceil(self.shards / MAX_SHELVES)

    def share(self, spark: SparkSession) -> Callable[[], "Layout"]:
        """Broadcast the layout as plain arrays and return a function that rebuilds it in a task."""
        broadcast_fields = spark.sparkContext.broadcast(
            (self.centres, self.sizes, self.shard_rows)
        )
        return lambda: Layout(*broadcast_fields.value)

    def shard_of(self, cell_ids: np.ndarray, id_hashes: np.ndarray) -> np.ndarray:
        cell_starts = np.cumsum(self.sizes) - self.sizes
        positions = cell_starts[cell_ids] + id_hashes % np.maximum(
            self.sizes[cell_ids], 1
        )
        return (positions // self.shard_rows).astype(np.int32)

    def route(
        self, queries: pa.Table | pa.RecordBatch, probes: int
    ) -> Iterator[pa.RecordBatch]:
        """Add ``reach``, each query's similarity to its farthest probed centroid, and the ``shards`` to search."""
        queries, matrix = normalize_valid_rows(queries, self.centres.shape[1])
        is_nonempty = self.sizes > 0
        centroids = self.centres[is_nonempty].T
        cell_ends = np.cumsum(self.sizes[is_nonempty])
        shard_starts = np.arange(0, cell_ends[-1], self.shard_rows)
        first_cell = np.searchsorted(cell_ends, shard_starts, "right")
        last_cell = np.searchsorted(
            cell_ends, np.minimum(shard_starts + self.shard_rows, cell_ends[-1])
        )
        probes = min(probes, len(cell_ends))
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            similarities = matrix[start : start + _QUERY_BATCH_SIZE] @ centroids
            # The tolerance keeps the last probed cell if another task recomputes the product with different rounding.
            thresholds = np.partition(similarities, -probes, axis=1)[:, -probes] - 1e-12
            probed_cumsum = np.pad(
                np.cumsum(similarities >= thresholds[:, None], axis=1), ((0, 0), (1, 0))
            )
            shard_mask = probed_cumsum[:, last_cell + 1] > probed_cumsum[:, first_cell]
            offsets = np.pad(np.cumsum(shard_mask.sum(axis=1)), (1, 0)).astype(np.int32)
            shards = pa.ListArray.from_arrays(
                offsets, np.nonzero(shard_mask)[1].astype(np.int32)
            )
            batch = queries.slice(start, _QUERY_BATCH_SIZE)
            yield from batch.append_column("reach", pa.array(thresholds)).append_column(
                "shards", shards
            ).to_batches()

    def probed(
        self, queries: pa.Table, matrix: np.ndarray, shard: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each cell in a shard, yield the indices of the routed queries that probe it and of the cell's rows."""
        thresholds = queries["reach"].to_numpy()
        cell_ids = shard["cell_id"].to_numpy()
        for cell_id in np.unique(cell_ids):
            yield np.flatnonzero(
                matrix @ self.centres[cell_id] >= thresholds
            ), np.flatnonzero(cell_ids == cell_id)


class CellIndex:
    """The latest committed version of the IVF index at a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._details = Versions(spark, path).required()
        self._path, self._folder = path, f"{path}/{self._details['folder']}"
        self._members = _member_table(
            spark, path, self._details["schema"], self._details["steps"]
        )

    @classmethod
    def build(
        cls,
        vectors: Vectors,
        path: str,
        *,
        cells_for: Callable[[int], float] = math.sqrt,
        max_misplaced: float = 1.0,
        target: RecallTarget | None = None,
        **notes: object,
    ) -> "CellIndex":
        """Cluster and write ``vectors``, atomically replacing any existing index.

        Creates ``cells_for(n)`` cells for n vectors, and raises if the centroids are too large to broadcast.
        One k-means iteration is enough for search; set ``max_misplaced`` below 1 to refine further. A ``target``
        calibrates the default number of probes. ``notes`` are saved as commit metadata.
        """
        spark = vectors.rows.sparkSession
        vectors, n_vectors = stage_valid_vectors(vectors)
        n_cells = math.ceil(cells_for(n_vectors))
        n_trials = target.trials if target else 0
        if n_cells > max_cells(vectors.dimensions):
            raise ValueError(
                f"The centres of {n_cells} cells are too many to broadcast; ask for fewer"
            )
        samples = sample_directions(vectors, n_cells + n_trials)
        cells = fit_cells(vectors, samples[:n_cells], max_misplaced)
        shard_rows = max(
            1,
            min(
                vectors.block_rows,
                math.ceil(n_vectors / spark.sparkContext.defaultParallelism),
            ),
        )
        layout = Layout(cells.centres, cells.sizes, shard_rows)

        schema = f"id {vectors.id_type}, vector binary, cell_id int, centre_similarity double, shard int"
        members_df = _members(
            vectors, cells.anchors, np.arange(len(cells.sizes)), layout, schema
        )
        centroids = pa.table(
            [
                np.arange(len(cells.sizes), dtype=np.int32),
                cells.sizes,
                to_lists(cells.centres),
            ],
            names=["cell_id", "size", "centre"],
        )
        folder = Versions.new_folder()
        estimated_probes, member_table, _ = run_concurrently(
            spark,
            lambda: (
                _estimate_n_probes(members_df, layout, target, samples[-n_trials:])
                if target and n_vectors
                else 0
            ),
            lambda: _member_table(spark, path, schema).change(
                _partition_members(members_df, layout)
            ),
            lambda: spark.createDataFrame(centroids, _CENTROID_SCHEMA).write.parquet(
                f"{path}/{folder}/centres"
            ),
        )
        # A small sample can underestimate the number of probes, so enforce a lower bound.
        probes = max(estimated_probes, math.ceil(2 * math.sqrt(n_cells)))
        metadata = {"dimensions": vectors.dimensions, "shard_rows": shard_rows}
        metadata |= {
            "folder": folder,
            "schema": schema,
            "probes": probes,
            "steps": member_table.steps,
        }
        Versions(spark, path).commit(
            **metadata, **notes, changed_rows=0, shard_growth=0
        )
        return cls(spark, path)

    def update(
        self,
        added: Vectors,
        removed: DataFrame,
        target: RecallTarget | None,
        **notes: object,
    ) -> "CellIndex":
        """Delete the vectors whose ``id`` is in ``removed``, then insert ``added`` into their nearest cells.

        Updates cause centroid drift and skew, so the index is rebuilt for ``target`` once cumulative inserts and
        deletes exceed both the row count of the last build and the block size, or a shard may have grown by a block.
        """
        (added, n_added), layout, metadata = (
            stage_valid_vectors(added),
            self._layout(),
            dict(self._details),
        )
        metadata["changed_rows"] += n_added + removed.count()
        cell_ids = np.flatnonzero(layout.sizes)
        if len(cell_ids) and metadata["changed_rows"] <= max(
            layout.sizes.sum(), added.block_rows
        ):
            members_df = materialize(
                _members(
                    added,
                    layout.centres[cell_ids],
                    cell_ids,
                    layout,
                    metadata["schema"],
                )
            )
            metadata["shard_growth"] += (
                members_df.groupBy("shard")
                .count()
                .selectExpr("max(`count`)")
                .first()[0]
                or 0
            )
            if metadata["shard_growth"] <= added.block_rows:
                metadata["steps"] = self._members.change(
                    _partition_members(members_df, layout), removed
                ).steps
                Versions(self.spark, self._path).commit(**(metadata | notes))
                return CellIndex(self.spark, self._path)
        retained_df = (
            self.members().join(removed, "id", "left_anti").select("id", "vector")
        )
        return self.build(
            replace(added, rows=retained_df.union(added.rows)),
            self._path,
            target=target,
            **notes,
        )

    def members(self) -> DataFrame:
        """Read the packed unit vectors with their ``cell_id``, ``centre_similarity``, ``shard`` and ``shelf``."""
        return self._members.read()

    def centres(self) -> DataFrame:
        return self.spark.read.schema(_CENTROID_SCHEMA).parquet(
            f"{self._folder}/centres"
        )

    def search(
        self,
        queries: Vectors,
        k: int,
        *,
        probes: int | None = None,
        others_only: bool = False,
    ) -> DataFrame:
        """Return up to ``k`` neighbours per query with their exact cosine similarity, in the exact search schema.

        Queries that fit in one block are broadcast, and only the probed shards are read. Larger query sets are shuffled
        to their shards. Set ``others_only`` to exclude self-matches when querying with the indexed vectors.
        """
        dimensions, probes, layout = (
            self._details["dimensions"],
            probes or self._details["probes"],
            self._layout(),
        )
        get_layout = layout.share(self.spark)
        corpus = Vectors(self.members().drop("centre_similarity"), dimensions)
        matcher = Matcher.between(
            queries, corpus, k + others_only, lambda *args: get_layout().probed(*args)
        )
        if not len(layout.sizes):
            hits_df = literal_frame(self.spark, [], matcher.schema)
        elif not others_only and (block := queries.as_block()) is not None:
            hits_df = _search_with_broadcast(
                matcher,
                list(layout.route(block, probes)),
                corpus.rows,
                layout.shards_per_shelf,
            )
        else:
            routed_df = _route_to_shards(
                queries, lambda batch: get_layout().route(batch, probes)
            )
            n_query_blocks = max(
                1, math.ceil(queries.rows.count() / queries.block_rows)
            )
            hits_df = matcher.in_tiles(
                routed_df, corpus.rows, layout.shards, n_query_blocks
            )
        return merge_top_k_hits(
            hits_df.filter("query_id != neighbor_id") if others_only else hits_df, k
        )

    def _layout(self) -> Layout:
        centroid_table = self.centres().toArrow().sort_by("cell_id")
        centroids = to_matrix(centroid_table["centre"], self._details["dimensions"])
        return Layout(
            centroids, centroid_table["size"].to_numpy(), self._details["shard_rows"]
        )


def _member_table(
    spark: SparkSession, path: str, schema: str, steps: Sequence[dict[str, str]] = ()
) -> Revisions:
    return Revisions(
        spark, f"{path}/vectors", f"{schema}, shelf int", "id", steps, "shelf"
    )


def _partition_members(members_df: DataFrame, layout: Layout) -> DataFrame:
    with_partition_df = members_df.selectExpr(
        "*", f"int(shard DIV {layout.shards_per_shelf}) AS shelf"
    )
    return with_partition_df.repartition("shard").sortWithinPartitions(
        "shelf", "shard", "cell_id"
    )


def _search_with_broadcast(
    matcher: Matcher,
    routed_batches: list[pa.RecordBatch],
    members_df: DataFrame,
    shards_per_partition: int,
) -> DataFrame:
    if not routed_batches:
        return literal_frame(members_df.sparkSession, [], matcher.schema)
    block = pa.Table.from_batches(routed_batches)
    shards = block["shards"].combine_chunks().flatten().unique().to_numpy()
    for column, values in (
        ("shelf", np.unique(shards // shards_per_partition)),
        ("shard", shards),
    ):
        members_df = members_df.filter(f"{column} IN ({', '.join(map(str, values))})")
    return matcher.with_broadcast(
        block.drop_columns("shards"), "queries", Vectors(members_df, matcher.dimensions)
    )


def _route_to_shards(
    queries: Vectors, route: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]
) -> DataFrame:
    routed_df = queries.map_batches(
        lambda batches: chain.from_iterable(map(route, batches)),
        f"{queries.rows.schema.toDDL()}, reach double, shards array<int>",
    )
    return routed_df.selectExpr("* EXCEPT (shards)", "explode(shards) AS shard")


def _members(
    vectors: Vectors,
    anchors: np.ndarray,
    cell_ids: np.ndarray,
    layout: Layout,
    schema: str,
) -> DataFrame:
    """Assign each vector to the cell of its nearest anchor and to one of that cell's shards."""
    spark = vectors.rows.sparkSession
    dimensions = vectors.dimensions
    broadcast_anchors = spark.sparkContext.broadcast((anchors, cell_ids))
    get_layout = layout.share(spark)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (local_anchors, local_cell_ids), local_layout = (
            broadcast_anchors.value,
            get_layout(),
        )
        for batch in batches:
            valid_rows, matrix = normalize_valid_rows(batch, dimensions)
            assignments = local_cell_ids[
                find_nearest_anchors(matrix, local_anchors)
            ].astype(np.int32)
            yield from pa.table(
                {
                    "id": valid_rows["id"],
                    "vector": to_packed(matrix),
                    "cell_id": assignments,
                    "centre_similarity": np.vecdot(
                        matrix, local_layout.centres[assignments]
                    ),
                    "shard": local_layout.shard_of(
                        assignments, valid_rows["id_hash"].to_numpy()
                    ),
                }
            ).to_batches()

    return Vectors(
        vectors.rows.selectExpr("*", "xxhash64(id) AS id_hash"), dimensions
    ).map_batches(assign_cells, schema)


def _estimate_n_probes(
    members_df: DataFrame,
    layout: Layout,
    target: RecallTarget,
    corpus_sample: np.ndarray,
) -> int:
    """Estimate from sample queries how many cells must be probed to reach the target recall."""
    n_self_matches = int(target.queries is None)
    sample_queries = (
        corpus_sample
        if n_self_matches
        else sample_directions(target.queries, target.trials)
    )
    block = pa.table(
        {"id": np.arange(len(sample_queries)), "vector": to_packed(sample_queries)}
    )
    # Only each neighbour's cell is needed, so use the cell id as the neighbour id.
    schema = "query_id bigint, rank_no int, neighbor_id int, similarity double"
    matcher = Matcher(target.k + n_self_matches, sample_queries.shape[1], schema)
    hits_df = matcher.with_broadcast(
        block,
        "queries",
        Vectors.of(members_df, "cell_id", "vector", matcher.dimensions),
    )
    ground_truth = (
        merge_top_k_hits(hits_df, matcher.k)
        .filter(f"rank_no > {n_self_matches}")
        .toArrow()
    )
    if not len(ground_truth):
        return 0
    cell_ranks = (-sample_queries @ layout.centres.T).argsort(axis=1).argsort(
        axis=1
    ) + 1
    required_probes = cell_ranks[
        ground_truth["query_id"].to_numpy(), ground_truth["neighbor_id"].to_numpy()
    ]
    return math.ceil(np.quantile(required_probes, target.recall))
