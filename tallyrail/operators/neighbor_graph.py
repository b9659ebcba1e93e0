"""Approximate k-nearest-neighbour graph over all vectors, refined iteratively with joins.

Based on NN-Descent: a neighbour's neighbour is likely to be a neighbour (Dong et al., "Efficient K-Nearest Neighbor
Graph Construction for Generic Similarity Measures", 2011). Each vector keeps links to its top candidates so far. Each
round scores a vector's forward and reverse neighbours against each other and updates their neighbour lists. The cost
per vector of a round is therefore independent of the dataset size, and there are no centroids to fit or broadcast.
Nearby vectors are processed in the same task. They share most of their links, so few copies of a vector are shuffled.

Scattered vectors share few links, so following links would replicate each vector more often as the dataset grows.
These vectors are instead bucketed into cones around random axes, which has a small, fixed replication factor per round.

The number of rounds and links required depends on the data. Exact neighbours are computed once for a small sample, and
refinement continues until the sample reaches the target recall. The sample is for evaluation only and adds no links.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Observation

from tallyrail.functions import neighbor_lists
from tallyrail.functions.expressions import named_columns, collect_ordered_list
from tallyrail.functions.matrices import to_lists, to_matrix, l2_normalize
from tallyrail.operators.duplicates import top_n_per_group
from tallyrail.operators.joins import join_dimension
from tallyrail.operators.nearest import (
    MAX_TILE_TASKS,
    Matcher,
    Vectors,
    merge_top_k_hits,
    knn_self_join,
    stage_valid_vectors,
)
from tallyrail.sources.scratch import materialize

log = logging.getLogger(__name__)

RECALL_SAMPLE_SIZE = 512
MIN_WIDTH = 24
# Data that needs more links per vector than this has no structure to exploit, so fall back to exact search.
MAX_WIDTH = 256
# If recall after the initial round is below this threshold, the vectors are treated as scattered.
MIN_RECALL_FOR_LINKS = 0.4
# Also fall back to exact search if more rounds of cone bucketing than this are needed.
MAX_CONE_ROUNDS = 16

_MIN_CONES = 512
_INITIAL_ORDERINGS = 4
_HYPERPLANES = 62
_WIDTH_GROWTH_FACTOR = 1.5
_MERGERS = (2, 3, 4, 6, 8, 12, 16, 24, 32)
# Approximate sample size for estimating a full block's member count, accurate to within a few percent.
_COUNTED_MEMBERS = 1024
_CANDIDATE_SCHEMA = (
    "id bigint, neighbors array<bigint>, scores array<double>, scored_pairs bigint"
)
_GRAPH_SCHEMA = f"{_CANDIDATE_SCHEMA}, is_new array<boolean>, vector binary, place bigint, recall double"


class RefinementRound(NamedTuple):
    """Metrics for a round with ``width`` links per vector: the number of pairs scored and the resulting sample ``recall``."""

    width: int
    scored_pairs: int
    recall: float
    standard_error: float

    @property
    def sure_recall(self) -> float:
        return self.recall - 3 * self.standard_error


class NeighborGraph(NamedTuple):
    """The ``neighbors``, with the same columns as an exact search, and the metrics of the refinement ``rounds``."""

    neighbors: DataFrame
    rounds: list[RefinementRound]

    @property
    def scored_pairs(self) -> int:
        return sum(round_stats.scored_pairs for round_stats in self.rounds)


def build_neighbor_graph(
    vectors: Vectors, k: int, recall: float, *, trials: int = RECALL_SAMPLE_SIZE
) -> NeighborGraph:
    """Find up to ``k`` neighbours per vector, with their exact cosine similarity. Ids must be distinct integers.

    Refinement stops when recall on a sample of ``trials`` vectors is three standard errors above ``recall``. If a round
    gains less than half of the remaining recall gap, the neighbour lists are widened. If it stalls like this on more
    vectors than fit in a block, or if the vectors are scattered from the start, all later rounds use cone bucketing.
    Vectors with the same direction are deduplicated into one node, so a large group of duplicates neither fills up the
    neighbour lists nor skews a task.
    """
    if not 0 < recall <= 1 or k < 1 or trials < 2:
        raise ValueError(
            "A graph needs k >= 1, two trials or more, and a recall above 0 and at most 1"
        )
    valid_vectors, n_vectors = stage_valid_vectors(vectors)
    observation = Observation()
    grouped = valid_vectors.rows.groupBy("vector").agg(
        *named_columns(id="bigint(min(id))", copies="count(*)")
    )
    nodes = materialize(grouped.observe(observation, *named_columns(n="count(*)")))
    n_nodes = observation.get.get("n", 0)
    if n_nodes < 2:
        return NeighborGraph(knn_self_join(valid_vectors, k), [])

    refiner = _Refiner.with_trials(
        replace(valid_vectors, rows=nodes.select("id", "vector")), n_nodes, k, trials
    )
    width = max(MIN_WIDTH, 2 * k)
    graph, first_round = refiner.accept(
        refiner.unlinked(),
        refiner.offers_in_runs(range(_INITIAL_ORDERINGS), width),
        width,
    )
    rounds = [first_round]
    cone_rounds = 0
    is_scattered = first_round.recall < MIN_RECALL_FOR_LINKS
    while (recall_gap := recall - rounds[-1].sure_recall) > 0:
        has_stalled = (
            len(rounds) > 1 and rounds[-1].recall - rounds[-2].recall < recall_gap / 2
        )
        is_scattered = (
            is_scattered or has_stalled and n_nodes > valid_vectors.block_rows
        )
        if is_scattered:
            cone_rounds += 1
        elif has_stalled:
            width = math.ceil(width * _WIDTH_GROWTH_FACTOR)
        if width > MAX_WIDTH or cone_rounds > MAX_CONE_ROUNDS:
            log.warning(
                "The graph stalls at a recall of %.2f, so all pairs are compared",
                rounds[-1].recall,
            )
            return NeighborGraph(knn_self_join(valid_vectors, k), rounds)
        seed = _INITIAL_ORDERINGS + len(rounds)
        candidates = (
            refiner.offers_in_cones(graph, k, seed)
            if is_scattered
            else refiner.offers_through_links(graph, width)
        )
        if has_stalled and not is_scattered:
            # Following links never leaves a connected component, but a new random ordering can.
            candidates = candidates.union(refiner.offers_in_runs([seed], width))
        graph, round_stats = refiner.accept(graph, candidates, width)
        rounds.append(round_stats)
        log.info("Neighbour graph of %d vectors: %s", n_nodes, round_stats)

    top_k = graph.selectExpr(
        "id AS query_id",
        f"posexplode(slice(arrays_zip(neighbors, scores), 1, {k})) AS (at, hit)",
    )
    hits = top_k.selectExpr(
        "query_id",
        "at + 1 AS rank_no",
        "hit.neighbors AS neighbor_id",
        "hit.scores AS similarity",
    )
    return NeighborGraph(
        (
            hits
            if n_nodes == n_vectors
            else _expand_duplicate_vectors(hits, valid_vectors.rows, nodes, k)
        ),
        rounds,
    )


@dataclass(frozen=True)
class _Refiner:
    """The steps of a refinement round. The ``offers_*`` methods return lists of scored candidate neighbours per vector."""

    nodes: Vectors
    n_nodes: int
    centre: np.ndarray
    true_scores: dict[int, list[float]]

    @classmethod
    def with_trials(
        cls, nodes: Vectors, n_nodes: int, k: int, trials: int
    ) -> "_Refiner":
        sample = (
            nodes.rows.selectExpr("*", "xxhash64(id, 'trial') AS lot")
            .orderBy("lot")
            .limit(trials)
            .toArrow()
        )
        hits = Matcher.between(nodes, nodes, k + 1).with_broadcast(
            sample, "queries", nodes
        )
        ground_truth = merge_top_k_hits(
            hits.filter("query_id != neighbor_id"), k
        ).groupBy("query_id")
        true_scores = dict(
            ground_truth.agg(
                *named_columns(scores="collect_list(similarity)")
            ).collect()
        )
        return cls(
            nodes,
            n_nodes,
            to_matrix(sample["vector"], nodes.dimensions).mean(axis=0),
            true_scores,
        )

    def unlinked(self) -> DataFrame:
        """Return the initial graph, without links. Vectors with close ``place`` values tend to be similar."""
        dimensions = self.nodes.dimensions

        def sort_by_locality(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                blocks = neighbor_lists.partition_into_blocks(
                    to_matrix(batch["vector"], dimensions), batch["ordering"].to_numpy()
                )
                yield batch.select(["id", "vector"]).take(np.concatenate([*blocks]))

        sorted_nodes = self._ordered([0]).mapInArrow(
            sort_by_locality, "id bigint, vector binary"
        )
        return sorted_nodes.selectExpr("*", "monotonically_increasing_id() AS place")

    def offers_in_runs(self, orderings: Sequence[int], width: int) -> DataFrame:
        """Generate candidates by scoring pairs within small blocks of each ordering."""
        dimensions = self.nodes.dimensions

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                neighbor_lists.score_blocks(batch, dimensions, width)
                for batch in batches
            )

        return self._ordered(orderings).mapInArrow(score_batches, _CANDIDATE_SCHEMA)

    def offers_through_links(self, graph: DataFrame, width: int) -> DataFrame:
        """Score pairs in each vector's neighbourhood: its forward neighbours and its top ``width`` reverse neighbours.

        The cap bounds the neighbourhood size even for a hub that a third of all vectors link to. Neighbourhoods are
        processed in blocks of consecutive ``place`` values, and each block receives a member's vector only once. Only
        scores that pass a member's threshold (``bar``) are returned as candidates.
        """
        links = graph.selectExpr(
            "id",
            "inline(arrays_zip(neighbors, scores, is_new)) AS (pivot, score, is_new)",
        )
        reverse_links = top_n_per_group(
            links, ["pivot"], "score DESC, id", width
        ).groupBy("pivot")
        reverse_links = reverse_links.agg(
            *named_columns(members="collect_list(id)", is_new="collect_list(is_new)")
        )
        block_expr = (
            f"place DIV {math.ceil(self.n_nodes / self._blocks(width))} AS block"
        )
        forward_links = graph.selectExpr(
            "id AS pivot", "neighbors AS members", "is_new", block_expr
        )
        neighborhoods = materialize(
            forward_links.union(
                reverse_links.join(forward_links.select("pivot", "block"), "pivot")
            )
        )
        neighborhoods = neighborhoods.selectExpr(
            "* EXCEPT (block)",
            f"block DIV {self._blocks_as_one(neighborhoods, width)} AS block",
        )
        # For a newly widened list, lower the threshold by the gap between its median and last scores.
        last_score = "element_at(scores, -1)"
        threshold_expr = f"{last_score} - if(size(scores) < {width}, scores[int(size(scores) / 2)] - {last_score} + 1e-9, 0) AS bar"
        members = neighborhoods.selectExpr("block", "explode(members) AS id").distinct()
        members = members.join(graph.selectExpr("id", "vector", threshold_expr), "id")
        dimensions = self.nodes.dimensions
        blocks = self._by_block(neighborhoods, width).cogroup(
            self._by_block(members, width)
        )
        return blocks.applyInArrow(
            lambda left, right: neighbor_lists.score_neighborhoods(
                left, right, dimensions, width
            ),
            _CANDIDATE_SCHEMA,
        )

    def offers_in_cones(self, graph: DataFrame, k: int, seed: int) -> DataFrame:
        """Bucket each vector into the cones of its few nearest random axes, and score pairs within each cone.

        The number of axes targets a cone size of an eighth of a block. Oversized cones are split by each member's nearest axis.
        """
        dimensions = self.nodes.dimensions
        cone_rows = max(neighbor_lists.BLOCK_ROWS, self.nodes.block_rows // 8)
        n_cones = max(
            _MIN_CONES,
            math.ceil(self.n_nodes * neighbor_lists.CONES_PER_VECTOR / cone_rows),
        )

        def assign_cones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            axes = l2_normalize(
                np.random.default_rng(seed).normal(size=(n_cones, dimensions))
            )
            for batch in batches:
                cones = neighbor_lists.nearest_cones(
                    to_matrix(batch["vector"], dimensions) - centre, axes
                )
                yield batch.append_column("cones", to_lists(cones.astype(np.int32)))

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = neighbor_lists.iter_cone_blocks(batches, 2 * cone_rows)
            return (neighbor_lists.score_cone(block, dimensions, k) for block in blocks)

        centre = self.centre
        sort_keys = ("cone", "best_cone", "lot")
        members = graph.selectExpr(
            "id", "vector", f"coalesce(get(scores, {k - 1}), -2D) AS bar"
        )
        bucketed = members.mapInArrow(
            assign_cones, "id bigint, vector binary, bar double, cones array<int>"
        ).selectExpr(
            "id",
            "vector",
            "bar",
            "explode(cones) AS cone",
            "cones[0] AS best_cone",
            f"xxhash64(id, {seed}) AS lot",
        )
        return (
            bucketed.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(score_batches, _CANDIDATE_SCHEMA)
        )

    def accept(
        self, graph: DataFrame, candidates: DataFrame, width: int
    ) -> tuple[DataFrame, RefinementRound]:
        """Merge the candidates into each vector's top neighbours, and return the materialized graph with its metrics."""
        existing = graph.drop("scored_pairs", "is_new", "recall")
        true_scores = self.true_scores
        combined = existing.unionByName(candidates, allowMissingColumns=True)
        combined = combined.selectExpr(
            "*", f"pmod(xxhash64(id), {self._blocks(width)}) AS block"
        )
        merged = self._by_block(combined, width).applyInArrow(
            lambda block: neighbor_lists.merge_neighbor_lists(
                block, width, true_scores
            ),
            _GRAPH_SCHEMA,
        )
        observation = Observation()
        standard_error_expr = "stddev(recall) / sqrt(count(recall))"
        metrics = named_columns(
            scored_pairs="sum(scored_pairs)",
            recall="avg(recall)",
            standard_error=standard_error_expr,
        )
        return materialize(merged.observe(observation, *metrics)), RefinementRound(
            width, **observation.get
        )

    def _ordered(self, orderings: Sequence[int]) -> DataFrame:
        """Replicate the vectors once per ordering and sort them by that ordering's random-hyperplane LSH signature."""
        dimensions = self.nodes.dimensions
        centre = self.centre

        def add_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                centred = to_matrix(batch["vector"], dimensions) - centre
                for ordering in orderings:
                    normals = np.random.default_rng(ordering).normal(
                        size=(dimensions, _HYPERPLANES)
                    )
                    signatures = pa.array(
                        (centred @ normals > 0) @ (1 << np.arange(_HYPERPLANES))
                    )
                    yield batch.append_column(
                        "ordering", pa.repeat(ordering, len(batch))
                    ).append_column("sides", signatures)

        sort_keys = ("ordering", "sides", "id")
        hashed = self.nodes.map_batches(
            add_signatures, "id bigint, vector binary, ordering bigint, sides bigint"
        )
        return hashed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)

    def _blocks(self, width: int) -> int:
        """Return a block count at which each block's neighbourhood members fit in ``block_rows``, even if all are distinct."""
        cores = self.nodes.rows.sparkSession.sparkContext.defaultParallelism
        fits_single_block = self.n_nodes <= self.nodes.block_rows
        return (
            cores
            if fits_single_block
            else max(cores, math.ceil(self.n_nodes * 2 * width / self.nodes.block_rows))
        )

    def _blocks_as_one(self, neighborhoods: DataFrame, width: int) -> int:
        """Estimate how many consecutive blocks can be merged into one, given that their neighbourhoods overlap."""
        max_factor = (
            self._blocks(width)
            // neighborhoods.sparkSession.sparkContext.defaultParallelism
        )
        if not (
            merge_factors := ", ".join(
                str(factor) for factor in _MERGERS if factor <= max_factor
            )
        ):
            return 1
        sample_modulus = max(1, self.nodes.block_rows // _COUNTED_MEMBERS)
        sampled = neighborhoods.selectExpr("block", "explode(members) AS id").filter(
            f"pmod(xxhash64(id), {sample_modulus}) = 0"
        )
        exploded = sampled.selectExpr("*", f"explode(array({merge_factors})) AS merged")
        sizes = exploded.groupBy("merged", *named_columns(run="block DIV merged")).agg(
            *named_columns(n=f"count(DISTINCT id) * {sample_modulus}")
        )
        max_sizes = sizes.groupBy("merged").max("n").collect()
        return max(
            (factor for factor, size in max_sizes if size <= self.nodes.block_rows),
            default=1,
        )

    def _by_block(self, rows: DataFrame, width: int) -> GroupedData:
        """Group by block. Blocks are small but compute-heavy, so they are partitioned round-robin, not hashed and coalesced."""
        n_tasks = min(self._blocks(width), MAX_TILE_TASKS)
        assigned = rows.selectExpr(
            *(f"{name} AS {name}" for name in rows.columns),
            f"int(block % {n_tasks}) AS task",
        )
        return assigned.repartitionById(n_tasks, "task").groupBy("task", "block")


def _expand_duplicate_vectors(
    hits: DataFrame, vectors: DataFrame, nodes: DataFrame, k: int
) -> DataFrame:
    """Expand links between nodes to the original vectors. Only a node's first k + 1 duplicates can appear as hits."""
    duplicated_nodes = nodes.filter("copies > 1").selectExpr("vector", "id AS node")
    duplicates = materialize(
        join_dimension(
            vectors, duplicated_nodes, "vector", spread_by=["id"]
        ).selectExpr("bigint(id) AS id", "node")
    )
    first_ids = top_n_per_group(duplicates, ["node"], "id", k + 1).groupBy(
        *named_columns(neighbor_id="node")
    )
    first_ids = materialize(first_ids.agg(*named_columns(ids="collect_list(id)")))
    node_hits = hits.drop("rank_no").union(
        first_ids.selectExpr("neighbor_id AS query_id", "neighbor_id", "1D")
    )
    expanded_hits = join_dimension(
        node_hits, first_ids, "neighbor_id", "left", spread_by=["query_id"]
    ).selectExpr(
        "query_id",
        "explode(coalesce(ids, array(neighbor_id))) AS neighbor_id",
        "similarity",
    )
    hits_by_node = merge_top_k_hits(expanded_hits, k + 1).groupBy(
        *named_columns(node="query_id")
    )
    hits_by_node = materialize(
        hits_by_node.agg(
            *named_columns(
                hits=collect_ordered_list("struct(neighbor_id, similarity)", "rank_no")
            )
        )
    )
    id_to_node = nodes.selectExpr("id", "id AS node").union(
        duplicates.filter("id != node")
    )
    top_k_expr = f"posexplode(slice(filter(hits, hit -> hit.neighbor_id != id), 1, {k})) AS (at, hit)"
    vector_hits = join_dimension(
        id_to_node, hits_by_node, "node", spread_by=["id"]
    ).selectExpr("id AS query_id", top_k_expr)
    return vector_hits.selectExpr("query_id", "at + 1 AS rank_no", "hit.*")
