"""Check the neighbor graph against an in-memory brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from tallyrail.functions import neighbor_lists
from tallyrail.functions.matrices import to_lists, l2_normalize
from tallyrail.operators import neighbor_graph as graphs
from tallyrail.operators.frames import literal_frame
from tallyrail.operators.nearest import BLOCK_BYTES, Vectors, knn_self_join
from tallyrail.operators.neighbor_graph import build_neighbor_graph
from tests.support import to_sorted_tuples

K = 8


def matrix_to_vectors(spark, matrix, block_bytes=BLOCK_BYTES):
    df = spark.createDataFrame(
        pa.table({"id": np.arange(len(matrix)), "vector": to_lists(matrix)})
    )
    return Vectors(df, matrix.shape[1], block_bytes)


def embeddings(n, intrinsic_dim):
    """Generate 64-dimensional vectors in a subspace of ``intrinsic_dim`` dimensions to mimic learned embeddings."""
    rng = np.random.default_rng(n)
    return (
        rng.normal(size=(n, intrinsic_dim))
        @ np.linalg.qr(rng.normal(size=(64, 64)))[0][:intrinsic_dim]
    )


def validate_and_compute_recall(graph, matrix):
    """Check that each vector has K distinct non-self neighbors ranked by exact cosine, and return sampled recall."""
    edges, unit_vectors = graph.neighbors.toArrow(), l2_normalize(matrix)
    edges = edges.sort_by([("query_id", "ascending"), ("rank_no", "ascending")])
    queries, ranks, neighbors, scores = (
        column.to_numpy().reshape(len(matrix), K) for column in edges.columns
    )
    assert (ranks == np.arange(1, K + 1)).all() and (queries != neighbors).all()
    assert (
        (np.diff(scores) < 0) | (np.diff(scores) == 0) & (np.diff(neighbors) > 0)
    ).all()
    assert (
        np.abs(np.vecdot(unit_vectors[queries], unit_vectors[neighbors]) - scores).max()
        < 1e-9
    )
    sample_ids = np.arange(0, len(matrix), 1 + len(matrix) // 1500)
    kth_similarity = np.partition(
        unit_vectors[sample_ids] @ unit_vectors.T, -K - 1, axis=1
    )[:, -K - 1]
    return (scores[sample_ids] >= kth_similarity[:, None] - 1e-9).mean()


def test_scored_pairs_scale_roughly_linearly_with_vector_count(spark):
    pair_counts = []
    for matrix in (embeddings(3000, 10), embeddings(30_000, 10)):
        graph = build_neighbor_graph(matrix_to_vectors(spark, matrix), K, 0.9)
        assert validate_and_compute_recall(graph, matrix) >= 0.9
        pair_counts.append(graph.scored_pairs)
    assert pair_counts[1] < 13 * pair_counts[0] and pair_counts[1] < 0.1 * 30_000**2 / 2


def test_colocating_nearby_vectors_limits_replication(spark, monkeypatch):
    replication_ratios = []
    original_by_block = graphs._Refiner._by_block
    matrix = embeddings(3000, 6)

    def spy_by_block(refiner, df, width):
        if "bar" in df.columns:
            replication_ratios.append(df.count() / len(matrix) / refiner._blocks(width))
        return original_by_block(refiner, df, width)

    monkeypatch.setattr(graphs._Refiner, "_by_block", spy_by_block)
    assert (
        validate_and_compute_recall(
            build_neighbor_graph(matrix_to_vectors(spark, matrix), K, 0.99), matrix
        )
        >= 0.99
    )
    # With arbitrary block assignment, each block would need a copy of nearly every vector.
    assert replication_ratios and max(replication_ratios) < 0.6


def test_blocks_are_coalesced_within_size_limit(spark, monkeypatch):
    block_stats = []
    original_by_block = graphs._Refiner._by_block
    matrix = embeddings(6000, 4)
    max_block_rows = 2000

    def spy_by_block(refiner, df, width):
        if "bar" in df.columns:
            block_stats.append(
                (
                    refiner._blocks(width),
                    [size for _, size in df.groupBy("block").count().collect()],
                )
            )
        return original_by_block(refiner, df, width)

    monkeypatch.setattr(graphs, "MAX_TILE_TASKS", 8)
    monkeypatch.setattr(graphs._Refiner, "_by_block", spy_by_block)
    assert (
        validate_and_compute_recall(
            build_neighbor_graph(
                matrix_to_vectors(spark, matrix, max_block_rows * 512), K, 0.999
            ),
            matrix,
        )
        >= 0.999
    )
    assert block_stats and all(
        len(sizes) < planned_blocks / 2 and max(sizes) <= max_block_rows
        for planned_blocks, sizes in block_stats
    )


def test_graph_width_grows_until_recall_is_met_on_random_noise(spark):
    matrix = embeddings(2000, 64)
    graph = build_neighbor_graph(matrix_to_vectors(spark, matrix), K, 0.97)
    assert (
        validate_and_compute_recall(graph, matrix) >= 0.97
        and graph.rounds[-1].width > graph.rounds[0].width
    )


def test_meets_recall_with_duplicates_and_hub_vector(no_broadcast):
    rng = np.random.default_rng(1)
    base_vectors = embeddings(300, 12)
    hub_cluster = base_vectors[0] + 1e-2 * rng.normal(size=(300, 64))
    matrix = rng.permutation(
        np.vstack(
            [
                base_vectors,
                hub_cluster,
                base_vectors[[1] * 300],
                2 * base_vectors[2:40],
                base_vectors[2:20],
            ]
        )
    )
    graph = build_neighbor_graph(
        matrix_to_vectors(no_broadcast, matrix, block_bytes=590 * 512), K, 0.95
    )
    assert validate_and_compute_recall(graph, matrix) >= 0.95


def test_handles_small_and_invalid_inputs(spark):
    rows = [
        [1.0, 0.0],
        [3.0, 0.0],
        None,
        [0.0, 0.0],
        [1.0],
        [np.nan, 1.0],
        [-1.0, 0.0],
        [1.0, 1.0],
    ]
    for count in (0, 2, 8):
        vectors = Vectors(
            literal_frame(
                spark, enumerate(rows[:count], -3), "id bigint, vector array<double>"
            ),
            2,
        )
        assert to_sorted_tuples(
            build_neighbor_graph(vectors, K, 1.0).neighbors
        ) == to_sorted_tuples(knn_self_join(vectors, K))
    with pytest.raises(ValueError, match="recall"):
        build_neighbor_graph(vectors, K, 90)


def test_falls_back_to_exact_search_when_recall_is_unreachable(spark, monkeypatch):
    monkeypatch.setattr(graphs, "MAX_WIDTH", 10)
    matrix = embeddings(1000, 64)
    assert (
        validate_and_compute_recall(
            build_neighbor_graph(matrix_to_vectors(spark, matrix), K, 0.99), matrix
        )
        == 1
    )


def test_large_random_input_converges_in_few_rounds_at_min_width(spark):
    matrix = embeddings(12_000, 64)
    graph = build_neighbor_graph(matrix_to_vectors(spark, matrix), K, 0.9)
    assert validate_and_compute_recall(graph, matrix) >= 0.9
    assert len(graph.rounds) <= 5 and {
        round_stats.width for round_stats in graph.rounds
    } == {graphs.MIN_WIDTH}
    assert graph.scored_pairs < 0.6 * 12_000**2 / 2


def test_cones_span_batches_and_oversized_cones_split_without_row_loss():
    table = pa.table({"cone": [0] * 3 + [1] * 12 + [5], "id": range(16)})
    ids_per_block = [
        block["id"].to_pylist()
        for block in neighbor_lists.iter_cone_blocks(table.to_batches(2), 5)
    ]
    assert ids_per_block == [
        [0, 1, 2],
        [3, 4, 5, 6, 7],
        [8, 9, 10, 11, 12],
        [13, 14],
        [15],
    ]


@pytest.mark.parametrize("n", [1, 2, K, 900])
def test_score_cone_returns_top_k_neighbors(n):
    unit_vectors = l2_normalize(embeddings(n, 64))
    table = pa.table(
        {"id": np.arange(n), "vector": to_lists(unit_vectors), "bar": np.full(n, -2.0)}
    )
    expected = np.argsort(-unit_vectors @ unit_vectors.T, axis=1)[:, 1 : K + 1]
    assert (
        neighbor_lists.score_cone(table, 64, K)["neighbors"].to_pylist()
        == expected.tolist()
    )
