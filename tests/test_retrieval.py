import logging
import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from tallyrail.operators.cell_index import CellIndex, RecallTarget
from tallyrail.operators.frames import literal_frame
from tallyrail.operators.nearest import Vectors, nearest, knn_self_join
from tallyrail.plans.retrieval import corpus, vectors
from tests.support import (
    append_rows,
    assert_same_rows,
    records,
    run_duckdb_sql,
    get_sample_data_dir,
    to_sorted_tuples,
)

INVALID_VECTORS = [
    None,
    [],
    [1.0] * 3,
    [0.0] * 4,
    [1.0, None, 0.0, 0.0],
    [math.nan] * 4,
    [math.inf, 0.0, 0.0, 0.0],
]


@pytest.fixture(scope="module")
def points():
    """Return vectors keyed by ID. A third are duplicates of one vector, and many tie on cosine similarity."""
    rng = np.random.default_rng(5)
    grid_points = rng.integers(-2, 3, (60, 4)).astype(float).tolist()
    all_points = [[1.0, 2.0, 0.0, -1.0]] * 30 + [row for row in grid_points if any(row)]
    return dict(zip(rng.permutation(200).tolist(), all_points))


def points_to_vectors(spark, points):
    rows = [*points.items(), *enumerate(INVALID_VECTORS, 1000)]
    return Vectors(literal_frame(spark, rows, "id bigint, vector array<double>"), 4)


def brute_force_knn(points, k, others_only=False):
    unit_vectors = {
        i: np.array(vector) / np.linalg.norm(vector) for i, vector in points.items()
    }
    for i in unit_vectors:
        ranked = sorted(
            (-round(float(unit_vectors[i] @ unit_vectors[j]), 9), j)
            for j in unit_vectors
            if not (others_only and i == j)
        )
        for rank, (distance, j) in enumerate(ranked[:k], 1):
            yield {
                "query_id": i,
                "rank_no": rank,
                "neighbor_id": j,
                "similarity": -distance,
            }


def recall(approximate, exact):
    """Compute tie-aware recall: a result is a hit if it scores at least as high as its query's last exact neighbor."""
    min_similarity = defaultdict(lambda: 1.0)
    for query, _, _, similarity in exact:
        min_similarity[query] = min(min_similarity[query], similarity)
    assert (
        len({(query, neighbor) for query, _, neighbor, _ in approximate})
        == len(approximate)
        <= len(exact)
    )
    return sum(
        similarity >= min_similarity[query] for query, _, _, similarity in approximate
    ) / len(exact)


@pytest.mark.parametrize(
    ("smaller", "block_bytes"),
    [("corpus", 1 << 20), ("queries", 1 << 20), ("corpus", 640)],
)
def test_exact_strategies_match_brute_force(spark, points, smaller, block_bytes):
    dataset = replace(points_to_vectors(spark, points), block_bytes=block_bytes)
    assert_same_rows(
        nearest(dataset, dataset, 5, smaller=smaller), brute_force_knn(points, 5)
    )


def test_knn_self_join_excludes_self_but_keeps_duplicates(spark, points):
    assert_same_rows(
        knn_self_join(points_to_vectors(spark, points), 5),
        brute_force_knn(points, 5, others_only=True),
    )


def test_probing_all_cells_is_exact_and_skewed_cell_is_sharded(
    spark, points, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyrail.operators.cell_index.MAX_SHELVES", 3)
    dataset = points_to_vectors(spark, points)
    index = CellIndex.build(dataset, str(tmp_path))
    for queries in (dataset, replace(dataset, block_bytes=640)):
        assert_same_rows(
            CellIndex(spark, str(tmp_path)).search(queries, 5, probes=99),
            brute_force_knn(points, 5),
        )
    assert max(Counter(row["shard"] for row in records(index.members())).values()) < 30


@pytest.mark.parametrize(
    "few",
    [
        {},
        {1: [1.0, 0.0, 0.0, 0.0]},
        {1: [1.0, 0.0, 0.0, 0.0], 2: [-2.0, 0.0, 0.0, 0.0]},
    ],
)
def test_index_handles_empty_and_tiny_inputs(spark, few, tmp_path):
    dataset = points_to_vectors(spark, few)
    neighbors_df = CellIndex.build(
        dataset, str(tmp_path), target=RecallTarget(0.9, 8)
    ).search(dataset, 8, others_only=True)
    assert_same_rows(neighbors_df, brute_force_knn(few, 8, others_only=True))


def test_search_returns_no_rows_without_valid_queries(spark, points, tmp_path):
    queries = points_to_vectors(spark, {})
    index = CellIndex.build(
        points_to_vectors(spark, points),
        str(tmp_path),
        target=RecallTarget(0.9, 8, queries),
    )
    assert to_sorted_tuples(index.search(queries, 8)) == []


def test_approximate_search_meets_recall_target(spark):
    data_dir = get_sample_data_dir("sf0.1")
    exact = to_sorted_tuples(vectors.vector_neighbors_exact(spark, data_dir))
    assert (
        0.9
        <= recall(
            to_sorted_tuples(vectors.vector_neighbors_approx(spark, data_dir)), exact
        )
        < 1
    )


def test_index_is_updated_when_corpus_changes(spark, tmp_path):
    data_dir = append_rows(tmp_path, "benchmark", [{"item_id": 1, "text": "tea"}])
    index_dir = str(tmp_path / "index")
    for doc_id in (1, 2):
        append_rows(
            tmp_path, "documents", [{"doc_id": doc_id, "text": f"tea {doc_id}"}]
        )
        assert corpus.corpus_search_approx(spark, data_dir, index_dir).count() == doc_id


def test_build_raises_when_centroids_exceed_broadcast_limit(
    spark, points, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyrail.operators.clustering.MAX_CENTRE_BYTES", 64)
    with pytest.raises(ValueError, match="too many to broadcast"):
        CellIndex.build(points_to_vectors(spark, points), str(tmp_path))


def test_cell_assignments_converge(spark):
    data_dir = get_sample_data_dir("sf0.1")
    members = vectors.vector_index_cells(spark, data_dir).toArrow().sort_by("vec_id")
    unit_vectors = np.array(
        run_duckdb_sql(data_dir, "SELECT embedding FROM embeddings ORDER BY vec_id")[
            0
        ].to_pylist()
    )
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    cell_ids, assignments = np.unique(
        members["cell_id"].to_numpy(), return_inverse=True
    )
    centroids = np.array(
        [unit_vectors[assignments == i].mean(axis=0) for i in range(len(cell_ids))]
    )
    similarities = unit_vectors @ centroids.T / np.linalg.norm(centroids, axis=1)
    assigned_similarity = similarities[np.arange(len(unit_vectors)), assignments]
    k = math.ceil(math.sqrt(len(unit_vectors)))
    assert members["centre_similarity"].to_numpy() == pytest.approx(
        assigned_similarity, abs=1e-9
    )
    assert np.mean(similarities.max(axis=1) - assigned_similarity <= 1e-6) >= 0.9
    assert cell_ids[0] >= 0 and cell_ids[-1] < k <= 2 * len(cell_ids)
