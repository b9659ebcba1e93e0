"""Nearest-neighbour search and cell indexing for the stored embeddings."""

from pyspark.sql import DataFrame, SparkSession

from tallyrail.operators.cell_index import CellIndex
from tallyrail.operators.nearest import Vectors, knn_self_join
from tallyrail.operators.neighbor_graph import RECALL_SAMPLE_SIZE, build_neighbor_graph
from tallyrail.sources.scratch import new_scratch_path
from tallyrail.sources.tables import Tables

DIMENSIONS = 64
NEIGHBORS = 8
TARGET_RECALL = 0.9
MAX_MISPLACED = 0.09


def vector_neighbors_exact(
    spark: SparkSession, folder: str, k: int = NEIGHBORS
) -> DataFrame:
    """Find each embedding's exact nearest neighbours by cosine similarity, the ground truth for approximate search."""
    return knn_self_join(_load_embeddings(spark, folder), k).withColumnRenamed(
        "query_id", "vec_id"
    )


def vector_neighbors_approx(
    spark: SparkSession,
    folder: str,
    k: int = NEIGHBORS,
    target_recall: float = TARGET_RECALL,
    sample_size: int = RECALL_SAMPLE_SIZE,
) -> DataFrame:
    """Find each embedding's approximate nearest neighbours by refining a k-NN graph until it reaches ``target_recall``."""
    graph = build_neighbor_graph(
        _load_embeddings(spark, folder), k, target_recall, trials=sample_size
    )
    return graph.neighbors.withColumnRenamed("query_id", "vec_id")


def vector_index_cells(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster n embeddings into ceil(sqrt(n)) cells by cosine similarity; store the centroids and the vectors by cell."""
    output = output or new_scratch_path(spark, "vector-cells")
    index = CellIndex.build(
        _load_embeddings(spark, folder), output, max_misplaced=MAX_MISPLACED
    )
    return index.members().selectExpr("id AS vec_id", "cell_id", "centre_similarity")


def _load_embeddings(spark: SparkSession, folder: str) -> Vectors:
    return Vectors.of(
        Tables(spark, folder).landed("embeddings"), "vec_id", "embedding", DIMENSIONS
    )
