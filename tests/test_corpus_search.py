"""Test incremental corpus index updates and posting list search."""

import numpy as np
import pyarrow as pa
import pytest
from tallyrail.functions.matrices import to_lists, l2_normalize
from tallyrail.operators.cell_index import CellIndex
from tallyrail.operators.frames import literal_frame
from tallyrail.operators.nearest import Vectors, nearest
from tallyrail.operators.postings import PostingLists
from tallyrail.plans.retrieval.corpus_index import CorpusIndex
from tallyrail.sources.stored import Versions
from tallyrail.sources.text_files import read_corpus
from tests.support import get_plan_metrics, records, to_sorted_tuples


def test_refresh_from_text_files_recovers_from_failed_commit(
    spark, tmp_path, monkeypatch
):
    def make_corpus(version, **texts):
        (tmp_path / version).mkdir()
        for title, text in texts.items():
            (tmp_path / version / f"{title}.txt").write_text(text)
        return read_corpus(spark, str(tmp_path / version))

    def get_top_hit_for_tea():
        return to_sorted_tuples(
            index.search(
                literal_frame(spark, [(1, "tea")], "id int, text string"), 1
            ).select("neighbor_id")
        )

    index = CorpusIndex(spark, tmp_path / "index")
    index.refresh(make_corpus("old", a="tea", b="milk", c="rum", d="gin", e="?"))
    updated_corpus = make_corpus("new", a="...", b="green tea", c="rum", e="?", f=" ")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Versions, "commit", None)
        index.refresh(updated_corpus)
    assert get_top_hit_for_tea() == [("a",)]
    assert index.refresh(updated_corpus).counts == {
        "changed": 2,
        "unchanged": 2,
        "removed": 1,
        "added": 1,
    }
    assert get_top_hit_for_tea() == [("b",)]
    entries = {
        row["id"]: (any(row["embedding"]), row["embedded_in"])
        for row in records(index.entries())
    }
    assert entries == {
        "a": (False, 2),
        "b": (True, 2),
        "c": (True, 1),
        "e": (False, 1),
        "f": (False, 2),
    }


def test_cell_index_is_refitted_only_after_significant_growth(spark, tmp_path):
    def make_vectors(ids):
        table = pa.table({"id": np.array(ids), "vector": to_lists(matrix[ids])})
        return Vectors(spark.createDataFrame(table).coalesce(1), 4, block_bytes=30 * 32)

    matrix = np.random.default_rng(1).normal(size=(100, 4))
    index = CellIndex.build(make_vectors(range(40)), str(tmp_path)).update(
        make_vectors(range(40, 50)), spark.range(5), None
    )
    assert len(list(tmp_path.glob("version=*"))) == 1
    index = index.update(make_vectors(range(50, 100)), spark.range(5, 10), None)
    assert len(list(tmp_path.glob("version=*"))) == 2
    exact_df = nearest(
        make_vectors(range(20)), make_vectors(range(10, 100)), 3, smaller="queries"
    )
    assert to_sorted_tuples(
        index.search(make_vectors(range(20)), 3, probes=99)
    ) == to_sorted_tuples(exact_df)


def test_posting_list_search_matches_dense_search_and_prunes_partitions_and_blocks(
    spark, tmp_path
):
    def make_vectors(matrix, **options):
        df = spark.createDataFrame(
            pa.table({"id": np.arange(len(matrix)), "vector": to_lists(matrix)})
        )
        return Vectors(df.coalesce(1), 24, **options)

    # 20 topics of 50 vectors, with 3 nonzero dimensions per topic. Many vectors are duplicates; the last is all zeros.
    corpus = np.zeros((1001, 24))
    rng = np.random.default_rng(0)
    for row in range(1000):
        corpus[row, row // 50 : row // 50 + 3] = rng.integers(1, 4, 3)
    query = np.eye(24)[[4]] + 2 * np.eye(24)[[5]]
    negative_query = -np.ones((1, 24))
    orthogonal_query = np.eye(24)[[23]]
    postings = PostingLists.build(make_vectors(corpus), str(tmp_path), block_rows=50)

    hits_df = postings.search(make_vectors(query), 8)
    threshold = min(row.similarity for row in hits_df.collect())
    scans = get_plan_metrics(hits_df, "FileSourceScanExec")
    assert [
        metrics["numPartitions"]
        for description, metrics in scans
        if "bucket" in description
    ] == [2 + 1]
    assert (
        postings.blocks_within_reach(l2_normalize(query), np.array([threshold])).count()
        <= 3
    )

    queries = np.vstack(
        [query, negative_query, orthogonal_query, 0 * query, rng.normal(size=(2, 24))]
    )
    dense_df = nearest(
        make_vectors(queries), make_vectors(corpus), 8, smaller="queries"
    )
    assert to_sorted_tuples(
        postings.search(make_vectors(queries, block_bytes=5 * 8 * 24), 8)
    ) == to_sorted_tuples(dense_df)
