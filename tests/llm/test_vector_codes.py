"""Test product quantization against a brute-force reference implementation of Lloyd's algorithm."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyrail.llm import queries
from tallyrail.llm.cover_tree import CoverTree
from tallyrail.llm.vector_codes import (
    Codebooks,
    compress_vectors,
    encode_vectors,
    refit_codebooks,
)
from tallyrail.operators.frames import literal_frame
from tallyrail.sources.stored import Versions
from tests.llm.corpus import (
    kept_clashing_columns,
    get_executed_plan,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    records,
    run_duckdb_sql,
    get_sample_data_dir,
    to_sorted_tuples,
)

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def pairwise_squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def reference_lloyd(vectors):
    """Return the expected codes, quantization errors and codebooks for vectors sorted by ID."""
    codes, errors, codebooks = [], [], []
    for points in np.hsplit(np.floor(np.array(vectors) * 4096).astype(np.int64), 8):
        codebook = points[:16].copy()
        for _ in range(6):
            nearest = pairwise_squared_distances(points, codebook).argmin(axis=1)
            for cluster in set(nearest):
                codebook[cluster] = (
                    points[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
                )
        codes.append(
            pairwise_squared_distances(points, codebook).argmin(axis=1).tolist()
        )
        errors.append(pairwise_squared_distances(points, codebook).min(axis=1))
        codebooks.append(codebook)
    return list(map(bytes, zip(*codes))), sum(errors).tolist(), np.array(codebooks)


def make_point_sets():
    rng = np.random.default_rng(0)
    return {
        "one point": np.array([[3, 4]]),
        "all equal": np.full((500, 3), 7),
        "many ties": rng.integers(-2, 3, (3000, 3)),
        "a line": np.arange(2000)[:, None] ** 2,
        "far apart": rng.integers(-(2**28), 2**28, (1000, 4))
        // 2 ** rng.integers(0, 28, (1000, 1)),
        "many dimensions": rng.integers(-500, 500, (1500, 96)),
    }


@pytest.mark.parametrize("name", make_point_sets())
def test_cover_tree_assignment_matches_brute_force(name):
    points = make_point_sets()[name]
    rng = np.random.default_rng(1)
    tree = CoverTree.unpack(CoverTree.build(points).pack())
    for start, end, radius, _, *total in tree.nodes.tolist():
        assert (
            pairwise_squared_distances(
                tree.points[start:end], tree.points[[start]]
            ).max()
            == radius
        )
        assert tree.points[start:end].sum(axis=0).tolist() == total
    for size in (1, 2, 16):
        centroids = points[rng.integers(len(points), size=size)]
        distances = pairwise_squared_distances(points, centroids)
        nearest, errors = tree.nearest(centroids)
        assert (nearest == distances.argmin(axis=1)).all() and (
            errors == distances.min(axis=1)
        ).all()
        expected = [
            [(nearest == cluster).sum(), *points[nearest == cluster].sum(axis=0)]
            for cluster in range(size)
        ]
        assert tree.totals(centroids).tolist() == expected


def test_clusters_are_assigned_as_whole_subtrees():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-4000, 4000, (16, 8))
    points = centroids[rng.integers(16, size=9000)] + rng.integers(-99, 99, (9000, 8))
    assignment = CoverTree.build(points).assign(centroids)
    assert len(assignment.places) == 0 and len(assignment.nodes) < 100


def test_compression_handles_duplicate_and_invalid_rows(spark):
    rng = np.random.default_rng(3)
    valid = (
        [[0.25] * 16] * 5
        + (rng.integers(-3, 3, (200, 16)) / 5000).tolist()
        + [[0.25] * 16] * 100
    )
    invalid = [
        None,
        [],
        [1.0] * 8,
        [1.0] * 17,
        *([x] + [0.0] * 15 for x in (None, math.nan, math.inf, -math.inf)),
    ]
    ids = [*range(len(valid) - 3), 400, 400, None]
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in [*zip(ids, valid), *((-1, vector) for vector in invalid)]
    ]
    vectors_df = (
        with_clashing_columns(literal_frame(spark, rows, SCHEMA))
        .withColumn("code", lit("mine"))
        .repartition(3)
    )

    encoded_df, codebooks = compress_vectors(vectors_df)
    codes, errors, centroids = reference_lloyd(valid)
    assert np.array_equal(codebooks.entries, centroids)
    assert to_sorted_tuples(encoded_df.select("vec_id", "code", "error")) == sorted(
        zip(ids, codes, errors), key=repr
    )
    assert (
        all(map(kept_clashing_columns, records(encoded_df)))
        and "embedding" not in encoded_df.columns
    )
    assert "Exchange" not in get_executed_plan(encoded_df)
    assert to_sorted_tuples(encode_vectors(vectors_df, codebooks)) == to_sorted_tuples(
        encoded_df
    )

    (row,) = records(
        encoded_df.filter("vec_id = 9").select(
            codebooks.decode(col("code")).alias("back"), "error"
        )
    )
    assert (
        (np.floor(np.array([row["back"], valid[9]]) * 4096).T @ [1, -1]) ** 2
    ).sum() == row["error"]


def test_compression_handles_small_and_empty_inputs(spark):
    vectors_df = literal_frame(spark, [(2, [-0.1] * 8, 0), (1, [0.5] * 8, 0)], SCHEMA)
    encoded_df, codebooks = compress_vectors(vectors_df)
    assert to_sorted_tuples(encoded_df) == [(1, 0, bytes(8), 0), (2, 0, b"\1" * 8, 0)]
    assert codebooks.entries[0].tolist() == [[2048], [-410]]
    empty_df, _ = compress_vectors(vectors_df.limit(0))
    assert (empty_df.columns, records(empty_df)) == (
        ["vec_id", "label", "code", "error"],
        [],
    )


def test_saved_codebooks_encode_new_batch(spark, tmp_path):
    rng = np.random.default_rng(4)
    centroids = reference_lloyd(rng.normal(size=(100, 16)))[2]
    batch = rng.normal(size=(9, 16))
    for _ in range(2):
        Codebooks(centroids, 4096).save(spark, tmp_path)
    vectors_df = literal_frame(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(batch.tolist())],
        SCHEMA,
    )
    subvectors = np.hsplit(np.floor(batch * 4096), 8)
    codes = zip(
        *(
            pairwise_squared_distances(x, c).argmin(axis=1).tolist()
            for x, c in zip(subvectors, centroids)
        )
    )
    encoded_df = encode_vectors(vectors_df, Codebooks.load(spark, tmp_path))
    assert to_sorted_tuples(encoded_df.select("vec_id", "code")) == list(
        enumerate(map(bytes, codes))
    )
    with pytest.raises(FileExistsError):
        Codebooks(centroids + 1, 4096).save(spark, tmp_path)

    # Deliberately corrupt the saved codebooks.
    versions = Versions(spark, tmp_path)
    versions.commit(**versions.latest() | {"entries": (centroids + 1).ravel().tolist()})
    with pytest.raises(ValueError, match="damaged"):
        Codebooks.load(spark, tmp_path)


def test_rejects_values_that_would_overflow_distances(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        compress_vectors(literal_frame(spark, [(1, [1e30] * 8, 0)], SCHEMA))


def test_embedding_codes(spark):
    data_dir = get_sample_data_dir("sf0.1")
    rows = records(run_duckdb_sql(data_dir, "FROM embeddings ORDER BY vec_id"))
    error_by_label = Counter()
    codes, errors, centroids = reference_lloyd([row["embedding"] for row in rows])
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    checksum = {
        "codebooks_sha256": hashlib.sha256(
            ",".join(map(str, centroids.ravel())).encode()
        ).hexdigest()
    }
    expected = [
        {
            "vec_id": row["vec_id"],
            "code": code.hex(),
            "error": error,
            "label_error": error_by_label[row["label"]],
        }
        | checksum
        for row, code, error in zip(rows, codes, errors)
    ]
    assert_same_rows(queries.embedding_codes(spark, data_dir), expected)


def test_refit_resumes_from_saved_codebooks(spark, tmp_path):
    vectors = np.random.default_rng(5).normal(size=(200, 16)).tolist()
    df = literal_frame(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate([*vectors, None])],
        SCHEMA,
    )
    compress_vectors(df, rounds=2)[1].save(spark, str(tmp_path))
    encoded_df, codebooks = refit_codebooks(
        df, Codebooks.load(spark, str(tmp_path)), rounds=4
    )
    codes, errors, centroids = reference_lloyd(vectors)
    assert sorted(
        to_sorted_tuples(encoded_df.select("vec_id", "code", "error"))
    ) == list(zip(range(200), codes, errors))
    assert (codebooks.entries == centroids).all()
    assert refit_codebooks(df.limit(0), codebooks)[1].sha256() == codebooks.sha256()
