from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, nullif

from tallyrail.llm import sharding
from tallyrail.llm.sharding import (
    communication_matrix,
    hypergeometric,
    shuffle_into_shards,
)
from tallyrail.operators.frames import literal_frame
from tests.llm.corpus import (
    documents,
    kept_clashing_columns,
    edge_case_texts,
    with_clashing_columns,
)
from tests.support import records, to_sorted_tuples


def drawn(spark, num_samples, *distribution_params):
    sample_col = hypergeometric(
        *(lit(param).cast("long") for param in distribution_params), col("id")
    )
    return [row[0] for row in spark.range(num_samples).select(sample_col).collect()]


def test_samples_follow_hypergeometric_distribution(spark):
    counts = Counter(drawn(spark, 20_000, 7, 12, 15))
    assert set(counts) == set(range(3, 8))
    for successes, count in counts.items():
        assert count / 20_000 == pytest.approx(
            comb(7, successes) * comb(12, 15 - successes) / comb(19, 15), abs=0.012
        )


def test_sampling_scales_to_billions_of_rows(spark):
    samples = drawn(spark, 8, 4 * 10**9, 28 * 10**9, 16 * 10**9)
    assert len(set(samples)) == 8 and all(
        abs(sample - 2 * 10**9) < 150_000 for sample in samples
    )


def test_communication_matrix_has_exact_row_and_column_sums(spark):
    partition_sizes = {i * 3: 1 + i**2 % 97 for i in range(150)}
    sizes_df = literal_frame(
        spark, list(partition_sizes.items()), "part bigint, n bigint"
    )
    matrix = dict(
        communication_matrix(sizes_df, len(partition_sizes), 7, seed=1).collect()
    )
    assert {
        partition_id: sum(counts) for partition_id, counts in matrix.items()
    } == partition_sizes
    base_size, remainder = divmod(sum(partition_sizes.values()), 7)
    assert np.sum(list(matrix.values()), axis=0).tolist() == [
        base_size + (shard < remainder) for shard in range(7)
    ]


def test_shuffle_is_uniform_and_deterministic(spark, monkeypatch):
    df = spark.range(0, 6000, numPartitions=5)
    assignments = sorted(to_sorted_tuples(shuffle_into_shards(df, 4)))
    positions = np.array([shard * 1500 + slot for _, shard, slot in assignments])
    assert sorted(positions) == list(range(6000))
    # Under a uniform shuffle, the statistic follows a chi-squared distribution with 361 degrees of freedom.
    observed_counts = np.histogram2d(np.arange(6000), positions, 20)[0]
    assert 270 < ((observed_counts - 15) ** 2 / 15).sum() < 460

    monkeypatch.setattr(sharding, "MAX_BROADCAST_COUNTS", 0)
    assert sorted(to_sorted_tuples(shuffle_into_shards(df, 4))) == assignments
    assert sorted(to_sorted_tuples(shuffle_into_shards(df, 4, seed=1))) != assignments


@pytest.mark.parametrize("shards", [1, 7, 200])
def test_preserves_edge_case_and_duplicate_rows(spark, shards):
    docs_df = (
        documents(spark, edge_case_texts())
        .withColumn("doc_id", nullif("doc_id", lit(3)))
        .coalesce(2)
    )
    duplicated_df = with_clashing_columns(docs_df.union(docs_df)).withColumn(
        "SHARD", lit("replaced")
    )
    actual = records(shuffle_into_shards(duplicated_df, shards))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        2 * to_sorted_tuples(docs_df.select("doc_id", "text"))
    )
    assert sorted((row["slot"], row["shard"]) for row in actual) == [
        divmod(n, shards) for n in range(len(actual))
    ]
    assert all(map(kept_clashing_columns, actual))


def test_empty_table(spark):
    assert shuffle_into_shards(documents(spark, []), 8).count() == 0
