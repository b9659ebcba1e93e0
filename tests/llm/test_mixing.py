import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from tallyrail.llm.columns import word_count
from tallyrail.llm.mixing import Mixer, assign_round_robin_weights, allocate_budget
from tallyrail.operators.frames import literal_frame
from tests.llm.corpus import (
    documents,
    kept_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import records


def test_redistributes_budget_from_capped_sources():
    sizes = {"a": 10, "b": 100, "c": 1000, "d": 0, "unlisted": 50}
    weights = {"a": 3, "b": 2, "c": 1, "d": 5}
    assert allocate_budget(sizes, weights, Fraction(500), 2) == {
        "a": 20,
        "b": 200,
        "c": 280,
        "d": 0,
        "unlisted": 0,
    }
    assert allocate_budget(sizes, weights, Fraction(30), 2) == {
        "a": 15,
        "b": 10,
        "c": 5,
        "d": 0,
        "unlisted": 0,
    }
    assert allocate_budget(sizes, weights, Fraction(10**6), 2)["c"] == 2000


def test_assigns_round_robin_weights_in_code_point_order_with_nulls_last(spark):
    docs_df = literal_frame(
        spark,
        [(source,) for source in ("b", None, "😀", "￮", "B", "b")],
        "source string",
    )
    assert assign_round_robin_weights(docs_df, (3, 1, 2)) == {
        "B": 3,
        "b": 1,
        "￮": 2,
        "😀": 3,
        None: 1,
    }


def test_thresholds_match_optimal_sorted_cutoff_and_samples_are_nested(no_broadcast):
    docs_df = no_broadcast.range(30_000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, NULL, if(id % 10 = 1, 'rare', 'hot')) AS source",
        "1 + id * id % 211 AS size",
    )
    mixer = Mixer(docs_df, col("size"), {"hot": 1, "rare": 3, None: 2}, [0.1, 1.5])
    sampling_key = shiftrightunsigned(xxhash64(lit(0), "doc_id"), 4).alias("draw")
    small_sample, large_sample = (
        sorted(
            records(mixer.copies(budget).select("*", sampling_key)),
            key=lambda row: row["draw"],
        )
        for budget in (0.1, 1.5)
    )
    assert all(
        small_row["copies"] <= large_row["copies"] <= 2
        for small_row, large_row in zip(small_sample, large_sample, strict=True)
    )
    for budget, rows in ((0.1, small_sample), (1.5, large_sample)):
        targets = {row["source"]: row["target"] for row in rows}
        assert sum(targets.values()) == pytest.approx(
            budget * sum(row["size"] for row in rows)
        )
        for source, target in targets.items():
            source_rows = [row for row in rows if row["source"] == source]
            min_error = min(
                abs(total - target)
                for total in accumulate(
                    (row["size"] for row in source_rows * 2), initial=0
                )
            )
            assert abs(
                sum(row["size"] * row["copies"] for row in source_rows) - target
            ) == pytest.approx(min_error)


def test_mix_downsamples_and_upsamples_whole_rows(spark):
    long_text = generate_text(random.Random(4), 50_000)
    rows = [
        (1, "a b", "up"),
        (1, "a b", "up"),
        (None, "c", "up"),
        (2, None, "up"),
        (3, long_text, None),
        (4, "x", "out"),
    ]
    docs_df = literal_frame(
        spark, [*rows, (5, "", "blank")], "doc_id bigint, text string, source string"
    )
    docs_df = with_clashing_columns(docs_df).withColumn("copies", lit("mine"))
    mixer = Mixer(
        docs_df, word_count(col("text")), {"up": 1, None: 1, "blank": 1}, [1.0]
    )
    mixed_df = mixer.mix(1.0)
    assert mixed_df.columns == docs_df.columns
    actual = records(mixed_df)
    assert Counter(row["doc_id"] for row in actual) == {1: 4, None: 2, 2: 2, 3: 1}
    assert all(kept_clashing_columns(row) and row["copies"] == "mine" for row in actual)
    with pytest.raises(ValueError, match="planned budgets"):
        mixer.mix(0.5)


def test_supports_numeric_source_column(spark):
    docs_df = spark.range(100).selectExpr("id AS doc_id", "int(id % 2) AS cluster")
    mixer = Mixer(
        docs_df,
        lit(1),
        assign_round_robin_weights(docs_df, (3, 1), "cluster"),
        [1.0],
        source_column="cluster",
    )
    assert Counter(row.cluster for row in mixer.mix(1.0).collect()) == {0: 75, 1: 25}


def test_empty_table(spark):
    assert (
        Mixer(documents(spark, []), word_count(col("text")), {}, [1.5])
        .copies(1.5)
        .count()
        == 0
    )
