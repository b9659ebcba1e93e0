import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tallyrail.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
    text_digest,
)
from tallyrail.operators.frames import literal_frame
from tests.llm.corpus import (
    documents,
    kept_clashing_columns,
    edge_case_texts,
    get_executed_plan,
    with_clashing_columns,
)
from tests.support import records, to_sorted_tuples


def normalize_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def delivery(spark, rows):
    return literal_frame(spark, rows, "doc_id bigint, text string")


@pytest.mark.parametrize("increments", [1, 3])
def test_duplicates_match_in_memory_reference(no_broadcast, increments):
    texts = edge_case_texts() + edge_case_texts()[::2]
    normalized = [normalize_whitespace(text) for text in texts]
    actual = find_exact_duplicates(
        documents(no_broadcast, texts), DigestIndex(no_broadcast), increments=increments
    )
    assert sorted(to_sorted_tuples(actual)) == [
        (
            doc_id,
            normalized.index(text),
            normalized.count(text),
            normalized.index(text) == doc_id,
            sha256(text.encode()).digest(),
        )
        for doc_id, text in enumerate(normalized)
    ]


def test_index_persists_after_close_and_reruns_are_idempotent(spark, tmp_path):
    path = str(tmp_path / "it's an index")
    tables_before = spark.catalog.listTables()
    with DigestIndex(spark, path, buckets=3) as index:
        find_exact_duplicates(delivery(spark, [(5, "old  text"), (6, "other")]), index)
    assert spark.catalog.listTables() == tables_before

    second_batch = delivery(spark, [(1, "old\ttext"), (8, "new"), (7, "new")])
    for _ in range(2):
        index = DigestIndex(spark, path, buckets=99)
        actual = find_exact_duplicates(second_batch, index).select(
            "doc_id", "keep_id", "kept"
        )
        assert to_sorted_tuples(actual) == [(1, 5, False), (7, 7, True), (8, 7, False)]
        assert (index.buckets, index.entries().count()) == (3, 3)


def test_index_is_sorted_and_uses_bucketed_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=5)
    docs = documents(spark, [f"text {i}" for i in range(200)])
    digests = docs.select("doc_id", text_digest(docs.text).alias("digest"))
    index.add(digests)

    buckets = [
        pq.read_table(file)["digest"].to_pylist() for file in tmp_path.glob("*.parquet")
    ]
    assert len(buckets) == 5 and all(bucket == sorted(bucket) for bucket in buckets)
    plan = get_executed_plan(index.unseen(digests))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan


def test_dedup_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (2, "a  b"),
        (3, "a b"),
        (None, "a b"),
        (None, "lone"),
        (3, None),
        (4, ""),
    ]
    docs = with_clashing_columns(delivery(spark, rows))
    deduplicated = drop_exact_duplicates(docs, DigestIndex(spark), increments=2)
    assert deduplicated.columns == docs.columns
    actual = records(deduplicated)
    assert sorted(
        (normalize_whitespace(row["text"]), row["doc_id"]) for row in actual
    ) == [("", 3), ("a b", 2), ("lone", None)]
    assert all(map(kept_clashing_columns, actual))


def test_empty_table(spark):
    assert (
        find_exact_duplicates(
            documents(spark, []), DigestIndex(spark), increments=2
        ).count()
        == 0
    )
