"""Compare query results on the sample tables against reference implementations."""

import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyrail.equivalent_sql import equivalent_sql
from tallyrail.llm import queries
from tests.llm.corpus import split_words
from tests.support import assert_same_rows, records, run_duckdb_sql, get_sample_data_dir


@pytest.fixture(scope="module")
def folder():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return {
        row["doc_id"]: row["text"] or ""
        for row in records(run_duckdb_sql(folder, "FROM documents"))
    }


def test_exact_copy_groups_match_equivalent_sql(spark, folder):
    assert_same_rows(
        queries.exact_copy_groups(spark, folder),
        run_duckdb_sql(folder, equivalent_sql("exact_copy_groups")),
    )


def test_document_shards(spark, folder, texts):
    rows = records(queries.document_shards(spark, folder))
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sorted(expected)
    assert sorted((row["slot"], row["shard"]) for row in rows) == [
        divmod(position, 8) for position in range(len(texts))
    ]


def test_packed_pieces(spark, folder, texts):
    tokenizer = Tokenizer.from_file(
        str(queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 1], "<u4")
        for doc_id, text in texts.items()
    }
    sequence_lengths = Counter()
    for piece in records(queries.packed_pieces(spark, folder)):
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["doc_id"]][piece["start"] :][: piece["length"]].tobytes()
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert sequence_lengths.total() == sum(map(len, token_ids.values()))
    assert (
        sum(
            2048 - length
            for length in sequence_lengths.values()
            if length.bit_count() > 1
        )
        < 0.005 * sequence_lengths.total()
    )


def test_source_mix(spark, folder, texts):
    rows = records(queries.source_mix(spark, folder))
    sampled_words = Counter()
    assert {row["doc_id"]: row["size"] for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    for row in rows:
        sampled_words[row["source"], row["target"]] += row["taken"]
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    assert all(
        abs(count - target) <= max(row["size"] for row in rows) / 2
        for (_, target), count in sampled_words.items()
    )


def test_near_copy_components_group_exact_duplicates(spark, folder, texts):
    rows = records(queries.near_copy_components(spark, folder))
    assert all(
        row["fingerprint"] == f"{int(row['fingerprint'], 16):016x}" for row in rows
    )
    assert len({(texts[row["doc_id"]], row["component_id"]) for row in rows}) == len(
        set(texts.values())
    )


def test_document_token_counts(spark, folder, texts):
    tokenizer = Tokenizer.from_file(
        str(queries.resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    )
    counts = {doc_id: len(tokenizer.encode(text)) for doc_id, text in texts.items()}
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(texts[doc_id].encode()),
            "n_tokens": count,
            "over_limit": count > 1024,
        }
        for doc_id, count in counts.items()
    ]
    assert_same_rows(queries.document_token_counts(spark, folder), expected)
