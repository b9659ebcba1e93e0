import random
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyrail.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    resolve_tokenizer_path,
)
from tallyrail.llm.token_counts import count_tokens, merged_length
from tallyrail.llm.word_cache import WordCache, slices
from tests.llm.corpus import (
    documents,
    kept_clashing_columns,
    edge_case_texts,
    with_clashing_columns,
)
from tests.support import records


def test_heap_based_bpe_matches_naive_scan():
    merges = [
        ("a", "a"),
        ("b", "a"),
        ("aa", "a"),
        ("a", "b"),
        ("aa", "aa"),
        ("ba", "b"),
        ("ab", "ba"),
        ("b", "aaa"),
    ]
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    rng = random.Random(5)
    for _ in range(2000):
        word = "".join(rng.choices("aabc", k=rng.randint(0, 14)))
        symbols = list(word)
        while candidates := [
            (ranks[pair], index)
            for index, pair in enumerate(pairwise(symbols))
            if pair in ranks
        ]:
            index = min(candidates)[1]
            symbols[index : index + 2] = ["".join(symbols[index : index + 2])]
        assert merged_length(ranks, word) == len(symbols)


def test_counts_match_reference_tokenizer(spark):
    rng = random.Random(6)
    # Synthetic fuzz input: random combinations of characters on which pre-tokenization rules differ.
    fragments = [
        *"   \n\t\r\x0b\x1c\x1f\x85\xa0᠎  ​　﻿'sa7.é中՘",
        "'ll",
        "<|endoftext|>",
        "the",
    ]
    texts = edge_case_texts() * 2 + [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(3000)
    ]
    docs_df = with_clashing_columns(documents(spark, texts)).withColumn(
        "n_tokens", lit("replaced")
    )
    actual = records(count_tokens(docs_df, resolve_tokenizer_path(COUNTING_TOKENIZER)))
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(COUNTING_TOKENIZER)))
    assert [row["n_tokens"] for row in actual] == [
        len(tokenizer.encode(text or "")) for text in texts
    ]
    assert all(map(kept_clashing_columns, actual))


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER))


def test_empty_table(spark):
    assert (
        records(
            count_tokens(
                documents(spark, []), resolve_tokenizer_path(COUNTING_TOKENIZER)
            )
        )
        == []
    )


@pytest.mark.parametrize("max_bytes", [0, 300, 1 << 20])
def test_full_cache_evicts_entries_and_returns_correct_values(max_bytes):
    cache_misses, rng = [], random.Random(7)
    cache = WordCache(
        lambda word: cache_misses.append(word) or int(word), pa.int64(), max_bytes
    )
    for batch_size in (40, 0, 40, 1, 40, 40):
        numbers = rng.choices(range(90), k=batch_size)
        assert (
            cache.values_of(pa.array(map(str, numbers), pa.string())).to_pylist()
            == numbers
        )
    assert (len(cache_misses) == len(set(cache_misses))) == (max_bytes > 300)


def test_slices_cover_batch_in_order():
    sizes = pa.array([3, 3, 50, 1, 1, 9, 0])
    assert [batch_slice.to_pylist() for batch_slice in slices(sizes, sizes, 10)] == [
        [3, 3],
        [50, 1, 1],
        [9, 0],
    ]
