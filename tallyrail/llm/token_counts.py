"""Exact token counts for a byte-level BPE vocabulary, without producing token ids.

Spark splits the texts into words. BPE merges run once per distinct word on each worker, and a word's token count is its
byte length minus the number of merges.
"""

import json
from collections.abc import Mapping
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    flatten,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
)
from tokenizers import pre_tokenizers

from tallyrail.llm.columns import add_struct_fields, column, null_to_empty
from tallyrail.llm.word_cache import WordCache, slices
from tallyrail.llm.workers import cache_per_worker, configure_arrow_batch_size

# Matches a word with its leading whitespace. Tokens never span two matches.
_SPACED_WORD = r"(?U)\s*+\S+|\s+"
_WORDS_PER_SLICE = 1 << 20
_PIECE_CACHE_SIZE = 1 << 18


def merged_length(ranks: Mapping[tuple[str, str], int], piece: str) -> int:
    """Return the number of symbols left in ``piece`` after repeatedly merging its best-ranked adjacent pair.

    Symbols are stored in a linked list, and candidate pairs in a heap ordered by rank and position. Stale heap entries
    are skipped when popped. This takes O(n log n) steps, so even very long words are cheap.
    """
    get_rank, length = ranks.get, len(piece)
    heap = [
        (rank, index)
        for index, rank in enumerate(map(get_rank, pairwise(piece)))
        if rank is not None
    ]
    heapify(heap)
    # The None sentinel follows the last symbol and, as index -1, precedes the first. It never merges.
    symbols = [*piece, None]
    next_index = list(range(1, length + 1))
    prev_index = list(range(-1, length))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        num_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return length - num_merges


def count_tokens(
    docs: DataFrame, tokenizer_file: str | Path, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, matching the token count from the ``tokenizers`` library for a byte-level BPE tokenizer file.

    No BOS or EOS tokens are added, and a special token within the text counts as one token. Null or empty text has 0
    tokens. Each row is counted independently, including long and duplicate rows, without a shuffle.
    """
    merges, special_tokens = _read_vocabulary(tokenizer_file)
    configure_arrow_batch_size(docs.sparkSession)
    get_cache = cache_per_worker(docs.sparkSession, _make_token_counter, merges)

    @arrow_udf("bigint")
    def count_word_tokens(word_lists: pa.Array) -> pa.Array:
        counts = []
        for chunk in slices(
            word_lists, pc.list_value_length(word_lists), _WORDS_PER_SLICE
        ):
            prefix_sums = np.append(
                0,
                np.cumsum(
                    get_cache().values_of(chunk.flatten()).to_numpy(), dtype=np.int64
                ),
            )
            counts.append(
                np.diff(
                    prefix_sums[np.cumsum(pc.list_value_length(chunk).to_numpy())],
                    prepend=0,
                )
            )
        return pa.array(np.concatenate(counts))

    text = null_to_empty(column(text_column))
    special_token_pattern = "|".join(
        rf"\Q{token}\E" for token in sorted(special_tokens, key=len, reverse=True)
    )
    segments = split(text, special_token_pattern) if special_tokens else array(text)
    words = flatten(
        transform(
            segments, lambda segment: regexp_extract_all(segment, lit(_SPACED_WORD), 0)
        )
    )
    return add_struct_fields(
        docs, struct((count_word_tokens(words) + size(segments) - 1).alias("n_tokens"))
    )


def _make_token_counter(merges: list[tuple[str, str]]) -> WordCache:
    # Use the library's pre-tokenizer to match its encoder's Unicode version. It maps each byte to one character.
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    count_piece_tokens = lru_cache(_PIECE_CACHE_SIZE)(
        partial(merged_length, {pair: rank for rank, pair in enumerate(merges)})
    )
    return WordCache(
        lambda word: sum(
            [count_piece_tokens(piece) for piece, _ in pre_tokenize(word)]
        ),
        pa.int32(),
    )


def _read_vocabulary(
    tokenizer_file: str | Path,
) -> tuple[list[tuple[str, str]], list[str]]:
    """Return the merges in rank order and the special tokens. Reject tokenizers that need any other features."""
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    merges = [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]
    return merges, [token["content"] for token in added_tokens]
