"""Pre-filter a large table with a Bloom filter before a join whose other side is too large to broadcast.

Spark injects a runtime Bloom filter only when the other side is small and has a selective predicate. This one uses
built-in expressions and is built on the executors. All bits of a key share one 64-bit word, so a probe is one lookup.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallyrail.functions.expressions import named_columns, collect_ordered_list

# Maximum broadcast size. Fits 90 million keys at a 1% false positive rate, or 270 million at 17%.
MAX_FILTER_BYTES = 128 << 20
BITS_PER_KEY = 12
MIN_BITS_PER_KEY = 4

_WORDS_PER_PAGE = 256


def apply_bloom_filter(
    df: DataFrame,
    key_column: str,
    keys_df: DataFrame,
    n_keys: int,
    max_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return all rows whose ``key_column`` value is in ``keys_df``, plus some false positives. ``df`` is not shuffled.

    ``n_keys`` sizes the filter and affects only the false positive rate. If ``max_bytes`` is too small for an effective
    filter, all rows are returned.
    """
    n_pages = min(
        math.ceil(BITS_PER_KEY * (n_keys + 1) / (64 * _WORDS_PER_PAGE)),
        max_bytes // (8 * _WORDS_PER_PAGE),
    )
    n_words = n_pages * _WORDS_PER_PAGE
    bits_per_key = 64 * n_words / (n_keys + 1)
    if bits_per_key < MIN_BITS_PER_KEY:
        return df

    word_index = f"shiftrightunsigned(_hash, 30) % {n_words}"
    hash_indices = range(3 if bits_per_key < 8 else 5)
    mask = (
        "("
        + " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))" for i in hash_indices
        )
        + ")"
    )
    hash_expr = f"xxhash64(CAST({key_column} AS {df.schema[key_column].dataType.simpleString()})) AS _hash"
    key_masks = keys_df.selectExpr(hash_expr).selectExpr(
        f"{word_index} AS word", f"{mask} AS mask"
    )
    bloom_df = (
        key_masks.union(df.sparkSession.range(n_words).selectExpr("id", "0L"))
        .groupBy("word")
        .agg(*named_columns(mask="bit_or(mask)"))
        .groupBy(*named_columns(_page=f"word DIV {_WORDS_PER_PAGE}"))
        .agg(*named_columns(_words=collect_ordered_list("mask", "word")))
    )
    might_contain = f"{word_index} DIV {_WORDS_PER_PAGE} = _page AND {mask} & ~_words[int({word_index} % {_WORDS_PER_PAGE})] = 0"
    return (
        df.selectExpr("*", hash_expr)
        .join(broadcast(bloom_df), expr(might_contain), "left_semi")
        .drop("_hash")
    )
