"""Text embeddings using signed feature hashing.

A token is a maximal sequence of Unicode letters or numbers, lowercased per character. Its MD5 digest determines a
bucket (bytes 0-3, little-endian, modulo the number of dimensions) and a sign (byte 4: +1 if even, -1 if odd).
A text's embedding is the L2-normalized sum over its token occurrences. No model or vocabulary is required.

Individual tokens are hashed with built-in expressions. Full texts are embedded in Arrow batches, because building a
dense vector with built-ins would require exploding the tokens into rows and shuffling to aggregate them.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallyrail.functions.expressions import quote
from tallyrail.functions.matrices import (
    split_batches,
    to_lists,
    to_packed,
    l2_normalize,
)

DIMENSIONS = 384

_TOKEN_CHARS = r"\p{L}\p{N}"
# Tokenization uses more than ten times the input size in memory.
_MAX_TEXT_BYTES_PER_CHUNK = 2 << 20


def extract_raw_tokens(text: str) -> str:
    """Extract the alphanumeric tokens from a text, preserving case."""
    return f"regexp_extract_all({text}, {quote(f'[{_TOKEN_CHARS}]+')}, 0)"


def fold_case(token: str) -> str:
    """Lowercase a token without applying the Greek final sigma rule."""
    return f"lower(replace({token}, 'Σ', 'σ'))"


def tokenize(text: str) -> str:
    return f"transform({extract_raw_tokens(text)}, run -> {fold_case('run')})"


def word_features(text: str) -> str:
    """Return the distinct unigrams and bigrams in a text."""
    bigrams = "transform(words, (word, place) -> get(words, place - 1) || ' ' || word)"
    return f"transform(array({tokenize(text)}), words -> array_union(words, array_compact({bigrams})))[0]"


def bucket(md5_hex: str, dimensions: int = DIMENSIONS) -> str:
    """Map a token's MD5 digest to its vector index."""
    little_endian = " || ".join(
        f"substr({md5_hex}, {start}, 2)" for start in (7, 5, 3, 1)
    )
    return f"CAST(CAST(conv({little_endian}, 16, 10) AS bigint) % {dimensions} AS int)"


def hash_sign(md5_hex: str) -> str:
    """Map a token's MD5 digest to its sign, +1 or -1."""
    return f"1 - 2 * (CAST(conv(substr({md5_hex}, 9, 2), 16, 10) AS int) % 2)"


def hash_embed_text(text: Column | str, dimensions: int = DIMENSIONS) -> Column:
    """Return a struct of ``n_tokens``, ``n_nonzero`` and ``embedding``; all zeros if text is null or has no tokens."""

    @arrow_udf("struct<n_tokens:int,n_nonzero:int,embedding:array<double>>")
    def embed(texts: pa.Array) -> pa.Array:
        vectors, n_tokens = _hash_features(texts, dimensions)
        n_nonzero = np.count_nonzero(vectors, axis=1)
        return pa.StructArray.from_arrays(
            [
                pa.array(n_tokens, pa.int32()),
                pa.array(n_nonzero, pa.int32()),
                to_lists(l2_normalize(vectors)),
            ],
            names=["n_tokens", "n_nonzero", "embedding"],
        )

    return embed(text)


@dataclass(frozen=True)
class Embedder:
    """Encodes texts as unit vectors with a fixed number of dimensions.

    Each task calls ``open`` once to get the function that maps a batch of texts to a matrix.
    """

    open: Callable[[], Callable[[pa.Array], np.ndarray]]
    dimensions: int

    def embed(self, text: Column | str, *, packed: bool = False) -> Column:
        """Embed a text column as arrays of doubles, or as packed binary vectors for similarity search."""
        serialize = to_packed if packed else to_lists

        @arrow_udf("binary" if packed else "array<double>")
        def embedding(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vectorize = self.open()
            for texts in split_batches(batches, self.dimensions):
                yield serialize(l2_normalize(vectorize(texts)))

        return embedding(text)


def _hash_vectorize(texts: pa.Array) -> np.ndarray:
    return _hash_features(texts, DIMENSIONS)[0]


HASHING_EMBEDDER = Embedder(lambda: _hash_vectorize, DIMENSIONS)


def _hash_features(texts: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's unnormalized vector and token count, tokenizing a few megabytes of whole texts at a time."""
    vectors = np.empty((len(texts), dimensions))
    n_tokens = np.empty(len(texts), np.int64)
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // _MAX_TEXT_BYTES_PER_CHUNK
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(texts)]
    ):
        vectors[start:end], n_tokens[start:end] = _hash_chunk_features(
            texts.slice(start, end - start), dimensions
        )
    return vectors, n_tokens


def _hash_chunk_features(
    texts: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unnormalized vectors and token counts for one chunk, hashing each distinct token only once."""
    cleaned = pc.replace_substring_regex(
        texts.fill_null(""), f"[^{_TOKEN_CHARS} ]+", " "
    )
    # The dotted capital I is the only letter whose lowercase form has two code points.
    tokens = pc.split_pattern(
        pc.utf8_lower(pc.replace_substring(cleaned, "İ", "İ".lower())), " "
    )
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )

    digests = b"".join(
        [hashlib.md5(token, usedforsecurity=False).digest() for token in vocabulary]
    )
    digest_ints = np.frombuffer(digests, dtype="<u4").reshape(-1, 4)
    buckets = digest_ints[:, 0] % dimensions
    signs = 1.0 - 2.0 * (digest_ints[:, 1] % 2)

    token_ids = encoded.indices.to_numpy()
    text_idx = pc.list_parent_indices(tokens).to_numpy()
    is_token = (vocabulary != b"")[token_ids]
    token_ids = token_ids[is_token]
    text_idx = text_idx[is_token]
    bucket_sums = np.bincount(
        text_idx * dimensions + buckets[token_ids],
        signs[token_ids],
        len(texts) * dimensions,
    )
    return bucket_sums.reshape(len(texts), dimensions), np.bincount(
        text_idx, minlength=len(texts)
    )
