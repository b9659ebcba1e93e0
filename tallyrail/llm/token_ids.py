"""Tokenize text into little-endian uint32 token IDs, the format that training jobs memory-map."""

import re
import string
import struct
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tallyrail.llm.columns import null_to_empty
from tallyrail.llm.word_cache import WordCache, slices
from tallyrail.llm.workers import (
    BATCH_BYTES,
    cache_per_worker,
    configure_arrow_batch_size,
)

BYTES_PER_ID = 4

# A plain word is Latin-1 letters, optionally followed by punctuation that can't start a clitic or a special token.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_MARKS = "".join(mark for mark in string.punctuation if mark not in "'<[")
_PLAIN_WORD = f"^[{_LETTERS}]+[{re.escape(_MARKS)}]*$"
_PROBE_TEXT = f" One\n\ttwo's.  3 {_LETTERS}{_MARKS} " + " ".join(
    f"Été{mark}" for mark in _MARKS
)


def make_word_encoder(
    spark: SparkSession, tokenizer_file: str | Path, eos_id: int
) -> Callable[[Column], Column]:
    """Return a function that encodes a text column as token IDs plus ``eos_id``. Null text yields only ``eos_id``.

    The tokenizer must be case-insensitive, drop whitespace and split letters from punctuation. This lets words be
    encoded independently, so each distinct word goes through the ``tokenizers`` library once per worker.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    probe_encoder = _Encoder(definition)
    if probe_encoder.encode(pa.array([_PROBE_TEXT])).to_pylist() != [
        probe_encoder.encode_whole(_PROBE_TEXT)
    ]:
        raise ValueError(
            f"{tokenizer_file} minds case or white space, so its words can't be encoded one by one"
        )
    configure_arrow_batch_size(spark)
    get_encoder = cache_per_worker(spark, _Encoder, definition)

    @arrow_udf("binary")
    def token_ids(texts: pa.Array) -> pa.Array:
        chunks = slices(texts, pc.binary_length(texts), 2 * BATCH_BYTES)
        return pc.binary_join_element_wise(
            pa.concat_arrays(list(map(get_encoder().encode, chunks))),
            _pack_ids([eos_id]),
            b"",
        )

    return lambda text: token_ids(null_to_empty(text))


class _Encoder:
    """Tokenizer wrapper with a fast path for the letters of plain words.

    Normalization and pre-tokenization cost more than the merges. For these letters, normalization reduces to a lookup
    table and no further splitting is needed, so they go straight to the merge step. The result is cached across all
    capitalization and punctuation variants of a word.
    """

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = tokenizer.model.tokenize
        normalization_table = {
            ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in _LETTERS
        }
        encode = partial(tokenizer.encode, add_special_tokens=False)

        def encode_whole(text: str) -> bytes:
            return _pack_ids(encode(text).ids)

        def encode_stem(stem: str) -> bytes:
            return _pack_ids(
                [token.id for token in tokenize(stem.translate(normalization_table))]
            )

        self.encode_whole = encode_whole
        self._stems = WordCache(encode_stem, pa.binary())
        self._rests = WordCache(encode_whole, pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        distinct = dict_encoded.dictionary
        is_plain = pc.match_substring_regex(distinct, _PLAIN_WORD)
        stems = pc.if_else(
            is_plain, pc.ascii_lower(pc.ascii_rtrim(distinct, _MARKS)), ""
        )
        remainders = pc.if_else(is_plain, pc.utf8_ltrim(distinct, _LETTERS), distinct)
        ids = pc.binary_join_element_wise(
            self._stems.values_of(stems), self._rests.values_of(remainders), b""
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids.take(dict_encoded.indices)),
            pa.scalar(b""),
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
