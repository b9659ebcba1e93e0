"""Column expressions and DataFrame helpers shared by the corpus operators, using only built-in Spark functions."""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

WHITESPACE = r"\x20\x09-\x0D"
_WORD = f"[^{WHITESPACE}]+"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would re-evaluate it at each reference in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(null_to_empty(text), lit(_WORD), 0)


def word_count(text: Column) -> Column:
    return size(split_words(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate`` but is only equivalent for ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def shingle_hashes(text: Column, shingle_size: int) -> Column:
    """Return the XXH64 hash (seed 42) of each shingle of ``shingle_size`` space-joined words, in text order.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return xxhash64(
                concat_ws(
                    " ", *(get(words, start + offset) for offset in range(shingle_size))
                )
            )

        starts = sequence(lit(0), greatest(size(words) - shingle_size, lit(0)))
        return when(size(words) > 0, transform(starts, hash_shingle_at)).otherwise(
            array()
        )

    return let(split_words(text), hash_shingles)


def binary_search_floor(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Binary search a sorted array for the index of the last element <= ``value``. Returns 0 if there is none."""
    steps = array(
        *(lit(1 << bit) for bit in reversed(range(max(1, max_length.bit_length()))))
    )
    return aggregate(
        steps,
        lit(0),
        lambda idx, step: when(
            get(sorted_array, idx + step) <= value, idx + step
        ).otherwise(idx),
    )


def explode_structs(df: DataFrame, structs: Column) -> DataFrame:
    """Explode an array of structs into one row per element, adding the struct fields as columns."""
    tmp = f"_{uuid.uuid4().hex}"
    exploded = df.select("*", explode(structs).alias(tmp))
    return exploded.withColumns(
        {name: col(tmp)[name] for name in exploded.schema[tmp].dataType.names}
    ).drop(tmp)


def add_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating it once per row regardless of downstream filters."""
    return explode_structs(df, array(struct))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite document key that tolerates null or duplicate ids. Keys sort by id, nulls last."""
    doc_id = column(id_column)
    text = null_to_empty(column(text_column))
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64(text).alias("text_hash"),
    )


def filter_documents(
    docs: DataFrame, key: Column, all_keys: DataFrame, dropped_keys: DataFrame
) -> DataFrame:
    """Deduplicate ``docs`` by ``key`` and exclude ``dropped_keys``. ``all_keys`` contains the key of every row.

    Texts are not shuffled if keys are unique and ``dropped_keys`` is small enough for Spark to broadcast. Otherwise
    they are shuffled once, after map-side deduplication.
    """
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    if not all_keys.groupBy("key").count().filter("`count` > 1").isEmpty():
        keyed = keyed.dropDuplicates(["key"])
    return keyed.join(dropped_keys, "key", "left_anti").select("row.*")
