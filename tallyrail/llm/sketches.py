"""Bottom-k sketches of word shingles, using only built-in Spark functions.

A sketch is the sorted array of the ``k`` smallest distinct shingle hashes of a text. It contains every hash up to its
maximum, so two sketches are compared on the hash range that both cover, which is a uniform sample of the shingles.
Sketches with fewer than ``k`` hashes are complete and give exact results. Use the same ``k`` in all calls.

Null, empty or blank text produces an empty sketch, and text shorter than one shingle produces a single hash.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    least,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    when,
)

from tallyrail.llm.columns import add_struct_fields, column, let, shingle_hashes
from tallyrail.operators.duplicates import top_n_per_group

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
_MAX_HASH = 2**63 - 1


def sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text, ignoring differences in case and whitespace."""
    return _bottom_k(shingle_hashes(lower(text), shingle_words), k)


def sketch_documents(
    docs: DataFrame,
    text_column: str = "text",
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add ``sketch`` and the cardinality estimate ``distinct_shingles`` to every row, without a shuffle."""

    def build_fields(hashes: Column) -> Column:
        return struct(
            hashes.alias("sketch"),
            distinct_shingles(hashes, k).alias("distinct_shingles"),
        )

    return add_struct_fields(
        docs, let(sketch(column(text_column), k, shingle_words), build_fields)
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two shingle sets. Null sketches are treated as empty throughout this module."""
    return _bottom_k(concat(_null_to_empty_array(left), _null_to_empty_array(right)), k)


def merge_sketches_by(
    df: DataFrame,
    group_by: Sequence[str],
    sketch_column: str = "sketch",
    k: int = SKETCH_SIZE,
) -> DataFrame:
    """Merge the sketches in each ``group_by`` group, for example chapters by book or documents by source.

    Each input partition is merged locally first, so Spark keeps only its ``k`` smallest distinct hashes per group
    before the shuffle, and groups can be of any size. Null sketches are treated as empty, and null is a valid group key.
    """
    group_key = struct(*map(column, group_by)).alias("whole")
    partition_id = spark_partition_id().alias("part")
    hashes = df.select(
        group_key, partition_id, column(sketch_column).alias("h")
    ).withColumn("h", explode_outer("h"))
    ranked = hashes.selectExpr(
        "*",
        "dense_rank() OVER (PARTITION BY whole, part ORDER BY h NULLS LAST) AS place",
    )
    candidates = ranked.filter(f"place <= {k}").select("whole", "h").distinct()
    smallest = top_n_per_group(candidates, ["whole"], "h NULLS LAST", k)
    merged = smallest.groupBy("whole").agg(
        sort_array(collect_list("h")).alias("merged")
    )
    return merged.select("whole.*", col("merged").alias(sketch_column))


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, returning 1 if both are empty."""
    left = _null_to_empty_array(left)
    right = _null_to_empty_array(right)
    intersection_size = size(array_intersect(left, right))
    union_size = (
        _count_in_common_range(concat(left, right), left, right, k) - intersection_size
    )
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query``'s shingles contained in ``reference``, returning 1 if ``query`` is empty.

    The result is null if ``reference`` is so much larger that its sketch covers none of ``query``'s hashes.
    """
    query = _null_to_empty_array(query)
    reference = _null_to_empty_array(reference)
    containment = try_divide(
        size(array_intersect(query, reference)),
        _count_in_common_range(query, query, reference, k),
    )
    return when(size(query) == 0, 1.0).otherwise(containment)


def distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the distinct shingle count, with a relative error of about 1 / sqrt(k)."""
    coverage = (get(hashes, k - 1).cast("decimal(20)") + _MAX_HASH + 2).cast(
        "double"
    ) / 2.0**64
    return coalesce(
        (k - 1) / coverage, size(_null_to_empty_array(hashes)).cast("double")
    )


def to_hex(hashes: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def _null_to_empty_array(hashes: Column) -> Column:
    return coalesce(hashes, array())


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def _count_in_common_range(
    hashes: Column, left: Column, right: Column, k: int
) -> Column:
    upper_bound = least(get(left, k - 1), get(right, k - 1), lit(_MAX_HASH))
    return let(
        upper_bound, lambda bound: size(F.filter(hashes, lambda value: value <= bound))
    )
