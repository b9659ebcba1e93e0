"""Near-duplicate detection using 64-bit SimHash fingerprints.

Null, empty or blank text has fingerprint 0 and is matched like any other. Rows with the same id and text are treated as
the same document. Null ids sort last.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, monotonically_increasing_id, struct

from tallyrail.llm.columns import (
    add_struct_fields,
    ascii_lower,
    column,
    document_key,
    filter_documents,
    shingle_hashes,
)
from tallyrail.llm.components import connected_components
from tallyrail.llm.pivots import link_fingerprints
from tallyrail.llm.workers import release_memory, configure_arrow_batch_size
from tallyrail.operators.joins import join_dimension
from tallyrail.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Limit each pass so that the 16-bit counters cannot overflow.
_HASHES_PER_PASS = (1 << 16) - 1


def add_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text_column: str = "text"
) -> DataFrame:
    """Add ``fingerprint``, whose bits are those set in over half of the shingle hashes. ASCII case is ignored."""
    configure_arrow_batch_size(docs.sparkSession)
    hashes = shingle_hashes(ascii_lower(column(text_column)), shingle_words)
    hashed = add_struct_fields(docs, struct(hashes.alias("fingerprint")))
    return hashed.withColumn(
        "fingerprint", arrow_udf(_majority_bits, "bigint")("fingerprint")
    )


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints match if they differ in at most ``max_distance`` bits, and ``component_id`` is the smallest id in the
    connected component. No match is missed. Each distinct fingerprint is searched once, however many rows share it.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_column, text_column)
    return _add_component_leaders(fingerprints, max_distance).selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id per :func:`find_near_duplicates` component, preserving all columns."""
    fingerprints = _compute_fingerprints(docs, shingle_words, id_column, text_column)
    duplicate_keys = materialize(
        _add_component_leaders(fingerprints, max_distance)
        .filter("key != leader")
        .select("key")
        .distinct()
    )
    return filter_documents(
        docs, document_key(id_column, text_column), fingerprints, duplicate_keys
    )


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    """Compute and materialize the fingerprints in a single pass over the texts."""
    texts = docs.select(
        document_key(id_column, text_column).alias("key"),
        column(text_column).alias("text"),
    )
    row_no = monotonically_increasing_id().alias("row_no")
    return materialize(
        add_fingerprints(texts, shingle_words).select("key", "fingerprint", row_no)
    )


def _add_component_leaders(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``leader``, the smallest key in the row's connected component."""
    groups = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.count("*").alias("n")
        )
    )
    components = connected_components(
        link_fingerprints(groups.select("fingerprint"), max_distance)
    )
    roots = components.selectExpr(
        "explode(array(node, root)) AS fingerprint", "root"
    ).distinct()
    # Most documents are singleton components, so filter them out before computing the leaders.
    duplicate_groups = materialize(
        groups.join(roots, "fingerprint", "left")
        .filter("n > 1 OR root IS NOT NULL")
        .selectExpr("fingerprint", "first", "coalesce(root, fingerprint) AS root")
    )
    leaders = duplicate_groups.groupBy("root").agg(F.min("first").alias("leader"))
    leader_lookup = materialize(
        join_dimension(
            duplicate_groups, leaders, "root", spread_by=["fingerprint"]
        ).select("fingerprint", "leader")
    )
    joined = join_dimension(
        fingerprints, leader_lookup, "fingerprint", "left", spread_by=["row_no"]
    )
    return joined.selectExpr("key", "fingerprint", "coalesce(leader, key) AS leader")


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    release_memory()
    hashes = hash_lists.flatten().to_numpy().view(np.uint8).reshape(-1, 8)
    hash_counts = pc.list_value_length(hash_lists).to_numpy()
    bit_counts = np.zeros((len(hash_counts), 64), np.int64)
    end = 0
    for row, count in enumerate(hash_counts.tolist()):
        start, end = end, end + count
        for chunk_start in range(start, end, _HASHES_PER_PASS):
            bits = np.unpackbits(
                hashes[chunk_start : min(chunk_start + _HASHES_PER_PASS, end)]
            )
            bit_counts[row] += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return pa.array(np.packbits(2 * bit_counts > hash_counts[:, None]).view(np.int64))
