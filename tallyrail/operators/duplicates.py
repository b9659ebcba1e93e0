"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallyrail.operators.frames import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
)
from tallyrail.operators.id_sets import flag_ids, find_duplicate_id_candidates
from tallyrail.sources.scratch import materialize

# Below this size, a full shuffle is faster than scanning for duplicate ids first.
MIN_BYTES_TO_SEARCH = 32 << 20
# Above this multiple of the broadcast threshold, a table's duplicate ids are very unlikely to fit in a broadcast.
_MAX_THRESHOLDS_TO_SEARCH = 4096
_SALT_BUCKETS = 4096


def deduplicate_rows(df: DataFrame, id_column: str, source_df: DataFrame) -> DataFrame:
    """Deduplicate ``df``, which must derive from ``source_df``. Rows with the same id must be exact duplicates.

    Equivalent to ``df.distinct()``. Duplicates are rare and can be found by scanning only the id column. If their ids
    fit in a broadcast, only the matching rows are shuffled; otherwise all rows are.
    """
    max_bytes = _MAX_THRESHOLDS_TO_SEARCH * get_broadcast_threshold(df.sparkSession)
    if MIN_BYTES_TO_SEARCH <= estimate_size_bytes(source_df) <= max_bytes:
        candidates_df = materialize(find_duplicate_id_candidates(source_df, id_column))
        if fits_broadcast(candidates_df):
            flagged_df = flag_ids(df, id_column, broadcast(candidates_df))
            return (
                flagged_df.filter("NOT is_in_set")
                .union(flagged_df.filter("is_in_set").distinct())
                .drop("is_in_set")
            )
    return df.distinct()


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, alias: str = "rank_no"
) -> DataFrame:
    """Return the first ``n`` rows per group by the SQL ordering ``order_by``, with a 1-based rank named ``alias``.

    Spark also applies the limit before the shuffle, so each input task emits at most ``n`` rows per group.
    """
    ranked_df = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS {alias}",
    )
    return ranked_df.filter(f"{alias} <= {n}")


def reject_duplicates(
    df: DataFrame,
    key_column: str,
    order_columns: Sequence[str],
    reason: str,
    *,
    in_heats: bool = True,
) -> DataFrame:
    """Among rows not yet rejected, set ``rejection`` to ``reason`` on all but the first per key by ``order_columns``.

    No rows are dropped, so a single window per key would send a hot key to one task. To avoid this skew, rows are
    ranked within salt buckets first, and only the first row of each bucket is ranked by key. Rejected rows stay
    distributed by ``order_columns``. Pass ``in_heats=False`` to skip salting for inputs known to be small.
    """
    order_by = ", ".join(order_columns)
    for salt in (
        (f"pmod(hash({order_by}), {_SALT_BUCKETS})", "0") if in_heats else ("0",)
    ):
        partition_by = f"{key_column}, rejection IS NULL, if(rejection IS NULL, {salt}, hash({order_by}))"
        reason_expr = f"if(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) > 1, '{reason}', NULL)"
        df = df.selectExpr(
            "* EXCEPT (rejection)", f"coalesce(rejection, {reason_expr}) AS rejection"
        )
    return df
