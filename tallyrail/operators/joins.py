"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, xxhash64

from tallyrail.functions.expressions import any_of, named_columns
from tallyrail.operators.frames import fits_broadcast, fits_broadcast_uncompressed
from tallyrail.sources.scratch import materialize

ROWS_PER_SALT_BUCKET = 10_000
# Caps the broadcast list of hot keys. Any key beyond the cap holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
_SALT_BUCKETS_PER_PARTITION = 4


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is already small enough to broadcast, so Spark plans joins using its actual size."""
    return df if fits_broadcast(df) else materialize(df)


def shuffle_join(
    left_df: DataFrame, right_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two DataFrames that both scale with the input, so that neither is broadcast.

    Spark estimates stored data by file size. With repeated strings, the uncompressed rows can be 100 times larger.
    """
    return left_df.join(right_df.hint("merge"), on, how)


def join_dimension(
    facts_df: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    key_source: DataFrame | None = None,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
    repeats_texts: bool = False,
) -> DataFrame:
    """Join ``facts_df`` to a ``dimension`` with one row per key; ``how`` is inner, left, left_semi or left_anti.

    A dimension within the session's broadcast threshold is broadcast. Otherwise each hot key is salted with a hash of
    the ``spread_by`` columns, and its dimension row is replicated once per salt bucket. Other dimension rows are not
    replicated. Hashing keeps the salt deterministic across task retries.

    Hot keys are detected on ``key_source`` if given. When chaining lookups, pass the original input to avoid
    recomputing the upstream joins. It affects only partition balance, never the result.

    Set ``repeats_texts`` if repeated strings make the dimension much larger than its files. Its uncompressed size is
    then checked before broadcasting.

    Duplicate rows all get the same salt, so deduplicate first if they are not needed.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if (
        fits_broadcast_uncompressed(dimension)
        if repeats_texts
        else fits_broadcast(dimension)
    ):
        return facts_df.join(broadcast(dimension), join_keys, how)

    max_buckets = _SALT_BUCKETS_PER_PARTITION * int(
        facts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_hash = xxhash64(*join_keys).alias("_key_hash")
    hot_keys_df = broadcast(
        (facts_df if key_source is None else key_source)
        .groupBy(key_hash)
        .count()
        .filter(f"`count` > {rows_per_slice}")
        .orderBy(desc("count"), "_key_hash")
        .limit(MAX_HOT_KEYS)
        .select(
            "_key_hash",
            *named_columns(
                _slices=f"CAST(least(ceil(`count` / {rows_per_slice}), {max_buckets}) AS int)"
            ),
        )
    )

    def add_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = rows.select("*", key_hash).join(hot_keys_df, "_key_hash", "left")
        return joined_df.select(*rows.columns, *named_columns(_slice=salt_expr))

    left_df = add_salt(
        facts_df, f"pmod(hash({', '.join(spread_by)}), coalesce(_slices, 1))"
    )
    right_df = add_salt(dimension, "explode(sequence(0, coalesce(_slices, 1) - 1))")
    return left_df.join(
        right_df.hint("merge") if repeats_texts else right_df,
        [*join_keys, "_slice"],
        how,
    ).drop("_slice")


def flag_orphans(
    rows: DataFrame, parents: dict[str, DataFrame], *, spread_by: Sequence[str]
) -> DataFrame:
    """Add ``is_orphan``, which is true if any non-null foreign key is missing from its parent table.

    ``parents`` maps each foreign key column to a single-column DataFrame of parent keys. If a parent is too large to
    broadcast, the missing keys are computed first. There are usually few, so ``rows`` still avoids a shuffle.
    """
    flagged_df, conditions = rows, []
    for column, parent_df in parents.items():
        keys_df = parent_df.toDF(column)
        is_missing = f"{column} IS NOT NULL AND _listed_{column} IS NULL"
        if not fits_broadcast(keys_df):
            keys_df = materialize(
                rows.select(column)
                .dropna()
                .distinct()
                .join(keys_df, column, "left_anti")
            )
            is_missing = f"_listed_{column} IS NOT NULL"
        lookup_df = keys_df.selectExpr(column, f"true AS _listed_{column}")
        flagged_df = join_dimension(
            flagged_df, lookup_df, column, "left", spread_by=spread_by, key_source=rows
        )
        conditions.append(is_missing)
    return flagged_df.selectExpr(*rows.columns, f"{any_of(conditions)} AS is_orphan")
