"""Exact sets of bigint ids, stored as one bitmap per bucket of 64 consecutive ids.

Feeds assign ids sequentially, so bitmaps shuffle a small fraction of the rows that ``DISTINCT`` would, and never more.
A bitmap DataFrame has the columns ``id_run`` (bucket number) and ``id_mask`` (bitmap), plus the grouping ``keys`` if
there is one set per group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyrail.functions.expressions import named_columns


def build_id_bitmaps(
    df: DataFrame, id_column: str, keys: Sequence[str] = ()
) -> DataFrame:
    return df.groupBy(*keys, *named_columns(id_run=bitmap_bucket_expr(id_column))).agg(
        *named_columns(id_mask=f"bit_or({bit_mask_expr(id_column)})")
    )


def count_distinct_ids(
    df: DataFrame, id_column: str, keys: Sequence[str], alias: str
) -> DataFrame:
    """Count the distinct ids in each group."""
    return (
        build_id_bitmaps(df, id_column, keys)
        .groupBy(*keys)
        .agg(*named_columns(**{alias: "coalesce(sum(bit_count(id_mask)), 0)"}))
    )


def distinct_ids(df: DataFrame, id_column: str) -> DataFrame:
    return explode_id_bitmaps(build_id_bitmaps(df, id_column), id_column)


def explode_id_bitmaps(bitmaps_df: DataFrame, id_column: str) -> DataFrame:
    positions_df = bitmaps_df.selectExpr("*", "explode(sequence(0, 63)) AS place")
    return positions_df.filter("getbit(id_mask, place) = 1").selectExpr(
        f"shiftleft(id_run, 6) + place AS {id_column}"
    )


def find_duplicate_id_candidates(df: DataFrame, id_column: str) -> DataFrame:
    """Return bitmaps containing every duplicate id, possibly with a few false positives.

    An id that occurs twice cancels out of its bucket's XOR. If such ids don't account for all extra rows in a bucket,
    some id occurs more than twice, and every id present in the bucket is included.
    """
    bit_mask = bit_mask_expr(id_column)
    return (
        df.groupBy(*named_columns(id_run=bitmap_bucket_expr(id_column)))
        .agg(
            *named_columns(
                n="count(*)",
                present=f"bit_or({bit_mask})",
                twice=f"bit_or({bit_mask}) ^ bit_xor({bit_mask})",
            )
        )
        .filter("n > bit_count(present)")
        .selectExpr(
            "id_run",
            "if(n = bit_count(present) + bit_count(twice), twice, present) AS id_mask",
        )
    )


def flag_ids(
    df: DataFrame, id_column: str, bitmaps_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add an ``is_in_set`` membership flag. If ids are unique, each join key has at most 64 rows."""
    joined_df = df.selectExpr("*", f"{bitmap_bucket_expr(id_column)} AS id_run").join(
        bitmaps_df, [*keys, "id_run"], "left"
    )
    return joined_df.selectExpr(
        *df.columns,
        f"coalesce(id_mask, 0) & {bit_mask_expr(id_column)} != 0 AS is_in_set",
    )


def semi_join_ids(df: DataFrame, id_column: str, bitmaps_df: DataFrame) -> DataFrame:
    """Return the rows whose id is in the set."""
    is_member = expr(
        f"{bitmap_bucket_expr(id_column)} = id_run AND id_mask & {bit_mask_expr(id_column)} != 0"
    )
    return df.join(bitmaps_df, is_member, "left_semi")


def anti_join_ids(
    df: DataFrame, id_column: str, bitmaps_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    return (
        flag_ids(df, id_column, bitmaps_df, keys)
        .filter("NOT is_in_set")
        .drop("is_in_set")
    )


def bitmap_bucket_expr(id_column: str) -> str:
    return f"shiftright({id_column}, 6)"


def bit_mask_expr(id_column: str) -> str:
    return f"shiftleft(1L, int({id_column} & 63))"
