"""Exact percentiles of groups too large to sort in one task."""

from pyspark.sql import DataFrame

from tallyrail.functions.expressions import named_columns

# Buckets have equal width on a logarithmic scale: each spans about 0.1% of its values' magnitude.
_BUCKETS_PER_LOG_UNIT = 1024


def exact_percentile(
    df: DataFrame,
    group_col: str,
    value_col: str,
    weight_col: str,
    percent: int,
    output_col: str,
) -> DataFrame:
    """Return the value at zero-based position ``floor(percent / 100 * (n - 1))`` of each group's n ascending values.

    Each row of ``df`` represents ``weight_col`` occurrences of ``value_col``; nulls are ignored. A histogram locates
    the bucket containing the target position, and only that bucket's distinct values are sorted. ``df`` is scanned
    twice, so it should be materialized or cheap to recompute.
    """
    bucketed_df = df.filter(f"{value_col} IS NOT NULL").selectExpr(
        group_col,
        f"{value_col} AS value",
        f"{weight_col} AS n",
        f"rint(asinh({value_col}) * {_BUCKETS_PER_LOG_UNIT}) AS band",
    )
    partition_clause = f"PARTITION BY {group_col}"
    target_bucket = (
        bucketed_df.groupBy(group_col, "band")
        .agg(*named_columns(n="sum(n)"))
        .selectExpr(
            "*",
            f"""({percent} * (sum(n) OVER ({partition_clause}) - 1)) DIV 100
                - (sum(n) OVER ({partition_clause} ORDER BY band) - n) AS position""",
        )
        .filter("position >= 0 AND position < n")
        .drop("n")
    )
    return (
        bucketed_df.groupBy(group_col, "band", "value")
        .agg(*named_columns(n="sum(n)"))
        .join(target_bucket, [group_col, "band"])
        .selectExpr("*", f"sum(n) OVER ({partition_clause} ORDER BY value) AS reached")
        .filter("position >= reached - n AND position < reached")
        .selectExpr(group_col, f"value AS {output_col}")
    )
