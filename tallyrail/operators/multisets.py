"""Multiset comparison of query results of any size, without join keys."""

from pyspark.sql import DataFrame

from tallyrail.functions.expressions import named_columns
from tallyrail.functions.results import row_signature
from tallyrail.operators.frames import rename_columns_by_position


def diff_multisets(gold_df: DataFrame, candidate_df: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between the inputs, with the counts ``gold_times`` and ``candidate_times``.

    The inputs must have the same columns, and the comparison is null-safe. Both sides are counted in one aggregation,
    so duplicates are combined before the only shuffle.
    """
    tagged_df = gold_df.selectExpr("*", "true AS _is_gold").unionByName(
        candidate_df.selectExpr("*", "false AS _is_gold")
    )
    return diff_tagged_multisets(tagged_df, "_is_gold")


def diff_tagged_multisets(tagged_df: DataFrame, is_gold_column: str) -> DataFrame:
    """Like :func:`diff_multisets`, for a single DataFrame in which the boolean ``is_gold_column`` marks gold rows."""
    return (
        tagged_df.groupBy(
            *(column for column in tagged_df.columns if column != is_gold_column)
        )
        .agg(
            *named_columns(
                gold_times=f"count_if({is_gold_column})",
                candidate_times=f"count_if(NOT {is_gold_column})",
            )
        )
        .filter("gold_times != candidate_times")
    )


def compare_results(gold_df: DataFrame, candidate_df: DataFrame) -> DataFrame:
    """Like :func:`diff_multisets`, but compare by row ``signature``, ignoring column names and column order."""
    return diff_multisets(
        _compute_signatures(gold_df), _compute_signatures(candidate_df)
    )


def results_match(
    gold_df: DataFrame, candidate_df: DataFrame, *, subset: bool = False
) -> bool:
    """Return whether the results are equal or, with ``subset``, whether a truncated candidate is contained in gold."""
    diff_df = compare_results(gold_df, candidate_df)
    return (
        diff_df.filter("candidate_times > gold_times") if subset else diff_df
    ).isEmpty()


def compute_result_digest(result_df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows`` and ``digest``. Matching results have equal digests; collisions are negligible.

    The digest sums two 60-bit hashes of each row's signature, so it needs no shuffle and ignores row order. Use it to
    compare one result with many others without joining their rows.
    """
    hashed_df = _compute_signatures(result_df).selectExpr(
        "sha2(to_json(signature), 256) AS hash"
    )
    sum_exprs = (
        f"sum(CAST(conv(substr(hash, {start}, 15), 16, 10) AS decimal(28,0)))"
        for start in (1, 16)
    )
    return hashed_df.agg(
        *named_columns(
            n_rows="count(*)", digest=f"to_json(array({', '.join(sum_exprs)}))"
        )
    )


def _compute_signatures(result_df: DataFrame) -> DataFrame:
    renamed_df = rename_columns_by_position(result_df)
    return renamed_df.select(*named_columns(signature=row_signature(renamed_df.schema)))
