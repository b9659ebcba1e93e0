"""Compare answers with gold results, ignoring row order, column order and column names."""

from pyspark.sql import DataFrame, SparkSession

from tallyrail.functions.expressions import named_columns_once, named_columns
from tallyrail.functions.results import logged_signatures, same_multiset, sub_multiset
from tallyrail.operators.frames import repartition_small_input
from tallyrail.operators.joins import join_dimension
from tallyrail.operators.multisets import diff_tagged_multisets
from tallyrail.plans.guardrails.runner import SHOWN_ROWS
from tallyrail.sources.tables import Tables

RECORD_KEY = ("run_label", "item_id")

_HAS_BOTH_RESULTS = "gold_rows IS NOT NULL AND agent_rows IS NOT NULL"


def compare_logged_results(records: DataFrame) -> DataFrame:
    """Add ``gold`` and ``agent`` row signatures, ``is_subset_mode`` and ``is_match``. A null answer counts as empty.

    Answers are truncated to ``SHOWN_ROWS``, so they only need to be a subset of a gold result that exceeds that limit.
    Both results are stored in the same row, so no shuffle is needed.
    """
    with_signatures = records.selectExpr(
        "*",
        f"{logged_signatures('gold_rows')} AS gold",
        f"coalesce({logged_signatures('agent_rows')}, array()) AS agent",
        f"size(gold_rows) > {SHOWN_ROWS} AS is_subset_mode",
    )
    match_expr = f"if(is_subset_mode, {sub_multiset('agent', 'gold')}, {same_multiset('agent', 'gold')})"
    return with_signatures.select("*", named_columns_once(is_match=match_expr))


def result_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row counts, comparison mode and match flag for each record that has both results."""
    return (
        compare_logged_results(
            repartition_small_input(
                Tables(spark, folder).landed("eval_records").filter(_HAS_BOTH_RESULTS)
            )
        )
        .selectExpr(
            *RECORD_KEY,
            "size(gold_rows) AS gold_count",
            "size(agent_rows) AS agent_count",
            "if(is_subset_mode, 'subset', 'exact') AS match_mode",
            "is_match",
        )
        .distinct()
    )


def result_row_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mismatched rows between each answer and its gold result, with occurrence counts for both sides."""
    compared = compare_logged_results(
        repartition_small_input(
            Tables(spark, folder).landed("eval_records").filter(_HAS_BOTH_RESULTS)
        )
    )
    return (
        compared.filter("NOT is_match")
        .selectExpr(
            *RECORD_KEY,
            "is_subset_mode",
            "size(gold) AS n_gold",
            "gold || agent AS signatures",
        )
        .distinct()
        .selectExpr(
            "* EXCEPT (signatures)",
            "posexplode_outer(signatures) AS (place, signature)",
        )
        .groupBy(*RECORD_KEY, "is_subset_mode", "signature")
        .agg(
            *named_columns(
                gold_times="int(count_if(place < n_gold))",
                agent_times="int(count_if(place >= n_gold))",
            )
        )
        .filter(
            "if(is_subset_mode, agent_times > gold_times, agent_times != gold_times)"
        )
        .drop("is_subset_mode")
    )


def large_result_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Diff successful payments labelled by payment region and by payer's home region, with no row limit."""
    tables = Tables(spark, folder)
    regions = tables.landed("states").selectExpr("state_code", "region")
    home_states = tables.landed("users").selectExpr(
        "user_id", "state_code AS home_code"
    )
    # Derive both result sets from a single pass over the payments.
    df = tables.once(
        "payments", "state_code", "user_id", "amount", where="status = 'SUCCESS'"
    )
    for dim_df, join_key in ((home_states, "user_id"), (regions, "state_code")):
        df = join_dimension(
            df,
            dim_df,
            join_key,
            "left",
            spread_by=["transaction_id"],
            key_source=tables.landed("payments"),
        )
    df = join_dimension(
        df,
        regions.toDF("home_code", "home_region"),
        "home_code",
        "left",
        spread_by=["transaction_id"],
    )
    tagged = df.selectExpr(
        "stack(2, true, region, false, home_region) AS (is_gold, region)", "amount"
    )
    return diff_tagged_multisets(tagged.filter("region IS NOT NULL"), "is_gold")
