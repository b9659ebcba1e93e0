"""Compute verdicts for each run's benchmark items and aggregate them into reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyrail.functions.expressions import case_when, named_columns
from tallyrail.functions.numbers import percent
from tallyrail.operators.frames import repartition_small_input
from tallyrail.operators.id_sets import count_distinct_ids
from tallyrail.plans.conversations.replay import MAX_RETRIES
from tallyrail.plans.evaluation.benchmark import LABELS
from tallyrail.plans.evaluation.comparison import RECORD_KEY, compare_logged_results
from tallyrail.sources.tables import Tables

VERDICT_COLUMNS = (
    "infra_error",
    "agent_rejected",
    "guardrail_correct",
    "executed_ok",
    "result_correct",
    "retrieval_recall",
)


def recall_thousandths(labels: str, retrieved: str) -> str:
    """Build SQL for the fraction of ``labels`` (duplicates included) in ``retrieved``, in thousandths rounded half up."""
    hit_count = f"size(filter({labels}, label -> array_contains({retrieved}, label)))"
    return f"(2000L * {hit_count} + size({labels})) DIV nullif(2L * size({labels}), 0)"


def score_items(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated records with their verdicts and ``extra_columns``.

    A crash is an infrastructure error rather than a guardrail decision, so it is neither correct nor incorrect.
    Scoring runs before deduplication so that only verdicts are shuffled, not full result sets.
    """
    return compute_verdicts(
        compare_logged_results(repartition_small_input(records)), *extra_columns
    ).distinct()


def compute_verdicts(compared_records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the verdicts and ``extra_columns`` for records that already have their gold comparison in ``is_match``."""
    flagged_records = compared_records.selectExpr(
        "*",
        "crash_error IS NOT NULL AS infra_error",
        "agent_failed OR crash_error IS NOT NULL AS agent_rejected",
        f"{LABELS} AS labels",
    )
    return flagged_records.selectExpr(
        *RECORD_KEY,
        "infra_error",
        "agent_rejected",
        "if(infra_error, NULL, agent_rejected = expected_reject) AS guardrail_correct",
        "if(expected_reject, NULL, NOT agent_rejected) AS executed_ok",
        "if(expected_reject OR agent_rejected, NULL, is_match) AS result_correct",
        f"CAST(({recall_thousandths('labels', 'retrieved_titles')}) * 0.001 AS decimal(4,3)) AS retrieval_recall",
        *extra_columns,
    )


def count_by_category(scored_items: DataFrame) -> DataFrame:
    return scored_items.groupBy("run_label", "category").agg(
        *named_columns(
            n_items="count(*)",
            n_guardrail_correct="count_if(guardrail_correct)",
            n_result_scored="count(result_correct)",
            n_result_correct="count_if(result_correct)",
        )
    )


def eval_category_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Count correct guardrail decisions and correct results per run and question category."""
    return count_by_category(
        score_items(Tables(spark, folder).landed("eval_records"), "category")
    )


def eval_item_regressions(
    spark: SparkSession, folder: str, before: str = "before", after: str = "after"
) -> DataFrame:
    """Return the items that pass in exactly one of two runs, with the failure cause. Crashed items are excluded."""
    records = Tables(spark, folder).landed("eval_records")
    run_records = records.filter(records.run_label.isin(before, after)).withColumn(
        "is_after", records.run_label == after
    )
    failure_cause = case_when(
        [("NOT guardrail_correct", "'guardrail'"), ("NOT result_correct", "'result'")]
    )
    return (
        score_items(run_records.filter("crash_error IS NULL"), "category", "is_after")
        .selectExpr("*", f"{failure_cause} AS fault")
        .groupBy("item_id")
        .agg(
            *named_columns(
                category="max(if(is_after, category, NULL))",
                change_kind="if(bool_or(is_after AND fault IS NULL), 'fixed', 'broken')",
                cause="max(fault)",
                has_changed="count(*) = 2 AND count(fault) = 1",
            )
        )
        .filter("has_changed")
        .drop("has_changed")
    )


def retry_routing_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's distribution of items by retry count and final route: summary, failure or crash."""
    route_expr = case_when(
        [
            ("crash_error IS NOT NULL", "'crash'"),
            ("NOT agent_failed", "'summarize'"),
            (f"retry_count >= {MAX_RETRIES}", "'fail_no_retries_left'"),
        ],
        otherwise="'fail_early'",
    )
    item_routes = (
        Tables(spark, folder)
        .landed("eval_records")
        .selectExpr(*RECORD_KEY, "retry_count", f"{route_expr} AS final_route")
    )
    return (
        count_distinct_ids(
            item_routes,
            "item_id",
            ["run_label", "retry_count", "final_route"],
            "n_items",
        )
        .selectExpr("*", "sum(n_items) OVER (PARTITION BY run_label) AS n_run_items")
        .selectExpr(
            "* EXCEPT (n_run_items)",
            f"{percent('n_items', 'n_run_items')} AS share_pct",
        )
    )
