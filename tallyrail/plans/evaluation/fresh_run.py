"""Run the full benchmark through the assistant and score the new answers against the gold queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyrail.functions.expressions import named_columns, quote
from tallyrail.functions.pricing import cost_units, units_to_dollars
from tallyrail.functions.results import signature_text
from tallyrail.operators.joins import join_dimension
from tallyrail.plans.conversations.answering import Assistant
from tallyrail.plans.conversations.models import Model, RecordedModel
from tallyrail.plans.conversations.threads import answer_threads, with_context
from tallyrail.plans.evaluation.benchmark import get_benchmark_items
from tallyrail.plans.evaluation.failures import FAILURE_NOTE
from tallyrail.plans.evaluation.gold import gold_rows, run_gold_queries
from tallyrail.plans.evaluation.runs import (
    DETAIL_COLUMNS,
    describe_runs,
    write_scored_items,
    usage_total_exprs,
)
from tallyrail.plans.evaluation.verdicts import compute_verdicts
from tallyrail.plans.guardrails.runner import SHOWN_ROWS
from tallyrail.plans.guardrails.sandbox import Sandbox
from tallyrail.plans.retrieval.context import CONTEXT_HITS, ContextIndex
from tallyrail.session import run_concurrently
from tallyrail.sources.scratch import materialize, new_scratch_path
from tallyrail.sources.stored import StoredTable
from tallyrail.sources.tables import Tables

_ITEM_COLUMNS = (
    "category",
    "question",
    "depends_on",
    "expected_reject",
    "expected_titles",
    "gold_sql",
)


def answer_items(
    items: DataFrame, index: ContextIndex, assistant: Assistant, top_k: int
) -> DataFrame:
    """Add ``context_titles`` and the assistant's response to each materialized item.

    A follow-up's history holds the SQL generated for its ancestors in this run. Only an earlier item can be a parent.
    """
    parent_expr = "if(depends_on < item_id, depends_on, NULL) AS parent_id"
    turns = items.selectExpr(
        "*", "item_id AS request_id", parent_expr, "string(NULL) AS known_sql"
    )
    return answer_threads(with_context(turns, index, top_k), assistant)


def build_call_ledger(scored: DataFrame) -> DataFrame:
    """Return one row per item and model call, with its reported token usage, cost and latency."""
    calls = scored.selectExpr(
        "run_label", "item_id", "posexplode(calls) AS (place, call)"
    )
    cost_expr = f"{units_to_dollars(cost_units('call.usage'))} AS cost_usd"
    return calls.selectExpr(
        "run_label",
        "item_id",
        "place + 1 AS call_no",
        "call.call_name",
        "call.usage.*",
        cost_expr,
    )


def compare_with_gold(
    answers: DataFrame, sandbox: Sandbox, results_path: str
) -> DataFrame:
    """Add ``is_subset_mode`` and ``is_match``, null unless both queries succeeded. Each query pair is compared once.

    Answers are truncated to ``SHOWN_ROWS``, so they only need to be a subset of a gold result that exceeds that limit.
    """
    pair_keys = ["sql_text", "gold_sql"]
    pairs = (
        answers.filter("outcome = 'ok' AND NOT expected_reject")
        .select(*pair_keys, "signatures")
        .dropna()
        .distinct()
    )
    outcomes = run_gold_queries(
        sandbox, pairs.select("gold_sql").distinct(), results_path, signature_text
    )
    gold_df = gold_rows(outcomes, results_path)
    row_counts = gold_df.groupBy("gold_sql").agg(*named_columns(n_gold="sum(n_times)"))
    succeeded = (
        outcomes.filter("outcome = 'ok'")
        .select("gold_sql")
        .join(row_counts, "gold_sql", "left")
        .fillna({"n_gold": 0})
    )
    matches = (
        pairs.selectExpr(*pair_keys, "explode_outer(signatures) AS row_text")
        .groupBy(*pair_keys, "row_text")
        .agg(*named_columns(n_shown="count(row_text)"))
        .join(gold_df, ["gold_sql", "row_text"], "left")
        .groupBy(*pair_keys)
        .agg(
            *named_columns(
                n_shown="sum(n_shown)",
                is_part="bool_and(n_shown <= coalesce(n_times, 0))",
            )
        )
        .join(succeeded, "gold_sql")
        .selectExpr("*", f"n_gold > {SHOWN_ROWS} AS is_subset_mode")
        .selectExpr(
            *pair_keys,
            "is_subset_mode",
            "is_part AND (is_subset_mode OR n_shown = n_gold) AS is_match",
        )
    )
    return join_dimension(
        answers, materialize(matches), pair_keys, "left", spread_by=["item_id"]
    )


def run_benchmark(
    tables: Tables,
    output: str | None,
    run_label: str,
    model: Model | None,
    top_k: int,
    timeout: float | None,
) -> DataFrame:
    """Answer and score every item, track usage, and write the run's ``verdicts``, ``calls``, ``summary`` and ``log``.

    Without a ``model``, recorded replies are replayed and the summary marks their cost as simulated. An unreadable
    table fails the job instead of affecting the scores. Outputs of other run labels are preserved.
    """
    spark, output = tables.spark, output or new_scratch_path(tables.spark, "evaluation")
    sandbox = Sandbox(tables, timeout=timeout, cache_folder=f"{output}/_feeds")
    sandbox.check_tables()
    assistant = Assistant(
        model or RecordedModel.of(tables.landed("model_replies"), reads_prompts=True),
        sandbox,
    )
    items = materialize(
        get_benchmark_items(tables.landed("eval_records"), *_ITEM_COLUMNS)
    )
    answers = answer_items(
        items, ContextIndex.of(tables.landed("context_docs")), assistant, top_k
    )
    records = compare_with_gold(
        answers, sandbox, new_scratch_path(spark, "gold")
    ).selectExpr(
        "*",
        f"{quote(run_label)} AS run_label",
        "CAST(NULL AS string) AS crash_error",
        "outcome != 'ok' AS agent_failed",
        "coalesce(context_titles, array()) AS retrieved_titles",
        "sql_text AS agent_sql",
        "error_text AS error",
    )
    provider_expr = f"coalesce(calls[0].usage.provider, {quote(type(assistant.model).__name__)}) AS provider"
    metric_exprs = (
        provider_expr,
        f"{top_k} AS top_k",
        "latency_ms",
        "calls",
        *usage_total_exprs("calls.usage"),
    )
    annotated = records.selectExpr("*", f"{FAILURE_NOTE} AS note")
    scored = materialize(
        compute_verdicts(
            annotated,
            *DETAIL_COLUMNS,
            "outcome",
            "row_count",
            "retrieved_titles",
            *metric_exprs,
        )
    )
    summary_table = StoredTable(spark, f"{output}/summary", "json")
    calls_table = StoredTable(spark, f"{output}/calls")
    run_concurrently(
        spark,
        lambda: write_scored_items(scored.drop("calls"), output),
        lambda: summary_table.replace_partitions(describe_runs(scored), "run_label"),
        lambda: calls_table.replace_partitions(build_call_ledger(scored), "run_label"),
    )
    return scored


def benchmark_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_label: str = "fresh",
    model: Model | None = None,
    top_k: int = CONTEXT_HITS,
    timeout: float | None = None,
) -> DataFrame:
    """Run the full benchmark, write its reports, and return each item's scores."""
    scored = run_benchmark(
        Tables(spark, folder), output, run_label, model, top_k, timeout
    )
    score_columns = (
        "retrieved_titles",
        "retrieval_recall",
        "guardrail_correct",
        "result_correct",
    )
    return scored.selectExpr(
        "item_id",
        "outcome",
        "retry_count",
        "agent_sql AS sql_text",
        "row_count",
        *score_columns,
    )


def benchmark_call_ledger(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_label: str = "fresh",
    model: Model | None = None,
    top_k: int = CONTEXT_HITS,
    timeout: float | None = None,
) -> DataFrame:
    """Run the full benchmark, write its reports, and return each model call's tokens, cost and latency."""
    calls = build_call_ledger(
        run_benchmark(Tables(spark, folder), output, run_label, model, top_k, timeout)
    )
    return calls.select(
        "item_id",
        "call_no",
        "call_name",
        "input_tokens",
        "output_tokens",
        "cost_usd",
        "elapsed_ms",
    )
