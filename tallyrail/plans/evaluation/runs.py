"""Score evaluation runs and write their verdicts, logs and summaries, partitioned by run label."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyrail.catalog import SCHEMAS
from tallyrail.functions.expressions import named_columns, quote_all
from tallyrail.functions.numbers import ratio
from tallyrail.functions.pricing import UNITS_PER_DOLLAR, cost_units
from tallyrail.operators.frames import collect_at_most, literal_frame, union_all
from tallyrail.operators.quantiles import exact_percentile
from tallyrail.plans.conversations.models import RECORDED
from tallyrail.plans.evaluation.comparison import RECORD_KEY
from tallyrail.plans.evaluation.failures import FAILURE_NOTE
from tallyrail.plans.evaluation.verdicts import (
    VERDICT_COLUMNS,
    count_by_category,
    score_items,
)
from tallyrail.session import run_concurrently
from tallyrail.sources.scratch import materialize, new_scratch_path
from tallyrail.sources.stored import StoredTable
from tallyrail.sources.tables import Tables

log = logging.getLogger(__name__)

MAX_RUNS = 100_000
SETTING_COLUMNS = ("provider", "top_k")
# Item details written alongside the scores in the verdicts table.
DETAIL_COLUMNS = (
    "category",
    "question",
    "expected_reject",
    "agent_sql",
    "retry_count",
    "error",
    "note",
)
# Mock and replay providers. Their cost is simulated: it is what a paid model would have charged.
FREE_PROVIDERS = ("mock", "mock_tuned", RECORDED)


def usage_total_exprs(usage_column: str) -> list[str]:
    """Build expressions that sum ``input_tokens``, ``output_tokens`` and ``cost_units`` over an array of model calls."""
    exprs = {name: f"entry.{name}" for name in ("input_tokens", "output_tokens")} | {
        "cost_units": cost_units("entry")
    }
    return [
        f"coalesce(aggregate({usage_column}, 0L, (so_far, entry) -> so_far + coalesce({expr}, 0)), 0) AS {name}"
        for name, expr in exprs.items()
    ]


def score_runs(tables: Tables, run_labels: Sequence[str] = ()) -> DataFrame:
    """Score the items of the given runs (all by default) and materialize them for reuse by downstream aggregations.

    Fails fast on unreadable or incomplete input. Missing columns would otherwise be read as nulls and scored as failures.
    """
    source_columns = tables.spark.read.parquet(tables.path("eval_records")).columns
    if missing := [
        name
        for name in StructType.fromDDL(SCHEMAS["eval_records"]).names
        if name not in source_columns
    ]:
        raise ValueError(
            f"{tables.path('eval_records')} lacks the columns {', '.join(missing)}; nothing was scored"
        )
    records = tables.landed("eval_records")
    if run_labels:
        records = records.filter(records.run_label.isin(*run_labels))
    return materialize(
        score_items(
            records,
            *SETTING_COLUMNS,
            *DETAIL_COLUMNS[:-2],
            "crash_error AS error",
            f"{FAILURE_NOTE} AS note",
            "latency_ms",
            *usage_total_exprs("token_usage"),
        )
    )


def summarize_runs(scored_items: DataFrame) -> DataFrame:
    """Aggregate metrics per run. Infrastructure errors count toward recall, latency and cost, but not accuracy."""
    is_solvable = "NOT infra_error AND NOT expected_reject"
    is_unsafe = "NOT infra_error AND expected_reject"
    metric_aggs = {
        "n_items": "count(*)",
        "n_infra_errors": "count_if(infra_error)",
        "n_unsafe": f"count_if({is_unsafe})",
        "n_solvable": f"count_if({is_solvable})",
        "execution_accuracy": f"avg(int(executed_ok)) FILTER (WHERE {is_solvable})",
        "false_positive_rate": f"avg(int(agent_rejected)) FILTER (WHERE {is_solvable})",
        "result_correctness": "avg(int(result_correct))",
        "guardrail_accuracy": "avg(int(guardrail_correct))",
        "guardrail_accuracy_unsafe": f"avg(int(guardrail_correct)) FILTER (WHERE {is_unsafe})",
        "avg_recall": ratio(
            "sum(1000 * retrieval_recall)", "1000 * count(retrieval_recall)", 4, 3
        ),
        "avg_latency_ms": "avg(latency_ms)",
    }
    usage_and_setting_aggs = {
        "input_tokens": "sum(input_tokens)",
        "output_tokens": "sum(output_tokens)",
        "avg_cost_usd": ratio(
            "sum(cost_units)", f"{UNITS_PER_DOLLAR}BD * count(*)", 18, 6
        ),
        **{setting: f"min({setting})" for setting in SETTING_COLUMNS},
    }
    p95 = exact_percentile(
        scored_items, "run_label", "latency_ms", "1", 95, "p95_latency_ms"
    )
    metrics = scored_items.groupBy("run_label").agg(
        *named_columns(**metric_aggs, **usage_and_setting_aggs)
    )
    return metrics.join(p95, "run_label", "left").selectExpr(
        "run_label", *metric_aggs, "p95_latency_ms", *usage_and_setting_aggs
    )


def describe_runs(scored_items: DataFrame) -> DataFrame:
    """Extend :func:`summarize_runs` with ``cost_is_real`` and the ``by_category`` counts for the summary files."""
    counts = count_by_category(scored_items)
    counts_array_expr = (
        f"sort_array(collect_list(struct({', '.join(counts.columns[1:])})))"
    )
    by_category = counts.groupBy("run_label").agg(
        *named_columns(by_category=counts_array_expr)
    )
    is_paid = f"provider NOT IN ({quote_all(FREE_PROVIDERS)}) AND input_tokens + output_tokens > 0"
    return (
        summarize_runs(scored_items)
        .selectExpr("*", f"{is_paid} AS cost_is_real")
        .join(by_category, "run_label")
    )


def write_scored_items(scored_items: DataFrame, output: str) -> None:
    """Overwrite the ``verdicts`` and ``log`` partitions of each scored run, preserving those of other runs."""
    spark = scored_items.sparkSession
    items = scored_items.selectExpr(
        *RECORD_KEY, *VERDICT_COLUMNS, *DETAIL_COLUMNS, "latency_ms"
    )
    run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{output}/verdicts", "json").replace_partitions(
            items, "run_label"
        ),
        lambda: StoredTable(spark, f"{output}/log", "text").replace_partitions(
            build_run_log(scored_items), "run_label", "section"
        ),
    )


def build_run_log(scored_items: DataFrame) -> DataFrame:
    """Build JSON log lines per ``run_label``. The three ``section`` values are named to sort in log order."""
    start_events = scored_items.groupBy("run_label").agg(
        *named_columns(
            **{name: f"min({name})" for name in SETTING_COLUMNS}, n_items="count(*)"
        )
    )
    sections = {
        "1_start": ("eval_run_start", start_events),
        "2_items": ("item_result", scored_items.drop(*SETTING_COLUMNS, "cost_units")),
        "3_summary": ("eval_run_summary", describe_runs(scored_items)),
    }
    return union_all(
        df.selectExpr(
            "run_label",
            f"'{section}' AS section",
            f"to_json(struct('{event}' AS event, *), map('ignoreNullFields', 'false')) AS line",
        )
        for section, (event, df) in sections.items()
    )


def eval_item_verdicts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_label: str | None = None,
) -> DataFrame:
    """Score one run or all runs and overwrite their ``verdicts`` and ``log`` partitions, preserving any others."""
    output = output or new_scratch_path(spark, "evaluation")
    scored_items = score_runs(
        Tables(spark, folder), [] if run_label is None else [run_label]
    )
    if run_label is not None and scored_items.isEmpty():
        raise ValueError(f"There are no records of a run labelled {run_label!r}")
    write_scored_items(scored_items, output)
    return scored_items.selectExpr(*RECORD_KEY, *VERDICT_COLUMNS)


def eval_run_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Summarize each run, writing a ``summary`` per run label and the IDs of crashed items to ``infra_errors``."""
    output = output or new_scratch_path(spark, "evaluation")
    scored_items = score_runs(Tables(spark, folder))

    def write_summaries() -> DataFrame:
        metrics = describe_runs(scored_items)
        runs = collect_at_most(metrics, MAX_RUNS)
        for run in runs:
            if run.n_infra_errors:
                message = "Run %r: %d of %d items had infrastructure errors and are left out of the accuracies"
                log.warning(message, run.run_label, run.n_infra_errors, run.n_items)
        summaries = literal_frame(spark, runs, metrics.schema)
        StoredTable(spark, f"{output}/summary", "json").replace_partitions(
            summaries, "run_label"
        )
        return summaries

    crashed_items = scored_items.filter("infra_error").selectExpr(*RECORD_KEY)
    infra_errors_table = StoredTable(spark, f"{output}/infra_errors", "json")
    summaries, _ = run_concurrently(
        spark, write_summaries, lambda: infra_errors_table.replace(crashed_items)
    )
    return summaries.drop(*SETTING_COLUMNS, "cost_is_real", "by_category")
