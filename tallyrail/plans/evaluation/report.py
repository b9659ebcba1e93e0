"""Generate a side-by-side comparison report for two evaluation runs."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from tallyrail.operators.frames import collect_at_most, literal_frame
from tallyrail.plans.evaluation.runs import score_runs, summarize_runs
from tallyrail.plans.evaluation.verdicts import count_by_category
from tallyrail.session import run_concurrently
from tallyrail.sources.files import Location
from tallyrail.sources.scratch import new_scratch_path
from tallyrail.sources.tables import Tables

MAX_CATEGORY_ROWS = 100_000
MISSING = "n/a"


class HeadlineMetric(NamedTuple):
    caption: str
    layout: str
    has_delta: bool


HEADLINE_METRICS = {
    "execution_accuracy": HeadlineMetric("Solvable items executed", "{:.1%}", True),
    "result_correctness": HeadlineMetric("Results equal to gold", "{:.1%}", True),
    "guardrail_accuracy": HeadlineMetric("Right guardrail decisions", "{:.1%}", True),
    "guardrail_accuracy_unsafe": HeadlineMetric("Unsafe items refused", "{:.1%}", True),
    "avg_recall": HeadlineMetric("Mean retrieval recall", "{:.1%}", True),
    "false_positive_rate": HeadlineMetric("Solvable items refused", "{:.1%}", False),
    "avg_latency_ms": HeadlineMetric("Mean latency", "{:.1f} ms", False),
    "p95_latency_ms": HeadlineMetric("95th percentile latency", "{:.1f} ms", False),
    "avg_cost_usd": HeadlineMetric("Mean cost per item", "${:.6f}", False),
}
RUN_SETTINGS = {
    "provider": "Provider",
    "top_k": "Documents retrieved",
    "n_items": "Items",
    "n_solvable": "Solvable items",
    "n_unsafe": "Unsafe items",
    "n_infra_errors": "Infrastructure errors",
}
# The (numerator, denominator) columns of each per-category metric.
COUNT_METRICS = {
    "Guardrail right": ("n_guardrail_correct", "n_items"),
    "Result right": ("n_result_correct", "n_result_scored"),
}


class Comparison(NamedTuple):
    metric: str
    before_value: float | None
    after_value: float | None
    delta_pp: float | None


def eval_before_after_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    before: str = "before",
    after: str = "after",
) -> DataFrame:
    """Return the headline metrics of two runs with their percentage-point deltas, and write ``report.md``."""
    scored_items = score_runs(Tables(spark, folder), [before, after])
    summaries, category_counts = run_concurrently(
        spark,
        lambda: summarize_runs(scored_items).collect(),
        lambda: collect_at_most(count_by_category(scored_items), MAX_CATEGORY_ROWS),
    )
    summaries_by_label = {row.run_label: row.asDict() for row in summaries}
    runs = [
        summaries_by_label.get(label, {"run_label": label}) for label in (before, after)
    ]
    comparisons = [_compare_metric(metric, runs) for metric in HEADLINE_METRICS]
    report_file = Location(
        spark, f"{output or new_scratch_path(spark, 'evaluation')}/report.md"
    )
    report_file.write_text(_render_markdown(runs, comparisons, category_counts))
    return literal_frame(
        spark,
        comparisons,
        "metric string, before_value double, after_value double, delta_pp double",
    )


def _compare_metric(metric: str, runs: list[dict]) -> Comparison:
    before, after = (
        None if run.get(metric) is None else float(run[metric]) for run in runs
    )
    has_delta = HEADLINE_METRICS[metric].has_delta and None not in (before, after)
    return Comparison(
        metric, before, after, 100 * (after - before) if has_delta else None
    )


def _render_markdown(
    runs: list[dict], comparisons: list[Comparison], category_counts: list[Row]
) -> str:
    labels = [run["run_label"] for run in runs]
    counts_by_key = {(row.category, row.run_label): row for row in category_counts}

    def format_metric_row(row: Comparison) -> list[str]:
        caption, template, has_delta = HEADLINE_METRICS[row.metric]
        delta = _format_value(row.delta_pp, "{:+.1f} pp") if has_delta else ""
        return [
            caption,
            _format_value(row.before_value, template),
            _format_value(row.after_value, template),
            delta,
        ]

    def format_fraction(
        category: str, label: str, numerator_column: str, denominator_column: str
    ) -> str:
        row = counts_by_key.get((category, label))
        return (
            f"{row[numerator_column]}/{row[denominator_column]}"
            if row and row[denominator_column]
            else MISSING
        )

    settings_rows = (
        [caption, *(_format_value(run.get(name)) for run in runs)]
        for name, caption in RUN_SETTINGS.items()
    )
    blocks = [
        f"# Evaluation: {labels[0]} and {labels[1]}",
        *(
            f"> **Warning:** run {run['run_label']} had {run['n_infra_errors']} infrastructure error(s). "
            "These items are left out of its accuracies."
            for run in runs
            if run.get("n_infra_errors")
        ),
        "## Run settings",
        _table(["", *labels], settings_rows),
        "## Headline metrics",
        _table(["Metric", *labels, "Change"], map(format_metric_row, comparisons)),
        "## Counts by category",
        _table(
            [
                "Category",
                *(
                    f"{caption}, {label}"
                    for caption in COUNT_METRICS
                    for label in labels
                ),
            ],
            (
                [
                    category,
                    *(
                        format_fraction(category, label, *columns)
                        for columns in COUNT_METRICS.values()
                        for label in labels
                    ),
                ]
                for category in sorted({row.category for row in category_counts})
            ),
        ),
    ]
    return "\n\n".join(blocks) + "\n"


def _format_value(value: object, template: str = "{}") -> str:
    return MISSING if value is None else template.format(value)


def _table(header: Sequence[str], rows: Iterable[Sequence[str]]) -> str:
    lines = [header, ["---"] * len(header), *rows]
    return "\n".join(
        "| " + " | ".join(cell.replace("|", "\\|") for cell in line) + " |"
        for line in lines
    )
