"""Call, error and latency metrics per assistant node. ``node`` has low cardinality, so each group is very large."""

from pyspark.sql import DataFrame, SparkSession

from tallyrail.functions.expressions import named_columns
from tallyrail.operators.quantiles import exact_percentile
from tallyrail.plans.traces.events import trace_events
from tallyrail.sources.scratch import materialize
from tallyrail.sources.tables import Tables

EVENT_COUNTS = {
    "n_started": "node_start",
    "n_ended": "node_end",
    "n_errors": "node_error",
}
# The relative rank error of an estimate is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def trace_node_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count starts, ends and errors per node, and compute its mean, exact p95 and maximum latency."""
    events = trace_events(Tables(spark, folder))
    histogram = materialize(
        events.groupBy("node", "event", "latency_ms").agg(*named_columns(n="count(*)"))
    )
    node_stats = histogram.groupBy("node").agg(
        *named_columns(
            **{
                name: f"sum(if(event = '{kind}', n, 0))"
                for name, kind in EVENT_COUNTS.items()
            },
            mean_ms="sum(n * latency_ms) / sum(n) FILTER (WHERE latency_ms IS NOT NULL)",
            max_ms="max(latency_ms)",
        )
    )
    p95 = exact_percentile(histogram, "node", "latency_ms", "n", 95, "p95_ms")
    return node_stats.join(p95, "node", "left").selectExpr(
        "node", *EVENT_COUNTS, "mean_ms", "p95_ms", "max_ms"
    )


def approx_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency per node in a single pass, using mergeable quantile sketches."""
    return (
        trace_events(Tables(spark, folder))
        .filter("latency_ms IS NOT NULL")
        .groupBy("node")
        .agg(
            *named_columns(
                n_latencies="count(*)",
                at=f"percentile_approx(latency_ms, array(0.5, 0.95, 0.99), {PERCENTILE_ACCURACY})",
            )
        )
        .selectExpr(
            "node",
            "n_latencies",
            "at[0] AS p50_ms",
            "at[1] AS p95_ms",
            "at[2] AS p99_ms",
        )
    )
