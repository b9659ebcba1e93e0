"""Benchmark items and the dependency chains of multi-turn questions."""

from pyspark.sql import DataFrame, SparkSession

from tallyrail.functions.expressions import named_columns, struct
from tallyrail.operators.ancestors import fold_ancestors
from tallyrail.operators.duplicates import top_n_per_group
from tallyrail.sources.scratch import new_scratch_path
from tallyrail.sources.stored import StoredTable
from tallyrail.sources.tables import Tables

LABELS = "array_compact(coalesce(expected_titles, array()))"
# Holdout set: these items are excluded from model training and used for evaluation.
HELD_OUT = "item_id % 5 = 0"


def get_benchmark_items(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``item_id`` and ``columns`` for each item, deduplicated across runs by keeping the first run label."""
    projected = records.selectExpr("item_id", "run_label", *columns)
    return top_n_per_group(projected, ["item_id"], "run_label", 1).drop(
        "run_label", "rank_no"
    )


def benchmark_publish(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the labelled items as JSON Lines, then read them back and return counts by category."""
    items = get_benchmark_items(
        Tables(spark, folder).landed("eval_records"),
        "category",
        "question",
        "gold_sql",
        "expected_reject",
        "coalesce(expected_titles, array()) AS expected_titles",
        "depends_on",
    )
    return (
        StoredTable(spark, output or new_scratch_path(spark, "benchmark"), "json")
        .replace(items)
        .groupBy("category")
        .agg(
            *named_columns(
                n_items="count(*)",
                n_expected_reject="count_if(expected_reject)",
                n_with_gold="count(gold_sql)",
                n_labelled=f"count_if(size({LABELS}) > 0)",
                n_dependent="count(depends_on)",
            )
        )
    )


def eval_dependency_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Return each logged item's position in its dependency chain and its retrieval query text."""
    return resolve_threads(
        Tables(spark, folder).once(
            "eval_records", "question", "depends_on", "crash_error"
        )
    )


def resolve_threads(records: DataFrame) -> DataFrame:
    """Compute ``root_item_id``, ``depth``, ``history_turns`` and ``retrieval_text`` for deduplicated records.

    An item's parent is an earlier item in the same run. A crashed item propagates history without adding a turn.
    """
    initial_state = struct(
        root="item_id",
        depth="0",
        history_turns="0",
        recent="CAST(array() AS array<string>)",
        question="question",
        is_turn="crash_error IS NULL",
    )
    questions_expr = "older.recent || if(older.is_turn, array(older.question), array()) || value.recent"
    merge_expr = struct(
        root="older.root",
        depth="older.depth + 1 + value.depth",
        history_turns="older.history_turns + int(older.is_turn) + value.history_turns",
        recent=f"reverse(slice(reverse({questions_expr}), 1, 2))",
        question="value.question",
        is_turn="value.is_turn",
    )
    nodes = records.selectExpr(
        "run_label",
        "item_id AS node",
        "if(depends_on < item_id, depends_on, NULL) AS parent",
        f"{initial_state} AS value",
    )
    return fold_ancestors(nodes, ["run_label"], merge_expr).selectExpr(
        "run_label",
        "node AS item_id",
        "value.root AS root_item_id",
        "value.depth",
        "value.history_turns",
        "concat_ws(' ', value.recent, value.question) AS retrieval_text",
    )
