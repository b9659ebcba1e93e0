"""Evaluate retrieval against the benchmark's relevance labels."""

from pyspark.sql import DataFrame, SparkSession

from tallyrail.functions.expressions import named_columns, collect_ordered_list
from tallyrail.functions.numbers import ratio
from tallyrail.operators.joins import join_dimension
from tallyrail.plans.evaluation.benchmark import LABELS, get_benchmark_items
from tallyrail.plans.evaluation.verdicts import recall_thousandths
from tallyrail.plans.retrieval.context import CONTEXT_HITS, ContextIndex
from tallyrail.sources.tables import Tables


def retrieval_recall_by_k(
    spark: SparkSession, folder: str, max_k: int = CONTEXT_HITS
) -> DataFrame:
    """Compute mean recall@k for each k up to ``max_k``, to help choose how many documents to retrieve."""
    tables = Tables(spark, folder)
    records = tables.landed("eval_records")
    items = get_benchmark_items(records, "question", f"{LABELS} AS labels").filter(
        "size(labels) > 0"
    )
    # Items can share a question, so deduplicate the questions before searching.
    retrieved = (
        ContextIndex.of(tables.landed("context_docs"))
        .search(records.select("question").distinct(), "question", "question", max_k)
        .groupBy("question")
        .agg(*named_columns(titles=collect_ordered_list("title", "rank_no")))
    )
    item_counts = items.groupBy("question", "labels").agg(*named_columns(n="count(*)"))
    k_values = range(1, max_k + 1)
    recall_sums = {
        f"at_{k}": f"sum(n * ({recall_thousandths('labels', f'slice(titles, 1, {k})')}))"
        for k in k_values
    }
    return (
        join_dimension(item_counts, retrieved, "question", "left", spread_by=["labels"])
        .agg(*named_columns(n_items="coalesce(sum(n), 0)", **recall_sums))
        .selectExpr(
            "n_items",
            f"stack({max_k}, {', '.join(f'{k}, at_{k}' for k in k_values)}) AS (top_k, thousandths)",
        )
        .selectExpr(
            "top_k",
            "n_items",
            f"{ratio('thousandths', '1000 * n_items', 4, 3)} AS mean_recall",
        )
    )


def context_label_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Count retrieval misses per run and expected title, and flag whether the title is still in the corpus."""
    tables = Tables(spark, folder)
    records = tables.once(
        "eval_records",
        f"array_distinct({LABELS}) AS labels",
        "array_intersect(expected_titles, coalesce(retrieved_titles, array())) AS found",
    )
    corpus_titles = (
        tables.landed("context_docs")
        .selectExpr("title", "true AS in_corpus")
        .distinct()
    )
    return (
        records.selectExpr("run_label", "found", "explode(labels) AS title")
        .groupBy("run_label", "title")
        .agg(
            *named_columns(
                n_expected="count(*)",
                n_missed="count_if(NOT array_contains(array_compact(found), title))",
            )
        )
        .join(corpus_titles, "title", "left")
        .selectExpr(
            "run_label",
            "title",
            "n_expected",
            "n_missed",
            "in_corpus IS NOT NULL AS in_corpus",
        )
    )
