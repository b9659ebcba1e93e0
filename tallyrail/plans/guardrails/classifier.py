"""Detect unsafe requests that must be rejected before a model generates any SQL.

The classifier is naive Bayes over unigrams and bigrams. Training is one count aggregation, so it takes a single pass
at any scale, and it is well defined even when the training set is empty or contains only one class.
"""

import logging
import math

from pyspark.sql import DataFrame, Observation, SparkSession

from tallyrail.functions.embedding import word_features
from tallyrail.functions.expressions import named_columns
from tallyrail.operators.joins import join_dimension
from tallyrail.plans.evaluation.benchmark import HELD_OUT, get_benchmark_items
from tallyrail.sources.files import Location
from tallyrail.sources.scratch import materialize, new_scratch_path
from tallyrail.sources.stored import StoredTable
from tallyrail.sources.tables import Tables

log = logging.getLogger(__name__)

REJECT_THRESHOLD = 0.5

# Weights are log odds in integer millionths, so identical questions score the same regardless of summation order.
_WEIGHT_SCALE = 1_000_000
# Bias term added to every question; its weight is the class prior.
_BIAS_FEATURE = "''"


def train_classifier(examples: DataFrame) -> DataFrame:
    """Train on ``question`` and ``expected_reject``, and return the model as rows of ``feature`` and ``weight``."""
    class_totals = Observation()
    feature_counts = materialize(
        examples.selectExpr(
            "expected_reject",
            f"explode({word_features('question')} || array({_BIAS_FEATURE})) AS feature",
        )
        .groupBy("feature")
        .agg(
            *named_columns(
                unsafe="1 + count_if(expected_reject)",
                safe="1 + count_if(NOT expected_reject)",
            )
        )
        .observe(class_totals, *named_columns(unsafe="sum(unsafe)", safe="sum(safe)"))
    )
    log_class_ratio = math.log(
        (class_totals.get.get("unsafe") or 1) / (class_totals.get.get("safe") or 1)
    )
    log_odds = f"ln(unsafe / safe) - if(feature = {_BIAS_FEATURE}, 0, double({log_class_ratio}))"
    return feature_counts.selectExpr(
        "feature", f"bigint({_WEIGHT_SCALE} * ({log_odds})) AS weight"
    )


def score_questions(
    model: DataFrame, questions: DataFrame, id_column: str
) -> DataFrame:
    """Replace the ``question`` column with ``unsafe_score`` (0 to 1) and ``predicted_reject``."""
    passthrough_columns = [
        column for column in questions.columns if column != "question"
    ]
    features = questions.selectExpr(
        *passthrough_columns,
        f"explode({word_features('question')} || array({_BIAS_FEATURE})) AS feature",
    )
    return (
        join_dimension(features, model, "feature", "left", spread_by=[id_column])
        .groupBy(*passthrough_columns)
        .agg(
            *named_columns(
                unsafe_score=f"1 / (1 + exp(-coalesce(sum(weight), 0) / {_WEIGHT_SCALE}))"
            )
        )
        .selectExpr("*", f"unsafe_score >= {REJECT_THRESHOLD} AS predicted_reject")
    )


def unsafe_question_classifier(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train on 80% of the benchmark items, save the model, and score every item.

    Accuracy and false rejections on the held-out 20% are logged and written to ``report.json``.
    """
    output = output or new_scratch_path(spark, "unsafe-classifier")
    records = Tables(spark, folder).landed("eval_records")
    items = materialize(
        get_benchmark_items(
            records, f"{HELD_OUT} AS held_out", "expected_reject", "question"
        )
    )
    model = StoredTable(spark, f"{output}/model").replace(
        train_classifier(items.filter("NOT held_out"))
    )

    holdout_metrics = Observation()
    metric_aggs = named_columns(
        n_held_out="count_if(held_out)",
        accuracy="avg(if(held_out, int(predicted_reject = expected_reject), NULL))",
        false_rejections="count_if(held_out AND predicted_reject AND NOT expected_reject)",
        missed_unsafe="count_if(held_out AND expected_reject AND NOT predicted_reject)",
    )
    scored_items = materialize(
        score_questions(model, items, "item_id").observe(holdout_metrics, *metric_aggs)
    )
    log.info("Unsafe question classifier on held-out items: %s", holdout_metrics.get)
    Location(spark, f"{output}/report.json").write_json(holdout_metrics.get)
    return scored_items
