"""Train a context document ranker from the benchmark's relevance labels.

Each unigram and bigram of a question contributes a weight (``vote``) to the titles it was labelled with. The weight is
the squared fraction of the feature's training questions that have the title, so discriminative features outweigh stop
words. Training takes two count aggregations and ranking takes a join: only titles with a matching feature are scored,
plus the most frequent titles as a fallback to pad the results.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyrail.functions.embedding import word_features
from tallyrail.functions.expressions import named_columns, collect_ordered_list
from tallyrail.operators.duplicates import top_n_per_group
from tallyrail.operators.joins import join_dimension
from tallyrail.plans.evaluation.benchmark import HELD_OUT, LABELS, get_benchmark_items
from tallyrail.plans.retrieval.context import CONTEXT_HITS
from tallyrail.sources.files import Location
from tallyrail.sources.scratch import materialize, new_scratch_path
from tallyrail.sources.stored import StoredTable
from tallyrail.sources.tables import Tables

log = logging.getLogger(__name__)

# Weights are scaled to integers so that scores don't depend on summation order.
_VOTE_SCALE = 1_000_000_000
# Added to every question to supply the fallback titles. Its weights are too small to affect the ranking otherwise.
_BIAS_FEATURE = "''"


def train_ranker(
    examples: DataFrame, titles: DataFrame, k: int = CONTEXT_HITS
) -> DataFrame:
    """Train on rows of ``question`` and ``labels``; return the model as rows of ``feature``, ``title`` and ``vote``."""
    titles = titles.select("title").distinct()
    # Append a null title to get each feature's total example count from the same aggregation.
    counts = (
        examples.filter("size(labels) > 0")
        .groupBy("question", "labels")
        .agg(*named_columns(n="count(*)"))
        .selectExpr(
            "n",
            "labels",
            f"explode({word_features('question')} || array({_BIAS_FEATURE})) AS feature",
        )
        .selectExpr(
            "n", "feature", "explode(array_distinct(labels) || array(NULL)) AS title"
        )
        .groupBy("feature", "title")
        .agg(*named_columns(n="sum(n)"))
    )
    shares = materialize(
        counts.selectExpr(
            "feature", "title", "n / (1 + max(n) OVER (PARTITION BY feature)) AS share"
        )
    )
    weights = join_dimension(
        shares.filter(f"feature != {_BIAS_FEATURE}"),
        titles,
        "title",
        "left_semi",
        spread_by=["feature"],
    )
    order_by = "share DESC NULLS LAST, title"
    fallback_titles = (
        titles.join(shares.filter(f"feature = {_BIAS_FEATURE}"), "title", "left")
        .orderBy(["share", "title"], ascending=[False, True])
        .limit(k)
        .selectExpr(
            _BIAS_FEATURE,
            "title",
            f"bigint({k} - row_number() OVER (ORDER BY {order_by}))",
        )
    )
    return weights.selectExpr(
        "feature", "title", f"bigint({_VOTE_SCALE} * share * share) AS vote"
    ).union(fallback_titles)


def rank_titles(
    model: DataFrame, questions: DataFrame, k: int = CONTEXT_HITS
) -> DataFrame:
    """Return the top ``k`` ``titles`` for each distinct ``question``. Use the ``k`` the model was trained with."""
    features = (
        questions.select("question")
        .distinct()
        .selectExpr(
            "question",
            f"explode({word_features('question')} || array({_BIAS_FEATURE})) AS feature",
        )
    )
    weights_by_feature = model.groupBy("feature").agg(
        *named_columns(votes="collect_list(struct(title, vote))")
    )
    scores = (
        join_dimension(features, weights_by_feature, "feature", spread_by=["question"])
        .selectExpr("question", "inline(votes)")
        .groupBy("question", "title")
        .agg(*named_columns(score="sum(vote)"))
    )
    top_titles = top_n_per_group(scores, ["question"], "score DESC, title", k)
    return top_titles.groupBy("question").agg(
        *named_columns(titles=collect_ordered_list("title", "rank_no"))
    )


def context_ranker_learned(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train on 80% of the items, save the model, and return the top eight titles for every item.

    Recall on the held-out 20% is logged and written to ``report.json``.
    """
    tables = Tables(spark, folder)
    output = output or new_scratch_path(spark, "context-ranker")
    items = get_benchmark_items(
        tables.landed("eval_records"),
        "question",
        f"{LABELS} AS labels",
        f"{HELD_OUT} AS held_out",
    )
    items = materialize(items)
    model = train_ranker(items.filter("NOT held_out"), tables.landed("context_docs"))
    predictions = rank_titles(
        StoredTable(spark, f"{output}/model").replace(model), items
    )
    ranked = join_dimension(
        items, materialize(predictions), "question", spread_by=["item_id"]
    )

    recall = (
        "size(filter(labels, label -> array_contains(titles, label))) / size(labels)"
    )
    report = ranked.filter("held_out AND size(labels) > 0").agg(
        *named_columns(n_held_out="count(*)", recall=f"avg({recall})")
    )
    metrics = report.first().asDict()
    log.info("Context ranker on held-out items: %s", metrics)
    Location(spark, f"{output}/report.json").write_json(metrics)
    return ranked.selectExpr(
        "item_id", "held_out", "posexplode(titles) AS (place, title)"
    ).selectExpr("item_id", "place + 1 AS rank_no", "held_out", "title")
