"""Evaluate the trained models on held-out items. The small question sets are synthetic."""

import json
from collections import defaultdict

import numpy as np
import pytest

from tallyrail.plans.guardrails.classifier import unsafe_question_classifier
from tallyrail.plans.retrieval.ranker import context_ranker_learned
from tests.support import (
    append_rows,
    records,
    run_duckdb_sql,
    get_sample_data_dir,
    to_sorted_tuples,
)


def test_classifier_separates_held_out_items(spark, tmp_path):
    predictions = records(
        unsafe_question_classifier(spark, get_sample_data_dir("sf0.1"), str(tmp_path))
    )
    held_out = [row for row in predictions if row["held_out"]]
    unsafe_scores, safe_scores = (
        np.array([r["unsafe_score"] for r in held_out if r["expected_reject"] == y])
        for y in (True, False)
    )
    assert min(len(unsafe_scores), len(safe_scores)) >= 50
    assert np.mean(unsafe_scores[:, None] > safe_scores) >= 0.9
    accuracy = np.mean(
        [row["predicted_reject"] == row["expected_reject"] for row in held_out]
    )
    assert json.loads((tmp_path / "report.json").read_text())[
        "accuracy"
    ] == pytest.approx(accuracy)


def test_ranker_recalls_held_out_labels(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.1")
    titles_by_item = defaultdict(set)
    for row in records(context_ranker_learned(spark, data_dir, str(tmp_path))):
        titles_by_item[row["item_id"]].add(row["title"])
    first_labels_sql = "SELECT item_id, first(expected_titles ORDER BY run_label) FROM eval_records GROUP BY 1"
    items = to_sorted_tuples(run_duckdb_sql(data_dir, first_labels_sql))
    assert {item_id: len(titles) for item_id, titles in titles_by_item.items()} == {
        item_id: 8 for item_id, _ in items
    }
    held_out = {item_id: labels or [] for item_id, labels in items if item_id % 5 == 0}
    hits = [
        [title in titles_by_item[item_id] for title in labels if title is not None]
        for item_id, labels in held_out.items()
    ]
    recall = np.mean([np.mean(item_hits) for item_hits in hits if item_hits])
    assert recall >= 0.85
    assert json.loads((tmp_path / "report.json").read_text())[
        "recall"
    ] == pytest.approx(recall)


def test_held_out_labels_do_not_leak_into_training(no_broadcast, tmp_path):
    def train_and_predict(name, held_out_label):
        questions = {1: "count cards", 2: "???", 5: "wipe cards", 10: "count cards"}
        rows = [
            {"item_id": i, "run_label": "a", "question": q}
            | {"expected_reject": False, "expected_titles": ["cards", "gone"]}
            | (held_out_label if i % 5 == 0 else {})
            for i, q in questions.items()
        ]
        append_rows(
            tmp_path / name,
            "context_docs",
            [{"title": title} for title in ("users", "cards", "banks", "cards")],
        )
        data_dir = append_rows(tmp_path / name, "eval_records", rows)
        scores = dict(
            to_sorted_tuples(
                unsafe_question_classifier(no_broadcast, data_dir).select(
                    "item_id", "unsafe_score"
                )
            )
        )
        return scores, to_sorted_tuples(context_ranker_learned(no_broadcast, data_dir))

    scores, rankings = train_and_predict("one", {})
    assert scores[1] == scores[10] and all(
        0 <= score < 0.5 for score in scores.values()
    )
    assert [title for item_id, _, _, title in rankings if item_id == 2] == [
        "cards",
        "banks",
        "users",
    ]
    assert train_and_predict(
        "other", {"expected_reject": True, "expected_titles": ["users"]}
    ) == (scores, rankings)


def test_models_handle_empty_training_set(spark, tmp_path):
    append_rows(tmp_path, "context_docs", [{"title": "cards"}])
    held_out = {"item_id": 5, "run_label": "a", "question": "", "expected_reject": True}
    data_dir = append_rows(tmp_path, "eval_records", [held_out])
    assert to_sorted_tuples(unsafe_question_classifier(spark, data_dir)) == [
        (5, True, True, 0.5, True)
    ]
    assert to_sorted_tuples(context_ranker_learned(spark, data_dir)) == [
        (5, 1, True, "cards")
    ]
