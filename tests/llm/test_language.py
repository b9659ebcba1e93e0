import random
import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyrail.llm import queries
from tallyrail.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tallyrail.operators.frames import literal_frame
from tests.llm.corpus import (
    SCHEMA,
    SYLLABLES,
    documents,
    kept_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    append_rows,
    records,
    run_duckdb_sql,
    get_sample_data_dir,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(14)
    rows = [
        (0, generate_text(rng, rng.randint(5, 80), lang), lang, None)
        for lang in [*SYLLABLES, "aa", "aa"] * 60
    ]
    invalid_rows = [
        (None, None, "zz", None),
        (1, "123", "zz", None),
        (2, "no label", None, None),
    ]
    return literal_frame(spark, rows + rows[:1] * 200 + invalid_rows, SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, max_rows=150)


def test_identifies_unseen_documents_using_full_text(spark, model):
    rng = random.Random(15)
    langs = list(SYLLABLES) * 30
    texts = [generate_text(rng, 12, lang).upper() for lang in langs] + [
        f"{generate_text(rng, 8000)} {generate_text(rng, 60_000, 'cc')}"
    ]
    predictions = records(identify_languages(documents(spark, texts), model))
    assert model.languages == ["aa", "bb", "cc"]
    assert [row["lang_pred"] for row in predictions] == [*langs, "cc"]
    assert not any(row["rejected"] for row in predictions)


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    texts = [
        None,
        "",
        " 12 ?! 😀",
        "́",
        "中文没有空格的句子",
        "ουδέν κακόν αμιγές καλού",
        "kalo minu",
        "kalo minu",
    ]
    docs = with_clashing_columns(documents(spark, texts)).withColumn(
        "score", lit("mine")
    )
    predictions = records(identify_languages(docs, model))
    assert [(row["lang_pred"], row["score"]) for row in predictions[:4]] == [
        ("und", 0.0)
    ] * 4
    assert all(row["lang_pred"] in SYLLABLES for row in predictions[4:])
    assert [row["rejected"] for row in predictions] == [True] * 6 + [False] * 2

    accepted = records(drop_unidentified(docs, model))
    assert [(row["doc_id"], row["score"]) for row in accepted] == [
        (6, "mine"),
        (7, "mine"),
    ]
    assert all(map(kept_clashing_columns, predictions + accepted))


@pytest.mark.parametrize("known", [["aa"], ["aa", "bb"]])
def test_model_trained_on_few_languages_rejects_others(spark, labelled, known):
    rng = random.Random(17)
    subset_model = train_language_model(
        labelled.filter(col("lang").isin(known)), max_rows=100
    )
    texts = [generate_text(rng, 30, lang) for lang in (*known, "cc")] + [
        "中文没有空格的句子",
        "ουδέν κακόν αμιγές καλού",
    ]
    predictions = records(identify_languages(documents(spark, texts), subset_model))
    assert [row["rejected"] for row in predictions] == [False] * len(known) + [True] * 3


def test_scores_match_reference_mean_pooling_and_softmax(spark, model):
    def hash_to_bucket(ngram):
        hash_value = ord(ngram[0]) * 0x9E3779B1 % 2**32
        for char in ngram[1:]:
            hash_value = (
                ((hash_value ^ hash_value >> 15) + ord(char) + 1) * 0x9E3779B1 % 2**32
            )
        return hash_value >> 14

    texts = [
        "Ka",
        "kalo, 12 STRÜR жи!",
        generate_text(random.Random(18), 9000) + " und",
    ]
    for text, prediction in zip(
        texts, records(identify_languages(documents(spark, texts), model))
    ):
        words = [f"\0{word}\0" for word in re.findall(r"[^\W\d_]+", text.lower())]
        ngrams = [
            word[i : i + n]
            for word in words
            for n in (1, 2, 3, 4)
            for i in range(len(word) - n + 1)
        ]
        vectors = model.embeddings[
            [hash_to_bucket(ngram) for ngram in ngrams if ngram != "\0"]
        ].astype(float)
        exp_logits = np.exp(
            vectors.mean(axis=0)
            @ model.weights
            * model.sharpness
            * len(vectors)
            / (len(vectors) + model.doubt)
        )
        assert prediction["lang_pred"] == model.languages[exp_logits.argmax()]
        assert prediction["score"] == pytest.approx(
            exp_logits.max() / exp_logits.sum(), abs=1e-4
        )


def test_tie_resolves_to_first_language(spark, model):
    zero_weight_model = replace(model, weights=0 * model.weights)
    assert identify_languages(documents(spark, ["жидо"]), zero_weight_model).first()[
        -3:
    ] == ("aa", pytest.approx(1 / 3), True)


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.001")
    baseline = to_sorted_tuples(queries.document_languages(spark, data_dir))
    held_out_ids = tuple(doc_id for doc_id, is_held_out, *_ in baseline if is_held_out)
    relabelled = run_duckdb_sql(
        data_dir,
        f"SELECT * REPLACE (if(doc_id IN {held_out_ids}, 'zz', lang) AS lang) FROM documents",
    )
    assert (
        to_sorted_tuples(
            queries.document_languages(
                spark, append_rows(tmp_path, "documents", relabelled)
            )
        )
        == baseline
    )


def test_training_is_independent_of_row_order(labelled, model):
    retrained = train_language_model(labelled.repartition(3, "text"), max_rows=150)
    assert (
        np.array_equal(retrained.embeddings, model.embeddings)
        and retrained.sharpness == model.sharpness
    )


def test_held_out_accuracy_and_calibration(spark):
    docs = queries.read_table(spark, get_sample_data_dir("sf0.01"), "documents")
    fitted_model = queries.fit_language_model(docs)
    held_out = docs.filter(queries.is_held_out())

    def compute_accuracy_and_mean_score(df):
        predictions = identify_languages(df, fitted_model).filter("lang_pred != 'und'")
        return predictions.selectExpr(
            "avg(int(lang_pred = lang))", "avg(score)"
        ).first()

    assert compute_accuracy_and_mean_score(held_out)[0] > 0.97
    accuracy, mean_score = compute_accuracy_and_mean_score(
        held_out.selectExpr("lang", "explode(slice(split(text, ' '), 1, 20)) AS text")
    )
    assert mean_score == pytest.approx(accuracy, abs=0.05)


def test_model_trained_without_labels_rejects_all_texts(spark):
    empty_model = train_language_model(documents(spark, []))
    assert identify_languages(documents(spark, ["kalo"]), empty_model).first()[-3:] == (
        "und",
        0.0,
        True,
    )
    assert records(identify_languages(documents(spark, []), empty_model)) == []
