"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

The model is trained with stochastic gradient descent on a bounded sample (based on Joulin et al., "Bag of Tricks for
Efficient Text Classification", 2016). Its probabilities are calibrated on a held-out part of the sample, so documents
can be rejected by a confidence threshold. Because a softmax can only choose among the training languages, a document
is also rejected if too many of its subwords were never seen in training.
"""

import io
import logging
import sys
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallyrail.llm.columns import add_struct_fields, column, null_to_empty
from tallyrail.llm.workers import (
    cache_per_worker,
    release_memory,
    configure_arrow_batch_size,
)
from tallyrail.operators.frames import collect_at_most, literal_frame

log = logging.getLogger(__name__)

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 4000
# Below this, a prediction is more likely wrong than right. A clean text that quotes another language stays above it.
MIN_CONFIDENCE = 0.5
MAX_LANGUAGES = 1000

_BUCKET_BITS = 18
_DIMENSIONS = 16
_MAX_SUBWORD_LENGTH = 4
_EPOCHS = 3
_LEARNING_RATE = 0.1
_CALIBRATION_FOLDS = 5
# Lengths, in words, of the excerpts added for each sampled text so that the model handles very short documents.
_EXCERPT_WORDS = (1, 3, 10)
_CHARACTERS_PER_PASS = 1 << 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class TrainingExample(NamedTuple):
    """A text's subword counts, as encoded by :func:`_count_subwords`, and its language index."""

    packed: bytes
    label: int

    def buckets_and_counts(self) -> tuple[np.ndarray, np.ndarray]:
        deltas, counts = np.frombuffer(zlib.decompress(self.packed), np.uint32).reshape(
            2, -1
        )
        return np.cumsum(deltas, dtype=np.intp), counts


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier of about 17 MB, regardless of corpus size.

    For a text with n subwords, the logits are scaled by ``sharpness`` * n / (n + ``doubt``). ``seen`` is a mask of the
    hash buckets seen in training, and ``max_unseen`` is the maximum fraction of a text's subwords allowed outside them.
    """

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    doubt: float = 0.0
    max_unseen: float = 1.0

    @property
    def min_confidence(self) -> float:
        """The default confidence threshold.

        With few languages a random guess is often right, so a score must also be a third of the way from chance to 1.
        """
        return max(MIN_CONFIDENCE, (1 + 2 / max(len(self.languages), 1)) / 3)

    def probabilities(self, means: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities, with one row per mean embedding and one column per language."""
        return _softmax(
            means
            @ self.weights
            * (self.sharpness * n_subwords / (n_subwords + self.doubt))[:, None]
        )

    def predict(self, text: str, letter_table: np.ndarray) -> tuple[str, float, bool]:
        """Return the top language, its probability, and whether the unseen subword rate is within ``max_unseen``."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        embedding_sum = np.zeros(_DIMENSIONS)
        n_subwords = 0
        n_seen = 0
        for buckets in _subword_buckets(text, letter_table):
            embedding_sum += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            n_subwords = n_subwords + len(buckets)
            n_seen = n_seen + np.count_nonzero(self.seen.take(buckets))
        probs = self.probabilities(
            embedding_sum[None] / n_subwords, np.array([n_subwords])
        )[0]
        return (
            self.languages[probs.argmax()],
            float(probs.max()),
            1 - n_seen / n_subwords <= self.max_unseen,
        )


def train_language_model(
    docs: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train and calibrate a model on at most ``max_rows`` full texts, balanced across languages where possible.

    Rows with no label or no letters are ignored, and texts are deduplicated. Sampling uses a hash of the text, so the
    model doesn't depend on row order. If there are no usable rows, the model has no languages.
    """
    sample = _sample_training_data(
        docs.select(
            column(text_column).alias("text"), column(label_column).alias("lang")
        ),
        max_rows,
        seed,
    )
    release_memory()
    languages = sorted(set(sample["lang"].to_pylist()))
    labels = [languages.index(language) for language in sample["lang"].to_pylist()]
    train_set = []
    calibration_set = []
    label_counts = [0] * len(languages)
    for label, views in zip(labels, sample["views"]):
        label_counts[label] += 1
        (
            train_set if label_counts[label] % _CALIBRATION_FOLDS else calibration_set
        ).extend(TrainingExample(view, label) for view in views.as_py() if view)
    return _calibrate(_fit_sgd(languages, train_set, seed), calibration_set)


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write the model to a new Parquet directory, for reuse on unlabelled corpora."""
    np.savez_compressed(buffer := io.BytesIO(), **vars(model))
    literal_frame(spark, [(buffer.getvalue(),)], "model binary").write.parquet(path)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    arrays = np.load(io.BytesIO(spark.read.parquet(path).first().model))
    native_fields = ("languages", "sharpness", "doubt", "max_unseen")
    return LanguageModel(
        **{
            name: array.tolist() if name in native_fields else array
            for name, array in arrays.items()
        }
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_confidence: float | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag.

    A text is rejected if it has too many unseen subwords or scores below ``min_confidence``, which defaults to the
    model's threshold. Prediction uses only the text, read in full in chunks to bound memory. A text that is null or has
    no letters gets ``und`` with a score of 0, as does every text if the model has no languages. Ties go to the first
    language in code point order. No shuffle is needed.
    """
    configure_arrow_batch_size(docs.sparkSession)
    get_resources = cache_per_worker(
        docs.sparkSession,
        lambda fields: (LanguageModel(**fields), _build_letter_table()),
        vars(model),
    )
    threshold = model.min_confidence if min_confidence is None else min_confidence

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        worker_model, letter_table = get_resources()
        predictions = [
            worker_model.predict(text.as_py(), letter_table) for text in texts
        ]
        fields = [
            ("lang_pred", pa.string()),
            ("score", pa.float64()),
            ("rejected", pa.bool_()),
        ]
        results = [
            (language, score, score < threshold or not in_vocab)
            for language, score, in_vocab in predictions
        ]
        return pa.array(results, pa.struct(fields))

    return add_struct_fields(docs, predict(null_to_empty(column(text_column))))


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_confidence: float | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`identify_languages` rejects and return the rest unchanged.

    A model with no languages can't classify anything. In that case, log a warning and drop only texts with no letters.
    """
    if not model.languages:
        log.warning(
            "The language model was fitted to no labelled text, so no text is rejected for its language"
        )
        return docs.filter(column(text_column).rlike(r"\p{L}"))
    rows = docs.select(struct("*").alias("row"), column(text_column).alias("text"))
    return (
        identify_languages(rows, model, min_confidence=min_confidence)
        .filter("NOT rejected")
        .select("row.*")
    )


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table mapping letters and combining marks to lowercase, and word separators to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table


def _subword_buckets(text: str, letter_table: np.ndarray) -> Iterator[np.ndarray]:
    """Yield hash buckets for each word's character n-grams (n = 1 to 4), counting word boundaries as characters."""
    overlap = _MAX_SUBWORD_LENGTH - 1
    padded = f" {text}{' ' * overlap}"
    for start in range(0, len(padded) - overlap, _CHARACTERS_PER_PASS):
        chunk = padded[start : start + _CHARACTERS_PER_PASS + overlap]
        codes = letter_table.take(np.frombuffer(chunk.encode("utf-32-le"), "<u4"))
        is_letter, n = codes > 0, len(codes) - overlap
        hashes = codes[:n] * _HASH_MULTIPLIER
        subword_hashes = [hashes[is_letter[:n]]]
        is_subword = is_letter[:n] | is_letter[1 : n + 1]
        for offset in range(1, _MAX_SUBWORD_LENGTH):
            hashes = (
                (hashes ^ (hashes >> 15)) + codes[offset : n + offset] + 1
            ) * _HASH_MULTIPLIER
            subword_hashes.append(hashes[is_subword])
            is_subword = is_subword & is_letter[offset : n + offset]
        yield np.concatenate(subword_hashes) >> (32 - _BUCKET_BITS)


def _sample_training_data(labelled: DataFrame, max_rows: int, seed: int) -> pa.Table:
    """Collect ``lang`` and ``views`` for a sample stratified by language.

    Executors reduce the texts to subword counts, so no raw text reaches the driver.
    """
    spark = labelled.sparkSession
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled = labelled.withColumn(
        "draw", shiftrightunsigned(xxhash64(lit(seed), "text"), 11) / 2.0**53
    )
    class_sizes = collect_at_most(
        labelled.groupBy("lang").agg(approx_count_distinct("draw")), MAX_LANGUAGES
    )
    rates = [
        (language, max_rows / len(class_sizes) / max(n_texts, 1))
        for language, n_texts in class_sizes
    ]
    with_rates = labelled.join(
        broadcast(literal_frame(spark, rates, "lang string, rate double")), "lang"
    )
    sampled = (
        with_rates.filter("draw < rate")
        .selectExpr("lang", "text", "draw / rate AS turn")
        .distinct()
    )
    get_letters = cache_per_worker(spark, lambda _: _build_letter_table(), None)

    @arrow_udf("array<binary>")
    def featurize(texts: pa.Array) -> pa.Array:
        counts = [
            [
                _count_subwords(view, get_letters())
                for view in _augment_with_excerpts(text.as_py())
            ]
            for text in texts
        ]
        return pa.array(counts, pa.list_(pa.binary()))

    features = add_struct_fields(
        sampled, struct(featurize("text").alias("views"))
    ).select("lang", "turn", "views")
    return features.orderBy("turn", "lang").limit(max_rows).toArrow()


def _augment_with_excerpts(text: str) -> list[str]:
    """Return the full text followed by a few short excerpts from random positions."""
    words = text.split()
    rng = np.random.default_rng(zlib.crc32(text.encode()))
    starts = rng.integers(len(words), size=len(_EXCERPT_WORDS))
    return [
        text,
        *(
            " ".join(words[start : start + length])
            for start, length in zip(starts, _EXCERPT_WORDS)
        ),
    ]


def _count_subwords(text: str, letter_table: np.ndarray) -> bytes:
    """Return the delta-encoded distinct buckets followed by their counts, compressed. Empty if there are no letters."""
    buckets = np.empty(0, np.uint32)
    counts = np.empty(0)
    for chunk_buckets in _subword_buckets(text, letter_table):
        buckets, inverse = np.unique(
            np.concatenate([buckets, chunk_buckets]), return_inverse=True
        )
        counts = np.bincount(
            inverse, np.concatenate([counts, np.ones(len(chunk_buckets))])
        )
    return (
        zlib.compress(np.array([np.diff(buckets, prepend=0), counts], np.uint32), 1)
        if len(buckets)
        else b""
    )


def _fit_sgd(
    languages: list[str], examples: list[TrainingExample], seed: int
) -> LanguageModel:
    """Train with one SGD step per example per epoch, decaying the learning rate linearly to zero.

    Embeddings are initialized to zero, so unseen subwords don't favour any language.
    """
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = rng.normal(scale=0.5, size=(_DIMENSIONS, len(languages))).astype(
        np.float32
    )
    seen = np.zeros(len(embeddings), bool)
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(_EPOCHS)])
    for step, index in enumerate(order):
        buckets, counts = examples[index].buckets_and_counts()
        frequencies = (counts / counts.sum()).astype(np.float32)
        vectors = embeddings[buckets]
        mean = frequencies @ vectors
        error = _softmax(mean @ weights)
        error[examples[index].label] -= 1
        error *= _LEARNING_RATE * (1 - step / len(order))
        # Normalize the update so that the mean embedding moves equally far for long and short texts.
        embeddings[buckets] = vectors - np.outer(
            frequencies / (frequencies @ frequencies), weights @ error
        )
        weights -= np.outer(mean, error)
        seen[buckets] = True
    return LanguageModel(languages, embeddings, weights, seen)


def _calibrate(model: LanguageModel, examples: list[TrainingExample]) -> LanguageModel:
    """Grid search for the logit scaling that minimizes log loss on held-out examples.

    Label smoothing prevents overconfidence when the sample has no errors. ``max_unseen`` is set midway between the
    unseen subword rate of these examples and that of an unknown language, whose subwords hash to random buckets. It is
    at least twice the held-out rate.
    """
    held_out = map(TrainingExample.buckets_and_counts, examples)
    unseen_rate = sum(
        n @ ~model.seen[buckets] / n.sum() for buckets, n in held_out
    ) / max(len(examples), 1)
    model = replace(
        model,
        max_unseen=float(
            max(2 * unseen_rate, (unseen_rate + 1 - model.seen.mean()) / 2)
        ),
    )
    if not examples:
        return model
    decoded = map(TrainingExample.buckets_and_counts, examples)
    sums, n_subwords = map(
        np.array,
        zip(
            *((n @ model.embeddings[buckets], float(n.sum())) for buckets, n in decoded)
        ),
    )
    means = sums / n_subwords[:, None]
    smoothing = 1 / (len(examples) + 2)
    one_hot = np.eye(len(model.languages))[[example.label for example in examples]]
    targets = (1 - smoothing) * one_hot + smoothing / len(model.languages)
    param_grid = product(np.geomspace(0.25, 16, 25).tolist(), (0, 2, 4, 8, 16, 32, 64))
    return min(
        (
            replace(model, sharpness=sharpness, doubt=damping)
            for sharpness, damping in param_grid
        ),
        key=lambda candidate: -(
            targets * np.log(candidate.probabilities(means, n_subwords) + 1e-300)
        ).sum(),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
