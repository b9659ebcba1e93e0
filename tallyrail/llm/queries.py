"""Queries that run the corpus operators on ``documents``, ``pages`` and ``embeddings`` with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    struct,
)

from tallyrail.llm.columns import null_to_empty, word_count
from tallyrail.llm.exact_dedup import DigestIndex, find_exact_duplicates
from tallyrail.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tallyrail.llm.line_dedup import LineIndex
from tallyrail.llm.main_text import extract_main_text
from tallyrail.llm.mixing import Mixer, assign_round_robin_weights
from tallyrail.llm.packing import pack_documents
from tallyrail.llm.sharding import shuffle_into_shards
from tallyrail.llm.simhash import find_near_duplicates
from tallyrail.llm.token_counts import count_tokens
from tallyrail.llm.token_ids import make_word_encoder
from tallyrail.llm.vector_codes import compress_vectors
from tallyrail.operators.frames import repartition_small_input
from tallyrail.operators.joins import join_dimension, materialize_unless_small
from tallyrail.sources.scratch import materialize

NUM_SHARDS = 8
INDEX_INCREMENTS = 2
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
TOKEN_LIMIT = 1024
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table. A single small file is repartitioned across cores, since per-row work is expensive."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return repartition_small_input(df) if len(df.inputFiles()) == 1 else df


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from language identification training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def fit_language_model(docs: DataFrame) -> LanguageModel:
    return train_language_model(docs.filter(~is_held_out()))


def plan_mix(docs: DataFrame, size: Column) -> Mixer:
    return Mixer(
        docs, size, assign_round_robin_weights(docs, SOURCE_WEIGHTS), [MIX_BUDGET]
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's position, step, rank, token ids and their checksum."""
    encode = make_word_encoder(
        docs.sparkSession,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    return pack_documents(docs, encode).select(
        *(
            "doc_id",
            "start",
            "length",
            crc32("token_ids").alias("ids_crc32"),
            "doc_tokens",
            "sequence_id",
            "offset",
        ),
        *("occurrence", "context", "step", "rank", "token_ids"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle. Shard row counts differ by at most one."""
    sharded = shuffle_into_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), NUM_SHARDS
    )
    text = null_to_empty(col("text"))
    return sharded.select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 512, 1024 or 2048 tokens, keeping only a checksum of each chunk's ids."""
    return pack_for_training(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mix 1.5 times the corpus size, capped at two epochs."""
    size = word_count(col("text")).alias("size")
    doc_sizes = materialize(
        read_table(spark, data_dir, "documents").select("doc_id", "source", size)
    )
    sampled = plan_mix(doc_sizes, col("size")).copies(MIX_BUDGET)
    return sampled.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labelled documents outside the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_language_model(docs))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near-duplicates."""
    components = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 1024-token context length."""
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    n_bytes = octet_length(null_to_empty(col("text"))).cast("long").alias("n_bytes")
    return token_counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def exact_copy_groups(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Map each document to the retained document with the same text. Pass ``index`` to resume from earlier batches."""
    with DigestIndex(spark, index) as digest_index:
        results = find_exact_duplicates(
            read_table(spark, data_dir, "documents"),
            digest_index,
            increments=INDEX_INCREMENTS,
        )
    return results.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's eight-byte code, its quantization error and the total error for its label."""
    embeddings = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", struct("label").alias("label")
    )
    encoded, codebooks = compress_vectors(embeddings)
    encoded = materialize(encoded)
    label_errors = materialize_unless_small(
        encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    return join_dimension(
        encoded, label_errors, "label", spread_by=["vec_id"]
    ).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{codebooks.sha256()}' AS codebooks_sha256",
    )


def common_line_losses(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Count the duplicate lines dropped per document and hash the remaining text. ``index`` holds earlier batches."""
    cleaned = LineIndex(spark, index).clean(
        read_table(spark, data_dir, "documents"), insert=True
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )
