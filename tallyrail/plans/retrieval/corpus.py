"""The hashing embedder and similarity search over a large document corpus."""

from pyspark.sql import DataFrame, SparkSession

from tallyrail.functions import embedding
from tallyrail.functions.embedding import HASHING_EMBEDDER
from tallyrail.functions.expressions import named_columns
from tallyrail.operators.frames import repartition_small_input
from tallyrail.operators.nearest import TextVectors, nearest
from tallyrail.operators.postings import PostingLists
from tallyrail.plans.retrieval.corpus_index import (
    DEFAULT_TOP_K,
    RECALL_SAMPLE_SIZE,
    CorpusIndex,
)
from tallyrail.sources.scratch import new_scratch_path
from tallyrail.sources.stored import StoredTable, Versions
from tallyrail.sources.tables import Tables


def corpus_token_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each token's hash bucket, sign and frequencies, for inspecting hash collisions."""
    documents = repartition_small_input(Tables(spark, folder).landed("documents"))
    # Compute document frequency by counting each token's first occurrence in a document's sorted tokens. This
    # avoids shuffling (token, document) pairs for a distinct count.
    return (
        documents.selectExpr(f"sort_array({embedding.tokenize('text')}) AS tokens")
        .selectExpr(
            "inline(arrays_zip(tokens, array('') || tokens)) AS (token, previous)"
        )
        .filter("token IS NOT NULL")
        .groupBy("token")
        .agg(
            *named_columns(
                occurrences="count(*)", n_documents="count_if(token != previous)"
            )
        )
        .selectExpr("*", "md5(token) AS digest")
        .selectExpr(
            "token",
            f"{embedding.bucket('digest')} AS bucket",
            f"{embedding.hash_sign('digest')} AS sign",
            "occurrences",
            "n_documents",
        )
    )


def corpus_embeddings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Embed the full text of every document and overwrite the vectors at ``output``."""
    documents = repartition_small_input(Tables(spark, folder).landed("documents"))
    vectors = documents.select(
        "doc_id", embedding.hash_embed_text("text").alias("hashed")
    ).select("doc_id", "hashed.*")
    return StoredTable(
        spark, output or new_scratch_path(spark, "corpus-embeddings")
    ).replace(vectors)


def corpus_search_topk(
    spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` most similar documents for each question using exact search."""
    questions, documents = _embed_questions_and_documents(Tables(spark, folder))
    return nearest(questions, documents, k, smaller="queries").toDF(
        "item_id", "rank_no", "doc_id", "similarity"
    )


def corpus_search_postings(
    spark: SparkSession, folder: str, output: str | None = None, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Run an exact top-k search for each question, reading only its terms' posting lists from the index at ``output``.

    The inverted index is built if it is missing or the corpus has changed. Later searches read no document text.
    """
    tables = Tables(spark, folder)
    output = output or new_scratch_path(spark, "corpus-postings")
    (questions, documents), corpus_version = _embed_questions_and_documents(
        tables
    ), tables.version("documents")
    if Versions(spark, output).label() == corpus_version:
        posting_lists = PostingLists(spark, output, documents.dimensions)
    else:
        posting_lists = PostingLists.build(documents, output, label=corpus_version)
    return posting_lists.search(questions, k).toDF(
        "item_id", "rank_no", "doc_id", "similarity"
    )


def corpus_search_approx(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    k: int = DEFAULT_TOP_K,
    trials: int = RECALL_SAMPLE_SIZE,
) -> DataFrame:
    """Run an approximate top-k search for each question, probing the best-matching cells of the index at ``output``.

    The index is built if it is missing, and refreshed if the corpus files have changed.
    """
    tables = Tables(spark, folder)
    index = CorpusIndex(spark, output or new_scratch_path(spark, "corpus-index"))
    if Versions(spark, index.path).label() != (
        corpus_version := tables.version("documents")
    ):
        index.refresh(tables.landed("documents"), k, trials, corpus_version)
    return index.search(tables.landed("benchmark"), k).toDF(
        "item_id", "rank_no", "doc_id", "similarity"
    )


def _embed_questions_and_documents(tables: Tables) -> tuple[TextVectors, TextVectors]:
    return (
        TextVectors.embedding(
            tables.landed("benchmark"), "item_id", "text", HASHING_EMBEDDER
        ),
        TextVectors.embedding(
            repartition_small_input(tables.landed("documents")),
            "doc_id",
            "text",
            HASHING_EMBEDDER,
        ),
    )
