"""Exact k-nearest-neighbour search by cosine similarity.

Pairs are scored by matrix multiplication and never materialized as rows: each task emits only the top ``k`` per query.
Results have the columns ``query_id``, ``rank_no``, ``neighbor_id`` and ``similarity``. The similarity is rounded to
nine decimals, and ties are broken by ascending neighbour id.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Observation
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyrail.functions.embedding import Embedder
from tallyrail.functions.expressions import named_columns
from tallyrail.functions.matrices import (
    top_k_matches,
    normalize_valid_rows,
    split_batches,
    to_packed,
    normalize_valid_vectors,
)
from tallyrail.operators.duplicates import top_n_per_group
from tallyrail.sources.scratch import materialize

# Maximum size of the vector data in a broadcast or on one side of a tile.
BLOCK_BYTES = 32 << 20
MAX_TILE_TASKS = 100_000

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
PairingFunction = Callable[
    [pa.Table, np.ndarray, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]
]


@dataclass(frozen=True)
class Vectors:
    """A DataFrame of ``id`` and ``vector``. Null, zero, non-finite and wrong-dimension vectors are ignored."""

    rows: DataFrame
    dimensions: int
    block_bytes: int = BLOCK_BYTES

    @classmethod
    def of(
        cls, df: DataFrame, id_column: str, vector_expr: str, dimensions: int
    ) -> "Vectors":
        return cls(
            df.selectExpr(f"{id_column} AS id", f"{vector_expr} AS vector"), dimensions
        )

    @property
    def block_rows(self) -> int:
        return max(1, self.block_bytes // (8 * self.dimensions))

    @property
    def id_type(self) -> str:
        return self.rows.schema["id"].dataType.simpleString()

    def as_block(self) -> pa.Table | None:
        """Collect all rows if they fit in one block, else return None. Fetches at most ``block_rows + 1`` rows."""
        block = self.rows.limit(self.block_rows + 1).toArrow()
        return block if len(block) <= self.block_rows else None

    def map_batches(self, transform: BatchTransform, schema: str) -> DataFrame:
        """Apply ``transform`` to each partition, in Arrow batches of a few megabytes."""
        dimensions = self.dimensions
        return self.rows.mapInArrow(
            lambda batches: transform(split_batches(batches, dimensions)), schema
        )

    def first_copies(self, n: int) -> "Vectors":
        """Keep the ``n`` smallest ids per distinct vector; further duplicates cannot be in any query's top ``n``."""
        hashed_df = self.rows.selectExpr("*", "xxhash64(vector) AS _hash")
        top_n_df = top_n_per_group(hashed_df, ["_hash", "vector"], "id", n).drop(
            "_hash", "rank_no"
        )
        return Vectors(top_n_df, self.dimensions, self.block_bytes)


@dataclass(frozen=True, kw_only=True)
class TextVectors(Vectors):
    """Text embeddings. ``map_batches`` computes them in the transform's Python worker to avoid a JVM round trip."""

    texts: DataFrame
    embedder: Embedder

    @classmethod
    def embedding(
        cls, df: DataFrame, id_column: str, text_expr: str, embedder: Embedder
    ) -> "TextVectors":
        texts_df = df.selectExpr(f"{id_column} AS id", f"{text_expr} AS text")
        vectors_df = texts_df.select(
            "id", embedder.embed("text", packed=True).alias("vector")
        )
        return cls(vectors_df, embedder.dimensions, texts=texts_df, embedder=embedder)

    def map_batches(self, transform: BatchTransform, schema: str) -> DataFrame:
        embedder = self.embedder

        def embed_and_transform(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            embed = embedder.open()
            chunks = split_batches(batches, embedder.dimensions)
            return transform(
                pa.record_batch({"id": b["id"], "vector": to_packed(embed(b["text"]))})
                for b in chunks
            )

        return self.texts.mapInArrow(embed_and_transform, schema)


def stage_valid_vectors(vectors: Vectors) -> tuple[Vectors, int]:
    """L2-normalize the valid vectors, materialize them for reuse, and return them with their count."""
    dimensions = vectors.dimensions

    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid_rows, matrix = normalize_valid_rows(batch, dimensions)
            yield from pa.table(
                {"id": valid_rows["id"], "vector": to_packed(matrix)}
            ).to_batches()

    observation = Observation()
    normalized_df = vectors.map_batches(
        normalize_batches, f"id {vectors.id_type}, vector binary"
    )
    staged_df = materialize(
        normalized_df.observe(observation, *named_columns(n="count(*)"))
    )
    return Vectors(staged_df, dimensions, vectors.block_bytes), observation.get.get(
        "n", 0
    )


def _pair_all(
    queries: pa.Table, _: np.ndarray, corpus: pa.Table
) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(np.arange(len(queries)), np.arange(len(corpus)))]


@dataclass(frozen=True)
class Matcher:
    """Scores a query block against a corpus block. ``pairing`` selects which rows are compared."""

    k: int
    dimensions: int
    schema: str
    pairing: PairingFunction = _pair_all

    @classmethod
    def between(
        cls,
        queries: Vectors,
        corpus: Vectors,
        k: int,
        pairing: PairingFunction = _pair_all,
    ) -> "Matcher":
        if k < 1 or queries.dimensions != corpus.dimensions:
            raise ValueError(
                "A search needs k >= 1, and queries with as many dimensions as the corpus"
            )
        schema = f"query_id {queries.id_type}, rank_no int, neighbor_id {corpus.id_type}, similarity double"
        return cls(k, corpus.dimensions, schema, pairing)

    def match(
        self, queries: Iterable[pa.RecordBatch], corpus: pa.Table | pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top ``k`` hits per query, streaming query batches against one in-memory corpus matrix."""
        sort_indices = pc.sort_indices(corpus["id"]).to_numpy()
        valid_indices, corpus_matrix = normalize_valid_vectors(
            corpus["vector"], sort_indices, self.dimensions
        )
        corpus = pa.table(corpus).drop_columns("vector").take(valid_indices)
        for batch in split_batches(queries, self.dimensions):
            valid_queries, query_matrix = normalize_valid_rows(batch, self.dimensions)
            index_pairs = self.pairing(valid_queries, query_matrix, corpus)
            query_idx, rank_no, corpus_idx, similarity = top_k_matches(
                query_matrix, corpus_matrix, self.k, index_pairs
            )
            yield from pa.table(
                {
                    "query_id": valid_queries["id"].take(query_idx),
                    "rank_no": rank_no,
                    "neighbor_id": corpus["id"].take(corpus_idx),
                    "similarity": similarity,
                }
            ).to_batches()

    def with_broadcast(
        self, block: pa.Table, side: Literal["queries", "corpus"], stream_side: Vectors
    ) -> DataFrame:
        """Broadcast ``block`` and score it against each batch of ``stream_side`` without a shuffle."""
        broadcast_block = stream_side.rows.sparkSession.sparkContext.broadcast(block)

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if side == "corpus":
                yield from self.match(batches, broadcast_block.value)
                return
            for batch in batches:
                yield from self.match(broadcast_block.value.to_batches(), batch)

        return stream_side.map_batches(match_batches, self.schema)

    def in_tiles(
        self, queries: DataFrame, corpus: DataFrame, n_shards: int, n_query_blocks: int
    ) -> DataFrame:
        """Score queries against corpus rows in the same ``shard``, splitting queries into blocks to bound tile size.

        Tiles are small but compute-heavy, so each gets its own task instead of being hash-partitioned and coalesced.
        """
        n_tasks = min(n_shards * n_query_blocks, MAX_TILE_TASKS)

        def group_by_tile(df: DataFrame, block_expr: str) -> GroupedData:
            blocked_df = df.selectExpr("*", f"{block_expr} AS block")
            tiled_df = blocked_df.selectExpr(
                "* EXCEPT (shard, block)", f"shard * {n_query_blocks}L + block AS tile"
            )
            partitioned_df = tiled_df.selectExpr(
                "*", f"int(tile % {n_tasks}) AS task"
            ).repartitionById(n_tasks, "task")
            return partitioned_df.groupBy("task", "tile")

        def match_tile(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
            hit_batches = list(self.match(query_block.to_batches(), corpus_block))
            return pa.Table.from_batches(hit_batches) if hit_batches else empty_hits

        empty_hits = to_arrow_schema(StructType.fromDDL(self.schema)).empty_table()
        tiles = group_by_tile(queries, f"pmod(hash(id), {n_query_blocks})").cogroup(
            group_by_tile(corpus, f"explode(sequence(0, {n_query_blocks - 1}))")
        )
        return tiles.applyInArrow(match_tile, self.schema)


def nearest(
    queries: Vectors, corpus: Vectors, k: int, *, smaller: Literal["queries", "corpus"]
) -> DataFrame:
    """Return the ``k`` nearest corpus vectors for each query.

    The ``smaller`` side is broadcast if it fits in one block, which avoids shuffling the other side.
    Otherwise both sides are partitioned into tiles.
    """
    matcher = Matcher.between(queries, corpus, k)
    small_side, large_side = (
        (queries, corpus) if smaller == "queries" else (corpus, queries)
    )
    block = small_side.as_block()
    if block is None:
        return merge_top_k_hits(_search_all_tiles(matcher, queries, corpus), k)
    hits_df = matcher.with_broadcast(block, smaller, large_side)
    return hits_df if smaller == "corpus" else merge_top_k_hits(hits_df, k)


def knn_self_join(vectors: Vectors, k: int) -> DataFrame:
    """Return each vector's ``k`` nearest neighbours in the same set, excluding self-matches."""
    hits_df = _search_all_tiles(
        Matcher.between(vectors, vectors, k + 1), vectors, vectors
    )
    return merge_top_k_hits(hits_df.where("query_id != neighbor_id"), k)


def merge_top_k_hits(hits_df: DataFrame, k: int) -> DataFrame:
    """Merge per-task hits into the global top ``k`` for each query."""
    ranked_df = top_n_per_group(
        hits_df.drop("rank_no"), ["query_id"], "similarity DESC, neighbor_id", k
    )
    return ranked_df.select("query_id", "rank_no", "neighbor_id", "similarity")


def _search_all_tiles(matcher: Matcher, queries: Vectors, corpus: Vectors) -> DataFrame:
    n_corpus_rows = corpus.rows.count()
    n_query_rows = n_corpus_rows if queries is corpus else queries.rows.count()
    parallelism = corpus.rows.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.isqrt(parallelism), math.ceil(n_corpus_rows / corpus.block_rows)
    )
    return matcher.in_tiles(
        queries.rows.selectExpr("*", f"explode(sequence(0, {n_shards - 1})) AS shard"),
        corpus.first_copies(matcher.k).rows.selectExpr(
            "id AS id",
            "vector AS vector",
            f"CAST(pmod(xxhash64(id), {n_shards}) AS int) AS shard",
        ),
        n_shards,
        max(
            math.ceil(parallelism / n_shards),
            math.ceil(n_query_rows / queries.block_rows),
        ),
    )
