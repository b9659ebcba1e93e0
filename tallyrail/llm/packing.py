"""Hierarchical packing of documents into training sequences of several context sizes.

Short documents don't need a long context window, and attention cost is quadratic in piece length. Each document is
assigned to the smallest tier that fits it, unused space in long windows is filled from shorter tiers, and sequences
with the same tier and similar cost form a training step (based on Yao et al., "Hierarchical Balance Packing", 2025).

Sequences and steps are planned from lengths alone. Token ids are materialized and shuffled once, to join with the plan.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    repeat,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallyrail.llm.columns import column, let, null_to_empty
from tallyrail.llm.token_ids import BYTES_PER_ID
from tallyrail.operators.sequences import Sequences
from tallyrail.sources.scratch import materialize

TIERS = (512, 1024, 2048)
POOL_SIZE = 8192
RANKS = 8
TOKENS_PER_RANK = 4096
_SEQUENCE_BITS = 24
# Number of cost buckets per tier. This also bounds the size of the broadcast bucket table.
_COST_CLASSES = 256
_SLICES_PER_CLASS = 128
_PLAN_COLUMNS = ("chunk", "skipped", "length", "sequence_id", "offset", "context")


class Piece(NamedTuple):
    """A span of ``length`` tokens from a pool's ``row``, starting at offset ``skipped``."""

    row: int
    skipped: int
    length: int


def pack_documents(
    docs: DataFrame,
    encode: Callable[[Column], Column],
    tiers: Sequence[int] = TIERS,
    *,
    ranks: int = RANKS,
    tokens_per_rank: int = TOKENS_PER_RANK,
    pool_size: int = POOL_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences and return one row per piece. ``encode`` maps text to four-byte token ids.

    Each piece has ``doc_id``, ``occurrence``, ``doc_tokens``, ``start``, ``length`` and ``token_ids``. It starts at
    ``offset`` in sequence ``sequence_id``, which has a ``context`` tier and a ``step`` and ``rank`` assigned by
    :func:`balance_steps`. Documents are first split into chunks no longer than the largest tier. Chunks are
    hash-partitioned into pools of about ``pool_size``, so no document or source can overload a task. Every sequence
    except the last in each pool is exactly full.

    Rows are packed independently, including those with null ids or text; ``occurrence`` distinguishes duplicates. The
    result is deterministic given the same input partitions in the same order.
    """
    tiers = sorted(tiers)
    if not tiers or min(tiers[0], ranks, tokens_per_rank) < 1:
        raise ValueError(
            "Give at least one tier, and positive numbers for tiers, ranks and tokens per rank"
        )
    if not 0 < pool_size < 1 << _SEQUENCE_BITS - 1:
        raise ValueError(
            f"The pool size must be positive and below {1 << _SEQUENCE_BITS - 1}"
        )
    texts = docs.select(
        column(id_column).alias("doc_id"),
        null_to_empty(column(text_column)).alias("text"),
    )
    chunks = _materialize_chunks(texts, encode, tiers[-1])
    plan = materialize(
        balance_steps(_plan_pieces(chunks, tiers, pool_size), ranks, tokens_per_rank)
    )
    return chunks.join(plan, "chunk").selectExpr(
        *("doc_id", "occurrence", "doc_tokens", "start + skipped AS start", "length"),
        *("sequence_id", "offset", "int(context) AS context", "step", "rank"),
        f"substring(token_ids, int(skipped * {BYTES_PER_ID} + 1), int(length * {BYTES_PER_ID})) AS token_ids",
    )


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Build one training row per sequence from :func:`pack_documents`, padding ``token_ids`` to the context size.

    ``doc_ids`` and ``lengths`` list the pieces in order and define the attention mask. A step's sequences are colocated
    in one partition and sorted by rank. The number of pieces per group is bounded by the context size.
    """
    sequence_keys = ("context", "step", "rank", "sequence_id")
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = (
        pieces.repartition("context", "step")
        .groupBy(*sequence_keys)
        .agg(
            sorted_pieces.alias("pieces"),
            (col("context") - F.sum("length")).cast("int").alias("gap"),
        )
    )
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = unhex(repeat(lit(pad_id.to_bytes(BYTES_PER_ID, "little").hex()), "gap"))
    return sequences.select(
        *sequence_keys,
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        concat(token_ids, padding).alias("token_ids"),
    ).sortWithinPartitions(*sequence_keys)


def balance_steps(
    pieces: DataFrame, ranks: int = RANKS, tokens_per_rank: int = TOKENS_PER_RANK
) -> DataFrame:
    """Add each piece's training ``step`` (zero-based within its ``context``) and data-parallel ``rank``.

    Sequences in a tier are sorted by attention cost, the sum of their squared piece lengths. Consecutive sequences form
    a step and are assigned to ranks in snake order to avoid stragglers. Only the last step in a tier can be
    incomplete.
    """
    pieces = materialize(pieces.drop("step", "rank"))
    cost = F.sum(col("length") * col("length")) / F.pow("context", 2)
    sequences = pieces.groupBy("sequence_id", "context").agg(
        floor(cost * _COST_CLASSES).alias("cost_class")
    )
    buckets = sequences.groupBy("context", "cost_class").agg(count("*").alias("n"))
    buckets = buckets.selectExpr(
        "*", "sum(n) OVER (PARTITION BY context ORDER BY cost_class) - n AS cheaper"
    )
    # Many sequences are a single full-length piece with the same cost, so salt each bucket to number it without skew.
    salted = sequences.withColumn(
        "slice", pmod(xxhash64("sequence_id"), lit(_SLICES_PER_CLASS))
    )
    bucket_window = Sequences(
        ("context", "cost_class"), ("slice", "sequence_id"), "slice"
    )
    per_step = f"{ranks} * greatest({tokens_per_rank} div context, 1)"
    positions = (
        bucket_window.running(salted, "sum", ordinal="1L")
        .join(broadcast(buckets), ["context", "cost_class"])
        .selectExpr(
            "sequence_id", "cheaper + ordinal - 1 AS place", f"{per_step} AS per_step"
        )
    )
    cycle_pos = f"place % per_step % {2 * ranks}"
    steps = positions.selectExpr(
        "sequence_id",
        "place div per_step AS step",
        f"int(least({cycle_pos}, {2 * ranks - 1} - {cycle_pos})) AS rank",
    )
    return pieces.join(steps, "sequence_id").select(
        *map(column, pieces.columns), "step", "rank"
    )


def plan_sequences(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield the context size and pieces of each sequence, largest tier first.

    The longest pending piece starts a sequence in its tier. Remaining capacity is filled with whole pieces from the
    same or smaller tiers. A piece is split only if none fits, and its remainder is requeued by its new length.
    """
    pending = _PendingPieces()
    for row, length in enumerate(lengths):
        pending.put(Piece(row, 0, length))
    while pending.lengths:
        sequence = [pending.take(pending.lengths[-1])]
        context = tiers[bisect_left(tiers, sequence[0].length)]
        remaining = context - sequence[0].length
        while remaining and pending.lengths:
            piece = pending.take(pending.best_for(remaining))
            if piece.length > remaining:
                pending.put(
                    Piece(
                        piece.row, piece.skipped + remaining, piece.length - remaining
                    )
                )
                piece = piece._replace(length=remaining)
            sequence.append(piece)
            remaining -= piece.length
        yield context, sequence


class _PendingPieces:
    """Pieces not yet assigned to a sequence. ``lengths`` lists their distinct lengths in ascending order."""

    def __init__(self) -> None:
        self.lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = defaultdict(list)

    def put(self, piece: Piece) -> None:
        if not self._pieces[piece.length]:
            insort(self.lengths, piece.length)
        self._pieces[piece.length].append(piece)

    def take(self, length: int) -> Piece:
        if len(self._pieces[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self._pieces[length].pop()

    def best_for(self, capacity: int) -> int:
        """Return the best-fit piece length for ``capacity``.

        Prefer an exact fit, alone or with one more piece, then the longest that fits, then the shortest available.
        """
        num_fitting = bisect_right(self.lengths, capacity)
        for length in reversed(
            self.lengths[bisect_right(self.lengths, capacity // 2) : num_fitting]
        ):
            if length == capacity or self._pieces.get(capacity - length):
                return length
        return self.lengths[max(num_fitting - 1, 0)]


def _materialize_chunks(
    docs: DataFrame, encode: Callable[[Column], Column], max_length: int
) -> DataFrame:
    """Tokenize and chunk the documents in a single pass over the text.

    Materializing the result keeps the generated row ids stable and avoids tokenizing again after executor loss.
    """
    row_id = monotonically_increasing_id()
    encoded = docs.select(
        "doc_id", row_id.alias("occurrence"), encode(col("text")).alias("ids")
    )
    chunks = encoded.select(
        "doc_id",
        "occurrence",
        inline(let(col("ids"), lambda ids: _split_into_chunks(ids, max_length))),
    )
    # The high bytes of token ids rarely vary, which only a codec with entropy coding can exploit.
    return materialize(chunks.withColumn("chunk", row_id), compression="zstd")


def _split_into_chunks(token_ids: Column, max_length: int) -> Column:
    doc_tokens = (octet_length(token_ids) / BYTES_PER_ID).cast("long")

    def build_chunk(start: Column) -> Column:
        chunk_token_ids = substring(
            token_ids, (start * BYTES_PER_ID + 1).cast("int"), max_length * BYTES_PER_ID
        )
        return struct(
            doc_tokens.alias("doc_tokens"),
            start.alias("start"),
            chunk_token_ids.alias("token_ids"),
        )

    starts = F.sequence(
        lit(0).cast("long"), doc_tokens - 1, lit(max_length).cast("long")
    )
    return when(doc_tokens > 0, transform(starts, build_chunk))


def _plan_pieces(chunks: DataFrame, tiers: Sequence[int], pool_size: int) -> DataFrame:
    """Map each chunk's token ranges to sequence offsets without reading the token ids."""
    num_pools = 1 + chunks.count() // pool_size
    pooled = chunks.selectExpr(
        "chunk",
        f"least(doc_tokens - start, {tiers[-1]}) AS length",
        f"pmod(xxhash64(chunk), {num_pools}) AS pool",
    )
    schema = ", ".join(f"{name} bigint" for name in _PLAN_COLUMNS)
    return pooled.groupBy("pool").applyInArrow(
        lambda pool: _plan_pool(pool, tiers), schema
    )


def _plan_pool(pool: pa.Table, tiers: Sequence[int]) -> pa.Table:
    pool = pool.sort_by("chunk")
    chunk_ids = pool["chunk"].to_pylist()
    sequences = plan_sequences(pool["length"].to_pylist(), tiers)
    plan_rows = []
    for sequence_id, (context, pieces) in enumerate(
        sequences, pool["pool"][0].as_py() << _SEQUENCE_BITS
    ):
        offset = 0
        for row, chunk_offset, length in pieces:
            plan_rows.append(
                (chunk_ids[row], chunk_offset, length, sequence_id, offset, context)
            )
            offset += length
    return pa.table(list(np.array(plan_rows, np.int64).T), list(_PLAN_COLUMNS))
