import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, nullif
from tokenizers import Tokenizer

from tallyrail.llm.packing import (
    Piece,
    assemble_sequences,
    balance_steps,
    pack_documents,
    plan_sequences,
)
from tallyrail.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    resolve_tokenizer_path,
)
from tallyrail.llm.token_ids import make_word_encoder
from tallyrail.operators.frames import literal_frame
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
)
from tests.support import records


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return groups


def is_contiguous(pieces, offset_column):
    pieces = sorted(pieces, key=lambda piece: piece[offset_column])
    return [piece[offset_column] for piece in pieces] == [
        0,
        *np.cumsum([piece["length"] for piece in pieces])[:-1],
    ]


@pytest.fixture(scope="module")
def encode(spark):
    return make_word_encoder(spark, resolve_tokenizer_path(PACKING_TOKENIZER), 1)


def test_fills_long_contexts_from_shorter_tiers_before_splitting_documents():
    assert list(plan_sequences([11, 4, 3, 2, 7, 3], (4, 8, 16))) == [
        (16, [Piece(0, 0, 11), Piece(5, 0, 3), Piece(3, 0, 2)]),
        (8, [Piece(4, 0, 7), Piece(2, 0, 1)]),
        (4, [Piece(1, 0, 4)]),
        (4, [Piece(2, 1, 2)]),
    ]


def test_most_documents_are_not_split():
    rng = random.Random(8)
    lengths = [min(2048, 1 + int(rng.lognormvariate(6.2, 1))) for _ in range(2000)]
    assert sum(
        len(pieces) for _, pieces in plan_sequences(lengths, (512, 1024, 2048))
    ) < 1.2 * len(lengths)


def test_pieces_reconstruct_documents_and_fill_sequences(spark, encode):
    texts = edge_case_texts()
    docs_df = with_clashing_columns(documents(spark, texts)).withColumn(
        "doc_id", nullif("doc_id", lit(0))
    )
    pieces = records(
        pack_documents(docs_df.union(docs_df), encode, (64, 256, 128), pool_size=400)
    )

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    pieces_by_doc = group_rows(pieces, "doc_id", "occurrence")
    assert Counter(doc_id or 0 for doc_id, _ in pieces_by_doc) == dict.fromkeys(
        range(len(texts)), 2
    )
    for (doc_id, _), doc_pieces in pieces_by_doc.items():
        expected_ids = [
            *tokenizer.encode(texts[doc_id or 0] or "", add_special_tokens=False).ids,
            1,
        ]
        token_bytes = b"".join(
            piece["token_ids"]
            for piece in sorted(doc_pieces, key=lambda piece: piece["start"])
        )
        assert np.frombuffer(token_bytes, "<u4").tolist() == expected_ids
        assert is_contiguous(doc_pieces, "start") and {
            piece["doc_tokens"] for piece in doc_pieces
        } == {len(expected_ids)}

    sequences = group_rows(pieces, "sequence_id", "context")
    padding_lengths = [
        context - sum(piece["length"] for piece in seq_pieces)
        for (_, context), seq_pieces in sequences.items()
    ]
    assert all(is_contiguous(seq_pieces, "offset") for seq_pieces in sequences.values())
    assert min(padding_lengths) == 0 and np.count_nonzero(padding_lengths) <= 6
    assert {context for _, context in sequences} == {64, 128, 256}


def test_assembled_sequences_contain_ordered_pieces_then_padding(spark, encode):
    rng = random.Random(18)
    texts = [None, "", *(generate_text(rng, rng.randint(1, 60)) for _ in range(200))]
    packed_df = pack_documents(
        documents(spark, texts),
        encode,
        (32, 64),
        ranks=2,
        tokens_per_rank=64,
        pool_size=100,
    )
    pieces_by_sequence = group_rows(records(packed_df), "sequence_id")
    sequences = records(assemble_sequences(packed_df, pad_id=70_000))
    assert sorted((sequence["sequence_id"],) for sequence in sequences) == sorted(
        pieces_by_sequence
    )
    for sequence in sequences:
        seq_pieces = sorted(
            pieces_by_sequence[sequence["sequence_id"],],
            key=lambda piece: piece["offset"],
        )
        ids = np.frombuffer(
            b"".join(piece["token_ids"] for piece in seq_pieces), "<u4"
        ).tolist()
        assert np.frombuffer(sequence["token_ids"], "<u4").tolist() == ids + [
            70_000
        ] * (sequence["context"] - len(ids))
        assert list(zip(sequence["doc_ids"], sequence["lengths"])) == [
            (piece["doc_id"], piece["length"]) for piece in seq_pieces
        ]
    assert any(sum(sequence["lengths"]) < sequence["context"] for sequence in sequences)


def test_token_ids_are_shuffled_once_without_further_python_udfs(no_broadcast, encode):
    plan = get_executed_plan(
        pack_documents(documents(no_broadcast, ["kalo minu"] * 3), encode)
    )
    assert plan.count("Exchange") == plan.count("Exchange hashpartitioning(chunk") == 2
    assert "Arrow" not in plan


def test_per_word_encoding_matches_reference_tokenizer(spark, encode):
    rng = random.Random(17)
    # Synthetic fuzz input: random combinations of letters, marks and whitespace.
    fragments = [*"aeJSTÉßÿİ7   \n.,!'<[\xa0\u030c", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(5000)]
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    actual = documents(spark, texts).select(encode(col("text"))).collect()
    assert [np.frombuffer(ids, "<u4").tolist() for (ids,) in actual] == [
        tokenizer.encode(t).ids + [1] for t in texts
    ]


def test_steps_are_full_and_cost_is_balanced_across_ranks(spark):
    rng = random.Random(9)
    splits = [
        (sequence_id, 64 << sequence_id % 2, rng.randint(1, 63))
        for sequence_id in range(3001)
    ]
    rows = [
        (sequence_id, context, length)
        for sequence_id, context, split in splits
        for length in (split, context - split)
    ]
    pieces_df = literal_frame(
        spark, rows, "sequence_id bigint, context int, length bigint"
    )
    steps = group_rows(
        records(balance_steps(pieces_df, ranks=4, tokens_per_rank=256)),
        "context",
        "step",
    )
    assert sorted(steps) == [(64, step) for step in range(94)] + [
        (128, step) for step in range(188)
    ]
    for step_pieces in (
        pieces for step, pieces in steps.items() if step not in ((64, 93), (128, 187))
    ):
        ranks = group_rows(step_pieces, "rank").values()
        assert [
            sum(piece["length"] for piece in rank_pieces) for rank_pieces in ranks
        ] == [256] * 4
        costs = [
            sum(piece["length"] ** 2 for piece in rank_pieces) for rank_pieces in ranks
        ]
        assert max(costs) < 1.03 * min(costs)


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        make_word_encoder(spark, resolve_tokenizer_path(COUNTING_TOKENIZER), 1)


def test_empty_table(spark, encode):
    pieces_df = pack_documents(documents(spark, []), encode)
    assert (
        balance_steps(pieces_df).count() == assemble_sequences(pieces_df).count() == 0
    )
