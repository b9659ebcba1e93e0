"""Tests for Merkle manifests over synthetic documents, some deliberately tampered with."""

import pytest
from pyspark.sql.functions import col

from tallyrail.llm import postorder_log
from tallyrail.llm.manifest import Manifest, proof_digest
from tallyrail.llm.postorder_log import (
    append_leaves,
    root_from_proof,
    verify_consistency,
    position,
)
from tallyrail.operators.frames import literal_frame
from tests.llm.corpus import edge_case_texts, with_clashing_columns
from tests.llm.plain_merkle import (
    digest,
    leaf_of,
    build_tree_levels,
    get_proof_path,
    build_reference_manifest,
)
from tests.support import evaluate_expression, records, to_sorted_tuples

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def create_documents_df(spark, rows):
    return literal_frame(spark, [tuple(row.values()) for row in rows], SCHEMA)


def make_edge_case_rows():
    texts = edge_case_texts()
    group_sizes = {None: 3, "": 1, "en": 37, "Z": 16, "￿": 2, "😀": 5}
    langs = [lang for lang, size in group_sizes.items() for _ in range(size)]
    rows = [
        {
            "doc_id": n * 37 % 101 - 50,
            "source": [None, "", "-"][n % 3],
            "lang": lang,
            "n_chars": n or None,
        }
        | {"text": texts[n % len(texts)]}
        for n, lang in enumerate(langs)
    ]
    return [
        *rows,
        rows[9],
        rows[9],
        rows[9] | {"text": "same id"},
        rows[8] | {"doc_id": None},
    ]


def postorder(levels, level, index):
    """Return the (level, index) of every node in the given subtree, in postorder."""
    children = [
        child
        for child in (2 * index, 2 * index + 1)
        if level and child < len(levels[level - 1])
    ]
    return [
        *(node for child in children for node in postorder(levels, level - 1, child)),
        (level, index),
    ]


def test_append_leaves_and_position_follow_postorder(spark):
    inputs, expected = [(40, 0, 2**40)], [2**41 - 2]
    for size in range(1, 40):
        levels = build_tree_levels([digest(str(i)) for i in range(size)])
        nodes = postorder(levels, len(levels) - 1, 0)
        assert append_leaves(levels[0], len(levels) - 1) == [
            levels[level][index] for level, index in nodes
        ]
        inputs += [(*node, size) for node in nodes]
        expected += range(len(nodes))
    schema = "level int, index bigint, leaves bigint"
    assert (
        evaluate_expression(spark, position("level", "index", "leaves"), schema, inputs)
        == expected
    )


def test_multi_tier_manifest_matches_reference(no_broadcast, tmp_path, monkeypatch):
    monkeypatch.setattr(postorder_log, "SEGMENT_LEVELS", 2)
    rows = make_edge_case_rows()
    reference = build_reference_manifest(make_edge_case_rows())
    Manifest.build(
        with_clashing_columns(create_documents_df(no_broadcast, rows)).repartition(3),
        str(tmp_path),
    )
    manifest = Manifest(no_broadcast, str(tmp_path))
    assert manifest.root == reference[0]["root"] and len(manifest.group_log.tiers) == 3

    proof = col("proof")
    proofs_df = manifest.proofs().select(
        "doc_id",
        "leaf",
        "subroot",
        proof_digest(proof),
        root_from_proof(col("leaf"), proof),
    )
    assert to_sorted_tuples(proofs_df.toDF(*"abcde")) == sorted(
        (
            (
                e["row"]["doc_id"],
                e["leaf"],
                e["subroot"],
                digest(*map("".join, e["path"])),
                e["root"],
            )
            for e in reference
        ),
        key=repr,
    )
    levels = build_tree_levels(
        [entry["leaf"] for entry in reference if entry["row"]["lang"] == "en"]
    )
    expected_log = [
        (pos, level, levels[level][index])
        for pos, (level, index) in enumerate(postorder(levels, len(levels) - 1, 0))
    ]
    assert (
        sorted(
            to_sorted_tuples(
                manifest.group_log.nodes().filter("tree.name = 'en'").drop("tree")
            )
        )
        == expected_log
    )


def test_appends_match_full_rebuild_and_rewrite_only_trailing_segments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(postorder_log, "SEGMENT_LEVELS", 2)
    # A full tree gains a tier while another is unchanged; then each gets one more row and a new group is added.
    batches = [["en"] * 16 + [None] * 3, ["en"] * 21, ["en", None, "de"], []]
    rows, manifests = [], []
    for langs in batches:
        new_rows = [
            make_edge_case_rows()[1] | {"doc_id": doc_id, "lang": lang}
            for doc_id, lang in enumerate(langs, len(rows))
        ]
        rows, docs_df = rows + new_rows, create_documents_df(spark, new_rows)
        manifests.append(
            manifests[-1].append(docs_df)
            if manifests
            else Manifest.build(docs_df, str(tmp_path))
        )
        assert manifests[-1].root == build_reference_manifest(rows)[0]["root"]

    manifest = Manifest(spark, str(tmp_path))
    reference = build_reference_manifest(rows)
    verification_df = manifest.verify(create_documents_df(spark, rows)).select(
        "doc_id", proof_digest(col("proof")), "verified"
    )
    assert set(to_sorted_tuples(verification_df)) == {
        (e["row"]["doc_id"], digest(*map("".join, e["path"])), True) for e in reference
    }
    levels = build_tree_levels(
        [entry["leaf"] for entry in reference if entry["row"]["lang"] == "en"]
    )
    expected_log = [
        (pos, level, levels[level][index])
        for pos, (level, index) in enumerate(postorder(levels, len(levels) - 1, 0))
    ]
    assert (
        sorted(
            to_sorted_tuples(
                manifest.group_log.nodes().filter("tree.name = 'en'").drop("tree")
            )
        )
        == expected_log
    )

    segment_counts_df = (
        spark.read.parquet(f"{tmp_path}/*/group_log/0").groupBy("delivery").count()
    )
    assert to_sorted_tuples(segment_counts_df) == [(0, 5), (1, 7), (2, 3)]
    assert manifests[0].proofs().count() == len(batches[0])
    with pytest.raises(ValueError, match="has changed"):
        manifests[0].append(docs_df)


def test_consistency_proof_accepts_only_append_only_growth(spark):
    def make_case(old_leaves, new_leaves, leaf_index):
        levels = build_tree_levels(new_leaves)
        proof = [
            {"sibling": left or right or None, "is_left": bool(left)}
            for left, right in get_proof_path(levels, leaf_index)
        ]
        return (
            build_tree_levels(old_leaves)[-1][0],
            len(old_leaves),
            levels[-1][0],
            new_leaves[leaf_index],
            proof,
        )

    leaves = [digest(str(i)) for i in range(18)]
    cases = []
    for n, size in (
        (n, size) for size in range(1, len(leaves) + 1) for n in range(1, size + 1)
    ):
        tampered_leaves = [
            digest("other") if i == n // 2 else leaf
            for i, leaf in enumerate(leaves[:size])
        ]
        cases += [
            (*make_case(leaves[:n], leaves[:size], n - 1), True),
            (*make_case(leaves[:n], tampered_leaves, n - 1), False),
        ]
    # The old tree is a complete subtree of the new one, but not a prefix.
    cases.append((*make_case(leaves[4:8], leaves, 7), False))
    proof_type = "array<struct<sibling:string,is_left:boolean>>"
    cases_df = literal_frame(
        spark,
        cases,
        f"before string, n long, after string, leaf string, proof {proof_type}, ok boolean",
    )
    assert cases_df.filter(
        verify_consistency(*map(col, cases_df.columns[:-1])) == col("ok")
    ).count() == len(cases)


def test_groups_are_consistent_only_if_existing_rows_are_unchanged(spark, monkeypatch):
    monkeypatch.setattr(postorder_log, "SEGMENT_LEVELS", 2)

    def build_manifest(group_sizes, edited_key=None):
        rows = [
            make_edge_case_rows()[1] | {"doc_id": n, "lang": lang}
            for lang, size in group_sizes.items()
            for n in range(size)
        ]
        rows = [
            (
                row | {"text": "edited"}
                if (row["lang"], row["doc_id"]) == edited_key
                else row
            )
            for row in rows
        ]
        return Manifest.build(create_documents_df(spark, rows))

    old_manifest = build_manifest(
        {None: 1, "grown": 7, "same": 4, "edited": 6, "shrunk": 3, "gone": 2}
    )
    new_manifest = build_manifest(
        {None: 3, "grown": 19, "same": 4, "edited": 9, "shrunk": 2, "new": 1},
        edited_key=("edited", 1),
    )
    actual = dict(
        to_sorted_tuples(
            new_manifest.consistency_with(old_manifest).select("group", "consistent")
        )
    )
    assert actual == {
        None: True,
        "grown": True,
        "same": True,
        "edited": False,
        "shrunk": False,
        "gone": False,
    }


def test_only_unmodified_rows_pass_verification(spark):
    rows = make_edge_case_rows()
    manifest = Manifest.build(create_documents_df(spark, rows))
    assert manifest.root == build_reference_manifest(rows)[0]["root"]
    tampered_rows = [
        rows[0] | {"text": ""},
        rows[1] | {"source": None},
        rows[2] | {"lang": "en"},
        rows[3] | {"doc_id": 999},
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, [*tampered_rows, *rows[4:]])
    )
    results = records(manifest.verify(docs_df))
    assert len(results) == len(rows)
    assert {row["doc_id"]: row["leaf"] for row in results if not row["verified"]} == {
        999: None,
        **{row["doc_id"]: leaf_of(row) for row in rows[:3]},
    }
    assert set(to_sorted_tuples(manifest.missing_from(docs_df))) == {
        (row["doc_id"], leaf_of(row)) for row in rows[:4]
    }


def test_single_row_and_empty_manifests(spark):
    docs_df = create_documents_df(spark, make_edge_case_rows()[:1])
    (result,) = records(Manifest.build(docs_df).verify(docs_df))
    assert (result["root"], result["proof"], result["verified"]) == (
        leaf_of(make_edge_case_rows()[0]),
        [],
        True,
    )
    empty_manifest = Manifest.build(docs_df.limit(0))
    assert empty_manifest.root is None and [
        row["verified"] for row in records(empty_manifest.verify(docs_df))
    ] == [False]
