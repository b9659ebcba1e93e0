"""Test line deduplication on synthetic documents against an in-memory reference implementation."""

import random
from collections import defaultdict

import pytest

from tallyrail.equivalent_sql import equivalent_sql
from tallyrail.llm import queries
from tallyrail.llm.cuckoo import (
    BUCKETS,
    SHARD_SCHEMA,
    SLOTS_PER_BUCKET,
    CuckooFilter,
    Shard,
)
from tallyrail.llm.line_dedup import LineIndex
from tallyrail.operators.frames import literal_frame
from tallyrail.sources.scratch import materialize
from tallyrail.sources.stored import Versions
from tests.llm.corpus import (
    kept_clashing_columns,
    edge_case_texts,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    records,
    run_duckdb_sql,
    get_sample_data_dir,
    to_sorted_tuples,
)

FOOTER = "All rights are kept by us."


def make_docs(spark, rows):
    return literal_frame(spark, rows, "doc_id bigint, text string")


def reference_dedup_lines(rows):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    keep_id_by_line = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    cleaned = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        cleaned.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sorted(cleaned, key=repr)


def test_overfull_shard_retains_entries_and_is_empty_after_deletes():
    rng, shard = random.Random(0), Shard()
    entries = [
        (rng.randrange(BUCKETS), rng.randint(1, 65535))
        for _ in range(BUCKETS * SLOTS_PER_BUCKET)
    ] + [(5, 7)] * 12
    for count, entry in enumerate(entries):
        shard.insert(*entry)
        assert not shard.stash or count > 0.9 * BUCKETS * SLOTS_PER_BUCKET
    shard = Shard(**shard.packed())
    for entry in rng.sample(entries, len(entries)):
        shard.delete(*entry)
    assert shard.packed() == Shard().packed()


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    def make_digests(start, end, is_member=True):
        return spark.range(start, end).selectExpr(
            "id", "unhex(md5(string(id))) AS digest", f"{is_member} AS is_member"
        )

    def get_matching_ids(cuckoo_filter):
        return {
            row.id
            for row in cuckoo_filter.likely_members(make_digests(0, 30_000), ["id"])
            .select("id")
            .collect()
        }

    full_filter = CuckooFilter(literal_frame(spark, [], SHARD_SCHEMA), 2).changed(
        make_digests(0, 8200)
    )
    full_filter = CuckooFilter(materialize(full_filter), 2)
    assert not full_filter.shards.filter("size(stash) > 0").isEmpty()
    assert (
        set(range(8200)) <= (hits := get_matching_ids(full_filter)) and len(hits) < 8300
    )
    filter_after_deletes = CuckooFilter(
        materialize(full_filter.changed(make_digests(0, 6000, False))), 2
    )
    assert (
        set(range(6000, 8200)) <= (hits := get_matching_ids(filter_after_deletes))
        and len(hits) < 2250
    )


def test_edge_case_rows_match_reference(no_broadcast):
    min_length_line = "é" * 19 + "😀"
    short_line = "😀" * 19
    rows = [
        *enumerate(edge_case_texts(), 100),
        (
            1,
            f"{FOOTER}\nmine\n{FOOTER}\n\n{min_length_line}\n{short_line}\nonly two documents hold this",
        ),
        (
            2,
            f" \t{FOOTER.upper()}\r\n{min_length_line}\n{short_line}\nonly two documents hold this\n",
        ),
        (
            3,
            f"{min_length_line}\n{min_length_line.upper()}\n{min_length_line}\n{short_line}\n\xa0{FOOTER}\n\x1c{FOOTER}\n\x0b{FOOTER}\x0c",
        ),
        *[(4, f"{FOOTER}\nthree rows of one document")] * 3,
        (4, f"another text under this id\n{FOOTER}"),
        (None, FOOTER),
        (-5, f"{FOOTER}\nkept\n" * 20_000),
        (6, f"{FOOTER}\n{FOOTER}"),
    ]
    docs = (
        with_clashing_columns(make_docs(no_broadcast, rows))
        .selectExpr("*", "'mine' AS n_lines")
        .repartition(3)
    )
    cleaned = records(LineIndex(no_broadcast).clean(docs, insert=True))
    actual = (
        (row["doc_id"], row["text"], row["n_lines"], row["n_dropped"])
        for row in cleaned
    )
    assert sorted(actual, key=repr) == reference_dedup_lines(rows)
    assert all(map(kept_clashing_columns, cleaned))
    assert records(LineIndex(no_broadcast).clean(docs.limit(0), insert=True)) == []


def test_incremental_inserts_and_deletes_match_full_recompute(spark, tmp_path):
    rng = random.Random(1)

    def generate_rows(doc_ids, line_ids, n_lines):
        return [
            (
                doc_id,
                "\n".join(
                    f"the shared line number {n}" for n in rng.sample(line_ids, n_lines)
                ),
            )
            for doc_id in doc_ids
        ]

    def assert_matches_reference(rows):
        assert to_sorted_tuples(
            LineIndex(spark, tmp_path).clean(make_docs(spark, rows))
        ) == reference_dedup_lines(rows)

    first_batch = generate_rows(range(0, 20, 2), range(60), 15)
    second_batch = generate_rows(range(1, 25, 2), range(6000), 2000)
    index = LineIndex(spark, tmp_path)
    index.insert(make_docs(spark, first_batch))
    index.insert(make_docs(spark, second_batch + first_batch[:3]))
    assert index.filter().n_shards > 1
    assert_matches_reference(first_batch + second_batch)

    state = Versions(spark, tmp_path).latest()
    index.insert(make_docs(spark, first_batch))
    index.delete(spark.range(500, 502))
    assert Versions(spark, tmp_path).latest() == state

    index.delete(make_docs(spark, second_batch + first_batch[-1:]).select("doc_id"))
    assert_matches_reference(first_batch[:-1])
    shards = [Shard(row.buckets, row.stash) for row in index.filter().shards.collect()]
    assert (
        sum(slot > 0 for shard in shards for slots in shard.slots for slot in slots)
        == index.common_keys().count()
    )

    index.insert(make_docs(spark, first_batch[-1:]))
    index.compact()
    index.delete(spark.range(1))
    assert_matches_reference(first_batch[1:])
    with pytest.raises(ValueError, match="was made with"):
        LineIndex(spark, tmp_path, min_docs=2)


def test_affected_since_returns_exactly_the_changed_documents(no_broadcast):
    rng = random.Random(2)
    index = LineIndex(no_broadcast)
    rows = [
        (
            doc_id,
            "\n".join(
                [
                    FOOTER,
                    *(f"the shared line number {n}" for n in rng.sample(range(40), 2)),
                ]
            ),
        )
        for doc_id in [None, *range(60)]
    ]

    def assert_affected_docs(snapshot, old_rows, new_rows):
        before, after = (
            {row[0]: row[1:] for row in reference_dedup_lines(corpus)}
            for corpus in (old_rows, new_rows)
        )
        expected = {
            doc_id: after[doc_id][2] - before[doc_id][2]
            for doc_id in before.keys() & after.keys()
            if before[doc_id] != after[doc_id]
        }
        actual = to_sorted_tuples(index.affected_since(snapshot))
        assert {
            doc_id: n_dropped - n_restored
            for doc_id, n_restored, n_dropped in actual
            if doc_id in before
        } == expected
        assert 0 < len(expected) < len(after)

    index.insert(make_docs(no_broadcast, rows[:45]))
    first_snapshot = index.snapshot()
    index.insert(make_docs(no_broadcast, rows[45:]))
    assert_affected_docs(first_snapshot, rows[:45], rows)
    second_snapshot = index.snapshot()
    index.delete(no_broadcast.range(52, 60))
    index.compact()
    assert_affected_docs(second_snapshot, rows, rows[:53])
    assert index.affected_since(index.snapshot()).isEmpty()


def test_small_update_rewrites_one_filter_shard(spark, tmp_path):
    shared_text = "\n".join(f"the shared line number {n}" for n in range(9000))
    rows = [(doc_id, shared_text if doc_id < 3 else FOOTER) for doc_id in range(6)]
    index = LineIndex(spark, tmp_path)
    index.insert(make_docs(spark, rows[:3]))
    index.insert(make_docs(spark, rows[3:]))
    n_shards = index.filter().n_shards
    assert n_shards > 4 and index.filter().shards.count() == n_shards
    assert spark.read.parquet(f"{tmp_path}/filter/added").count() == n_shards + 1
    assert to_sorted_tuples(
        index.clean(make_docs(spark, rows))
    ) == reference_dedup_lines(rows)


def test_false_positives_and_failed_commits_do_not_drop_lines(
    spark, tmp_path, monkeypatch
):
    rows = [
        (doc_id, f"{FOOTER}\nthis is the text of number {doc_id}")
        for doc_id in range(4)
    ]
    LineIndex(spark, tmp_path).insert(make_docs(spark, rows[:3]))
    monkeypatch.setattr(
        CuckooFilter, "likely_members", lambda _, lines, spread_by: lines
    )
    monkeypatch.setattr(Versions, "commit", None)
    with pytest.raises(TypeError):
        LineIndex(spark, tmp_path).insert(make_docs(spark, rows[3:]))
    assert to_sorted_tuples(
        LineIndex(spark, tmp_path).clean(make_docs(spark, rows[:3]))
    ) == reference_dedup_lines(rows[:3])


def test_common_line_losses_match_equivalent_sql(spark):
    data_dir = get_sample_data_dir("sf0.01")
    expected = run_duckdb_sql(data_dir, equivalent_sql("common_line_losses"))
    assert any(expected["n_dropped"].to_pylist())
    assert_same_rows(queries.common_line_losses(spark, data_dir), expected)


def test_replace_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    notice = "Another line that many documents share."
    before = {
        None: FOOTER,
        1: f"{FOOTER}\n{notice}",
        2: FOOTER,
        3: f"{FOOTER}\n{notice}",
        4: FOOTER,
        9: FOOTER,
    }
    updates = {
        None: "",
        1: before[1],
        2: f"{FOOTER}\n{notice}",
        4: None,
        5: notice,
        9: "the keeper has a new text",
    }
    index = LineIndex(spark, tmp_path)
    versions = Versions(spark, tmp_path)
    index.insert(make_docs(spark, before.items()))
    docs = with_clashing_columns(make_docs(spark, [*updates.items()] * 2))
    state = versions.latest()

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LineIndex, "_insert", raise_interrupted)
        index.replace(docs)
    assert versions.latest() == state

    index.replace(docs)
    after = [*(before | updates).items()]
    state = versions.latest()
    assert to_sorted_tuples(
        LineIndex(spark, tmp_path).clean(make_docs(spark, after))
    ) == reference_dedup_lines(after)
    index.replace(docs)
    assert versions.latest() == state
