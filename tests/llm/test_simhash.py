import random
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyrail.llm.components import connected_components
from tallyrail.llm.pivots import Pivots, link_fingerprints
from tallyrail.llm.simhash import drop_near_duplicates, find_near_duplicates
from tallyrail.operators.frames import literal_frame
from tests.llm.corpus import (
    documents,
    kept_clashing_columns,
    edge_case_texts,
    generate_text,
    split_words,
    with_clashing_columns,
)
from tests.support import records, to_sorted_tuples


def reference_simhash(text):
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1 if words else 0))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
        )
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def is_within_hamming_distance(left, right, max_distance=3):
    return ((left ^ right) % 2**64).bit_count() <= max_distance


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_components_match_brute_force_comparison(no_broadcast):
    rng, texts = random.Random(10), edge_case_texts()
    for _ in range(6):
        words = generate_text(rng, 300).split()
        for _ in range(12):
            words[rng.randrange(300)] = generate_text(rng, 1)
            texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints = [reference_simhash(text) for text in texts]
    ids = range(len(texts))
    expected = reference_connected_components(
        ids,
        (
            pair
            for pair in combinations(ids, 2)
            if is_within_hamming_distance(*(fingerprints[n] for n in pair))
        ),
    )
    assert any(
        not is_within_hamming_distance(fingerprints[doc_id], fingerprints[root])
        for doc_id, root in expected.items()
    )
    components_df = find_near_duplicates(documents(no_broadcast, texts))
    assert sorted(to_sorted_tuples(components_df)) == [
        (doc_id, fingerprints[doc_id], expected[doc_id]) for doc_id in ids
    ]


@pytest.mark.parametrize(
    ("distance", "families", "rows_per_slice"),
    [(3, 4, 1024), (3, 4, 16), (3, 6, 40), (5, 7, 64)],
)
def test_preserves_connectivity_across_pivot_and_slice_settings(
    spark, distance, families, rows_per_slice
):
    rng = random.Random(11)
    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    skewed_centers = centers * 3 + [centers[2]] * 500
    fingerprints = {
        to_signed_int64(
            center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
        for center in skewed_centers
    }
    fingerprints_df = literal_frame(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    pivots = Pivots(distance, families)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        edges = to_sorted_tuples(
            link_fingerprints(
                fingerprints_df, distance, pivots=pivots, rows_per_slice=rows_per_slice
            )
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    reference_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if is_within_hamming_distance(*pair, distance)
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, reference_edges)


def test_pivot_family_count_grows_with_corpus_size():
    assert [
        Pivots.for_corpus(num_rows, 3).families
        for num_rows in (0, 10**6, 10**8, 10**11)
    ] == [4, 4, 5, 6]


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = random.Random(12).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(1000, 3000))]
    edges_df = literal_frame(
        spark, [(max(edge), min(edge)) for edge in edges], "node bigint, root bigint"
    )
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 3000), 5000], 1000
    )
    assert sorted(to_sorted_tuples(connected_components(edges_df))) == sorted(
        expected.items()
    )


def test_deduplication_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    text = generate_text(random.Random(13), 3000)
    rows = [
        (7, text),
        (7, text),
        (9, f"{text} more"),
        (None, text.upper()),
        (None, "all alone"),
        (3, None),
        (2, " "),
    ]
    docs_df = with_clashing_columns(
        literal_frame(spark, rows, "doc_id bigint, text string")
    )
    actual = records(drop_near_duplicates(docs_df))
    assert sorted((row["text"], row["doc_id"]) for row in actual) == [
        (" ", 2),
        ("all alone", None),
        (text, 7),
    ]
    assert all(map(kept_clashing_columns, actual))


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
