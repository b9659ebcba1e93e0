"""Per-block computations for the k-NN graph. Pairwise scores stay in NumPy; only neighbor lists are emitted as rows.

A neighbor list is a row of ``id``, ``neighbors`` and ``scores``, sorted by descending score and then ascending id.
The first list in each block also records the block's ``scored_pairs`` count.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyrail.functions.matrices import SIMILARITY_SCALE, to_matrix

BLOCK_ROWS = 128
CONES_PER_VECTOR = 8
_MAX_PAIRS_IN_MEMORY = 1 << 19

Links = tuple[np.ndarray, np.ndarray, np.ndarray]


def partition_into_blocks(
    matrix: np.ndarray, tree_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the row indices of blocks of similar vectors, using one random projection tree per tree id.

    Splits follow randomized high-variance directions, so neighbors separated in one tree can share a block in another.
    """
    for tree_id in np.unique(tree_ids):
        rng = np.random.default_rng(tree_id)
        stack = [np.flatnonzero(tree_ids == tree_id)]
        while stack:
            block = stack.pop()
            if (n_blocks := len(block) // BLOCK_ROWS) < 2:
                yield block
                continue
            centered = matrix[block] - matrix[block].mean(axis=0)
            direction = centered @ centered[rng.integers(len(block))] @ centered
            stack += np.split(
                block[np.argsort(centered @ direction)],
                [len(block) * (n_blocks // 2) // n_blocks],
            )


def score_blocks(batch: pa.RecordBatch, dimensions: int, k: int) -> pa.RecordBatch:
    """Partition the batch into blocks and return each row's top ``k`` neighbors within its block."""
    ids, id_indices = np.unique(batch["id"], return_inverse=True)
    matrix = to_matrix(batch["vector"], dimensions)
    links = []
    scored_pairs = 0
    for block in partition_into_blocks(matrix, batch["ordering"].to_numpy()):
        scores = matrix[block] @ matrix[block].T
        nearest = np.argsort(-scores, axis=1)[:, : k + 1]
        source = np.repeat(np.arange(len(block)), nearest.shape[1])
        target = nearest.ravel()
        links.append(
            (
                id_indices[block[source]],
                id_indices[block[target]],
                scores[source, target],
            )
        )
        scored_pairs += len(block) * (len(block) - 1) // 2
    return _to_neighbor_lists(ids, _merge_top_links(links, k), scored_pairs)


def nearest_cones(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Return the indices of each row's ``CONES_PER_VECTOR`` nearest cone axes, by descending similarity."""
    results = []
    for chunk in np.array_split(
        matrix, 1 + len(matrix) * len(axes) // _MAX_PAIRS_IN_MEMORY
    ):
        distances = -chunk @ axes.T
        cones = np.argpartition(distances, CONES_PER_VECTOR, axis=1)[
            :, :CONES_PER_VECTOR
        ]
        results.append(
            np.take_along_axis(
                cones, np.take_along_axis(distances, cones, 1).argsort(axis=1), 1
            )
        )
    return np.concatenate(results)


def iter_cone_blocks(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    """Yield each cone's rows from batches sorted by ``cone``, splitting oversized cones into blocks of ``max_rows``."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        cones, start = batch["cone"].to_numpy(), 0
        while start < len(batch):
            if buffer and (
                buffer[0]["cone"][0].as_py() != cones[start]
                or sum(map(len, buffer)) == max_rows
            ):
                yield pa.Table.from_batches(buffer)
                buffer = []
            end = min(
                np.searchsorted(cones, cones[start], "right"),
                start + max_rows - sum(map(len, buffer)),
            )
            buffer.append(batch.slice(start, end - start))
            start = end
    if buffer:
        yield pa.Table.from_batches(buffer)


def score_cone(rows: pa.Table, dimensions: int, k: int) -> pa.RecordBatch:
    """Return each row's top ``k`` neighbors in the cone that meet its similarity threshold (the ``bar`` column)."""
    rows = rows.sort_by("id")
    ids = rows["id"].to_numpy()
    cutoffs = rows["bar"].to_numpy()
    matrix = to_matrix(rows["vector"], dimensions)
    segment_starts = np.arange(0, len(ids), max(1, len(ids) // (4 * k)))
    links = []
    for chunk in np.array_split(
        np.arange(len(ids)), 1 + len(ids) ** 2 // _MAX_PAIRS_IN_MEMORY
    ):
        scores = matrix[chunk] @ matrix.T
        scores[np.arange(len(chunk)), chunk] = -np.inf
        # The k-th largest segment maximum is a lower bound on the top k scores, so prune below it before sorting.
        lower_bound = np.sort(np.maximum.reduceat(scores, segment_starts, axis=1))[
            :, -min(k, len(segment_starts))
        ]
        min_scores = np.maximum(cutoffs[chunk], lower_bound) - 1 / SIMILARITY_SCALE
        source, target = np.divmod(
            np.flatnonzero(scores > min_scores[:, None]), len(ids)
        )
        links.append(
            _merge_top_links([(chunk[source], target, scores[source, target])], k)
        )
    return _to_neighbor_lists(
        ids, _merge_top_links(links, k), len(ids) * (len(ids) - 1) // 2
    )


def score_neighborhoods(
    neighborhoods: pa.Table, members: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Score the pairs within each neighborhood, skipping those where neither member is new (NN-Descent local join)."""
    members = members.sort_by("id")
    ids = members["id"].to_numpy()
    cutoffs = members["bar"].to_numpy()
    matrix = to_matrix(members["vector"], dimensions)
    links = [(ids[:0], ids[:0], cutoffs[:0])]
    n_buffered = 0
    scored_pairs = 0
    for indices, n_new in _iter_neighborhoods(neighborhoods, ids):
        vectors = matrix[indices]
        min_scores = cutoffs[indices]
        scores = vectors[:n_new] @ vectors.T
        new_source, target = np.nonzero(scores > min_scores[:n_new, None])
        new_target, old_source = np.nonzero(scores[:, n_new:] > min_scores[n_new:])
        links.append((indices[new_source], indices[target], scores[new_source, target]))
        links.append(
            (
                indices[n_new + old_source],
                indices[new_target],
                scores[new_target, n_new + old_source],
            )
        )
        scored_pairs += n_new * len(indices) - n_new * (n_new + 1) // 2
        if (n_buffered := n_buffered + len(new_source) + len(old_source)) > max(
            _MAX_PAIRS_IN_MEMORY, len(links[0][0])
        ):
            links = [_merge_top_links(links, k)]
            n_buffered = 0
    return pa.table(_to_neighbor_lists(ids, _merge_top_links(links, k), scored_pairs))


def merge_neighbor_lists(
    lists: pa.Table, k: int, exact_scores: dict[int, list[float]]
) -> pa.Table:
    """Merge each vector's current neighbor list (the row with a non-null ``vector``) with its candidate lists.

    Added links are flagged ``is_new``. For sampled vectors, ``recall`` is computed against ``exact_scores``.
    """
    current = lists.filter(pc.is_valid(lists["vector"])).sort_by("id")
    lists = pa.concat_tables(
        [current, lists.filter(pc.is_null(lists["vector"]))]
    ).combine_chunks()
    ids = current["id"].to_numpy()
    list_idx = pc.list_parent_indices(lists["neighbors"]).to_numpy()
    source = np.searchsorted(ids, lists["id"].to_numpy())[list_idx]
    neighbors, scores = (
        pc.list_flatten(lists[name]).to_numpy() for name in ("neighbors", "scores")
    )
    top = _top_link_indices(
        source, np.unique(neighbors, return_inverse=True)[1], scores, k
    )
    offsets = np.searchsorted(source[top], np.arange(len(ids) + 1)).astype(np.int32)
    recall = [
        (
            np.sum(
                scores[top[lo:hi][: len(exact)]] >= min(exact) - 1.5 / SIMILARITY_SCALE
            )
            / len(exact)
            if exact
            else None
        )
        for exact, lo, hi in zip(
            map(exact_scores.get, ids.tolist()), offsets, offsets[1:]
        )
    ]
    return pa.table(
        {
            "id": ids,
            "neighbors": pa.ListArray.from_arrays(offsets, neighbors[top]),
            "scores": pa.ListArray.from_arrays(offsets, scores[top]),
            "scored_pairs": (np.arange(len(ids)) == 0)
            * pc.sum(lists["scored_pairs"], min_count=0).as_py(),
            "is_new": pa.ListArray.from_arrays(offsets, list_idx[top] >= len(current)),
            "vector": current["vector"],
            "place": current["place"],
            "recall": pa.array(recall, pa.float64()),
        }
    )


def _iter_neighborhoods(
    table: pa.Table, ids: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """For each pivot with new members, yield its distinct members' indices in ``ids`` (new first) and the new count."""
    table = table.combine_chunks()
    pivot = np.unique(table["pivot"], return_inverse=True)[1][
        pc.list_parent_indices(table["members"]).to_numpy()
    ]
    member = np.searchsorted(ids, pc.list_flatten(table["members"]).to_numpy())
    is_new = pc.list_flatten(table["is_new"]).to_numpy()
    # A member with both a forward and a reverse link is new only if both links are new.
    keys = np.sort((pivot * len(ids) + member) * 2 + is_new)
    keys = keys[np.diff(keys >> 1, prepend=-1) > 0]
    (pivot, member), is_new = np.divmod(keys >> 1, len(ids)), keys & 1
    groups = np.split(
        member[np.argsort(pivot * 2 - is_new, kind="stable")],
        np.cumsum(np.bincount(pivot)),
    )
    return (
        (indices, int(n_new))
        for indices, n_new in zip(groups, np.bincount(pivot, is_new))
        if n_new
    )


def _merge_top_links(links: list[Links], k: int) -> Links:
    source, target, scores = map(np.concatenate, zip(*links))
    non_self = np.flatnonzero(source != target)
    top = non_self[
        _top_link_indices(source[non_self], target[non_self], scores[non_self], k)
    ]
    return (
        source[top],
        target[top],
        np.rint(scores[top] * SIMILARITY_SCALE) / SIMILARITY_SCALE,
    )


def _top_link_indices(
    source: np.ndarray, target: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the first-occurrence indices of each source's top ``k`` distinct links, sorted by source and rank.

    ``source`` and ``target`` must be small enough to pack together into one 64-bit key.
    """
    unique_idx = np.unique(source << 32 | target, return_index=True)[1]
    scaled_distances = (
        SIMILARITY_SCALE - np.rint(scores[unique_idx] * SIMILARITY_SCALE)
    ).astype(np.int64)
    ranked = unique_idx[
        np.argsort(source[unique_idx] << 32 | scaled_distances, kind="stable")
    ]
    link_counts = np.bincount(source[ranked])
    return ranked[
        np.arange(len(ranked)) - (np.cumsum(link_counts) - link_counts)[source[ranked]]
        < k
    ]


def _to_neighbor_lists(
    ids: np.ndarray, links: Links, scored_pairs: int
) -> pa.RecordBatch:
    source, target, scores = links
    unique_sources = np.union1d(source, np.arange(len(ids))[:1])
    offsets = np.append(np.searchsorted(source, unique_sources), len(source)).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "id": ids[unique_sources],
            "neighbors": pa.ListArray.from_arrays(offsets, ids[target]),
            "scores": pa.ListArray.from_arrays(offsets, scores),
            "scored_pairs": (unique_sources == 0) * scored_pairs,
        }
    )
