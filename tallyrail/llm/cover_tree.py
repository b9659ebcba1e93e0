"""A cover tree over one task's integer points, used to find each point's nearest centre.

Each node has a routing point, a radius that covers its subtree, and the sum of the subtree's points. If the second
nearest centre is more than two radii farther from the routing point than the nearest, then by the triangle inequality
the whole subtree belongs to the nearest, and its sum is used without visiting any points (based on Lang and Schubert,
"Accelerating k-Means Clustering with Cover Trees", 2023). Each tree level is vectorized with NumPy.
"""

from typing import NamedTuple

import numpy as np

LEAF_SIZE = 16
# Ratio of a parent's covering radius to the target radius of its children.
_RADIUS_SHRINK_FACTOR = 1.3
# In high dimensions a cover needs almost one ball per point. Past this cap, uncovered points join the nearest child.
_MAX_CHILDREN = 32
# Relative tolerance for square root rounding error. A centre this close to the pruning bound remains a candidate.
_ROUNDING_TOLERANCE = 1e-12
_PRUNED_DISTANCE = np.iinfo(np.int64).max


class Assignment(NamedTuple):
    """Centre assignments for whole subtrees (``nodes``) and for individual points (``places``, tree-order indices)."""

    nodes: np.ndarray
    node_centres: np.ndarray
    places: np.ndarray
    place_centres: np.ndarray


class CoverTree(NamedTuple):
    """An array-backed cover tree. ``points`` is in tree order, and ``order`` holds the original row indices.

    ``nodes`` has one row per node in level order: the start and end offsets of its points, its squared radius, its
    child count, and the sum of its points. A node's first point is its routing point.
    """

    points: np.ndarray
    order: np.ndarray
    nodes: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> "CoverTree":
        order, levels = np.arange(len(points)), []
        start = np.array([0])
        end = np.array([len(points)])
        sq_radius = _squared_norms(points - points[0]).max(keepdims=True)
        while len(start):
            to_split = (end - start > LEAF_SIZE) & (sq_radius > 0)
            indices, parent = _expand_ranges(start[to_split], end[to_split])
            child, sq_dist = _assign_children(
                points[order[indices]],
                parent,
                sq_radius[to_split] / _RADIUS_SHRINK_FACTOR**2,
            )
            child_key = parent * _MAX_CHILDREN + child
            sort_order = np.lexsort((sq_dist, child_key))
            order[indices] = order[indices[sort_order]]
            first_idx = np.flatnonzero(np.diff(child_key[sort_order], prepend=-1))
            last_idx = np.flatnonzero(np.diff(child_key[sort_order], append=-1))
            n_children = np.zeros(len(start), np.int64)
            n_children[to_split] = np.bincount(parent[first_idx])
            levels.append(np.column_stack([start, end, sq_radius, n_children]))
            start = indices[first_idx]
            end = indices[last_idx] + 1
            sq_radius = sq_dist[sort_order[last_idx]]
        nodes = np.vstack(levels)
        prefix_sums = np.pad(np.cumsum(points[order], axis=0), ((1, 0), (0, 0)))
        return cls(
            points[order],
            order,
            np.hstack([nodes, prefix_sums[nodes[:, 1]] - prefix_sums[nodes[:, 0]]]),
        )

    @classmethod
    def unpack(cls, packed: list[bytes]) -> "CoverTree":
        points, order, nodes = (
            np.frombuffer(*array).astype(np.int64)
            for array in zip(packed, ("<i4", "<i4", "<i8"))
        )
        points = points.reshape(len(order), -1)
        return cls(points, order, nodes.reshape(-1, 4 + points.shape[1]))

    def pack(self) -> list[bytes]:
        return [
            array.astype(dtype).tobytes()
            for array, dtype in zip(self, ("<i4", "<i4", "<i8"))
        ]

    def assign(self, centres: np.ndarray) -> Assignment:
        """Assign points to centres top-down, pruning candidates at each level. Ties go to the lowest centre index."""
        start, end, sq_radius, n_children = self.nodes[:, :4].T
        children_end = 1 + np.cumsum(n_children)
        unique_indices = np.unique(centres, axis=0, return_index=True)[1]
        nodes = np.array([0])
        candidates = np.isin(np.arange(len(centres)), unique_indices)[None]
        results = []
        while len(nodes):
            sq_dists = _candidate_distances(
                self.points[start[nodes]], centres, candidates
            )
            upper_bound = (
                np.sqrt(sq_dists.min(axis=1)) + 2 * np.sqrt(sq_radius[nodes])
            ) * (1 + _ROUNDING_TOLERANCE)
            candidates = candidates & (np.sqrt(sq_dists) <= upper_bound[:, None])
            is_resolved = (candidates.sum(axis=1) == 1) | (sq_radius[nodes] == 0)
            is_leaf = ~is_resolved & (n_children[nodes] == 0)
            results.append(
                (
                    nodes[is_resolved],
                    sq_dists[is_resolved].argmin(axis=1),
                    nodes[is_leaf],
                    candidates[is_leaf],
                )
            )
            unresolved = nodes[~is_resolved]
            nodes, parent = _expand_ranges(
                children_end[unresolved] - n_children[unresolved],
                children_end[unresolved],
            )
            candidates = candidates[~is_resolved][parent]
        resolved_nodes, node_centres, leaves, candidates = map(
            np.concatenate, zip(*results)
        )
        indices, leaf = _expand_ranges(start[leaves], end[leaves])
        nearest = _candidate_distances(
            self.points[indices], centres, candidates[leaf]
        ).argmin(axis=1)
        return Assignment(resolved_nodes, node_centres, indices, nearest)

    def totals(self, centres: np.ndarray) -> np.ndarray:
        """Return one row per centre: the count of its assigned points, followed by their vector sum."""
        assignment = self.assign(centres)
        subtrees = self.nodes[assignment.nodes]
        leaf_points = self.points[assignment.places]
        counts = np.concatenate(
            [subtrees[:, 1] - subtrees[:, 0], np.ones(len(leaf_points), np.int64)]
        )
        partial_totals = np.column_stack(
            [counts, np.vstack([subtrees[:, 4:], leaf_points])]
        )
        totals = np.zeros((len(centres), partial_totals.shape[1]), np.int64)
        np.add.at(
            totals,
            np.concatenate([assignment.node_centres, assignment.place_centres]),
            partial_totals,
        )
        return totals

    def nearest(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centre and its squared distance to that centre, in input order."""
        assignment = self.assign(centres)
        labels = np.empty(len(self.points), np.int64)
        indices, subtree = _expand_ranges(
            self.nodes[assignment.nodes, 0], self.nodes[assignment.nodes, 1]
        )
        labels[indices], labels[assignment.places] = (
            assignment.node_centres[subtree],
            assignment.place_centres,
        )
        inverse_order = np.argsort(self.order)
        return (
            labels[inverse_order],
            _squared_norms(self.points - centres[labels])[inverse_order],
        )


def _assign_children(
    points: np.ndarray, parent: np.ndarray, sq_radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's child index within its parent and its squared distance to that child's routing point.

    In each iteration, the first uncovered point of each parent becomes the routing point of a new child.
    """
    child = np.zeros(len(points), np.int64)
    sq_dist = np.full(len(points), _PRUNED_DISTANCE)
    uncovered = np.arange(len(points))
    for child_idx in range(_MAX_CHILDREN):
        is_first = np.diff(parent[uncovered], prepend=-1) > 0
        new_sq_dist = _squared_norms(
            points[uncovered] - points[uncovered[is_first]][np.cumsum(is_first) - 1]
        )
        is_nearer = new_sq_dist < sq_dist[uncovered]
        child[uncovered[is_nearer]], sq_dist[uncovered[is_nearer]] = (
            child_idx,
            new_sq_dist[is_nearer],
        )
        uncovered = uncovered[sq_dist[uncovered] > sq_radius[parent[uncovered]]]
        if not len(uncovered):
            break
    return child, sq_dist


def _candidate_distances(
    points: np.ndarray, centres: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Compute exact squared distances from each point to its candidate centres, skipping pruned centres."""
    sq_dists = np.full(candidates.shape, _PRUNED_DISTANCE)
    for centre_idx in np.flatnonzero(candidates.any(axis=0)):
        rows = np.flatnonzero(candidates[:, centre_idx])
        sq_dists[rows, centre_idx] = _squared_norms(
            points.take(rows, axis=0) - centres[centre_idx]
        )
    return sq_dists


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of the half-open ranges and the range index of each value."""
    lengths = ends - starts
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return np.arange(len(range_idx)) + (ends - np.cumsum(lengths))[range_idx], range_idx
