"""Hamming-distance similarity join for 64-bit fingerprints, using a pivot distance table.

By the triangle inequality, two fingerprints within ``k`` bits have distances to any pivot that differ by at most ``k``.
Pairs that exceed this bound for any pivot are pruned, and only the remaining candidates are compared exactly.

The pivot distances also provide the blocking keys. Pivots are grouped into families, each of which differs from a base
pivot only within its own disjoint bit mask, so ``k`` differing bits affect at most ``k`` families. In all the others,
both fingerprints have the same coordinates relative to the base, and these coordinates identify a cell containing both.
"""

import random
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, explode, expr, xxhash64

from tallyrail.functions.expressions import named_columns
from tallyrail.operators.joins import join_dimension
from tallyrail.sources.scratch import materialize

NUM_PIVOTS = 60
ROWS_PER_SLICE = 1024
_TARGET_CELL_ROWS = 64
_MAX_SPARE_FAMILIES = 3


@dataclass(frozen=True)
class Pivots:
    """A base pivot plus ``NUM_PIVOTS`` pivots assigned round-robin to ``families``."""

    max_distance: int
    families: int

    @classmethod
    def for_corpus(cls, num_fingerprints: int, max_distance: int) -> "Pivots":
        """Choose the fewest families that keep cells small. More families give finer cells but replicate rows more."""
        for spare_families in range(1, _MAX_SPARE_FAMILIES + 1):
            if num_fingerprints <= _TARGET_CELL_ROWS * 2 ** (
                64 * spare_families / (max_distance + spare_families)
            ):
                break
        return cls(max_distance, max_distance + spare_families)

    def values(self) -> list[int]:
        rng = random.Random(self.families)
        base = rng.getrandbits(64)
        masks = [
            sum(1 << bit for bit in range(family, 64, self.families))
            for family in range(self.families)
        ]
        others = [
            base ^ (rng.getrandbits(64) & masks[i % self.families])
            for i in range(NUM_PIVOTS)
        ]
        return np.array([base, *others], np.uint64).view(np.int64).tolist()

    def distances(self) -> list[str]:
        """Return SQL expressions for the Hamming distance from the ``fingerprint`` column to each pivot."""
        return [f"bit_count(fingerprint ^ {pivot}L)" for pivot in self.values()]

    def place(self, fingerprints: DataFrame) -> DataFrame:
        """Assign each fingerprint one ``cell`` per combination of families on which a close pair could match."""
        base, *others = self.distances()
        relative = [f"{distance} - {base}" for distance in others]
        family_hashes = {
            f"family_{n}": f"xxhash64({n}, {', '.join(relative[n :: self.families])})"
            for n in range(self.families)
        }
        family_subsets = combinations(family_hashes, self.families - self.max_distance)
        cells = explode(array(*(xxhash64(*subset) for subset in family_subsets)))
        return fingerprints.select(
            "fingerprint", *named_columns(**family_hashes)
        ).select("fingerprint", cells.alias("cell"))


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    pivots: Pivots | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return edges (``node``, ``root``) between the distinct ``fingerprint`` values.

    The edges have the same connected components as the graph of all pairs within ``max_distance`` bits. Each task emits
    a spanning forest rather than the pairs themselves. Skewed cells are split into slices, and each pair of slices
    forms a tile, which keeps tasks small without missing any match. The pivots and slice size affect only performance.
    """
    if not 0 <= max_distance <= NUM_PIVOTS // 4:
        raise ValueError(f"The distance must be from 0 to {NUM_PIVOTS // 4} bits")
    pivots = pivots or Pivots.for_corpus(fingerprints.count(), max_distance)
    cells = pivots.place(fingerprints)
    cell_sizes = cells.groupBy("cell").agg(
        ceil(F.count("*") / rows_per_slice).alias("slices")
    )
    sliced = join_dimension(
        cells,
        materialize(cell_sizes.filter("slices > 2")),
        "cell",
        "left",
        spread_by=["fingerprint"],
    )
    sliced = sliced.selectExpr("*", "pmod(xxhash64(fingerprint), slices) AS own")
    tiled = sliced.selectExpr(
        "*", "explode_outer(array_remove(sequence(0, slices - 1), own)) AS other"
    ).selectExpr(
        "xxhash64(cell, least(own, other), greatest(own, other)) AS tile", "fingerprint"
    )
    # Recomputing the pivot distances is cheaper than shuffling them.
    distances_expr = (
        f"CAST(array({', '.join(pivots.distances())}) AS array<tinyint>) AS distances"
    )
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    base_distance = expr(pivots.distances()[0])
    sorted_tiles = tiled.repartition(num_partitions, "tile").sortWithinPartitions(
        "tile", base_distance, "fingerprint"
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield pa.record_batch(
                _spanning_links(*_find_close_pairs(batch, max_distance)),
                ["node", "root"],
            )

    return sorted_tiles.selectExpr("*", distances_expr).mapInArrow(
        find_edges, "node bigint, root bigint"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        pending = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from pending


def _find_close_pairs(
    batch: pa.RecordBatch, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find close pairs in all tiles with one vectorized sweep, using base pivot distance to bound the lookahead."""
    tile_ids = batch["tile"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    distances = batch["distances"].flatten().to_numpy().reshape(len(batch), -1)
    base_dist = distances[:, 0].copy()
    active = np.arange(len(batch))
    left_matches, right_matches = [], []
    for offset in count(1):
        active = active[active + offset < len(batch)]
        other = active + offset
        active = active[
            (tile_ids[active] == tile_ids[other])
            & (base_dist[other] - base_dist[active] <= max_distance)
        ]
        candidates = active[
            np.abs(distances[active] - distances[active + offset]).max(axis=1)
            <= max_distance
        ]
        left = fingerprints[candidates]
        right = fingerprints[candidates + offset]
        is_close = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        left_matches.append(left[is_close])
        right_matches.append(right[is_close])
        if not len(active):
            return np.concatenate(left_matches), np.concatenate(right_matches)


def _spanning_links(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Reduce pairs to a spanning forest that links each value to the minimum of its connected component."""
    values, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(values))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = root != np.arange(len(values))
    return [values[is_leaf], values[root[is_leaf]]]
