"""Binary Merkle trees stored as logs of their nodes in postorder.

A parent is the SHA-256 of its two children's concatenated hex digests, or of a single digest for an unpaired last node.
Each segment covers an aligned range of leaves and is built by appending every parent as soon as its children are
written. In postorder, a node's position follows from the sizes of the preceding subtrees, so the log stores no pointers
and the siblings for a proof are read from computed positions.

Segment roots become the leaves of the next tier. A segment has at most ``2 ** SEGMENT_LEVELS`` leaves, regardless of
tree size. Appending leaves to a tree rewrites only the last existing segment of each tier.
"""

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    getbit,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    transform,
    when,
)

from tallyrail.functions.expressions import named_columns, collect_ordered_list, struct
from tallyrail.operators.frames import union_all
from tallyrail.operators.joins import join_dimension, materialize_unless_small
from tallyrail.sources.scratch import materialize

SEGMENT_LEVELS = 8

_LEAF_COLUMNS = ("tree", "place", "n_places", "digest")
_EMPTY_PROOF = "CAST(array() AS array<struct<sibling:string,is_left:boolean>>)"


def position(level: str, index: str, num_leaves: str) -> str:
    """Return a SQL expression for a node's postorder position. All arguments are SQL expressions.

    The complete subtrees before leaf n contain 2n - popcount(n) nodes. A node comes ``level`` positions after its last
    leaf, since only its own descendants are written in between.
    """
    last_leaf = f"(least(shiftleft(bigint({index}) + 1, {level}), {num_leaves}) - 1)"
    return f"2 * {last_leaf} - bit_count({last_leaf}) + {level}"


def append_leaves(leaves: Sequence[str], levels: int) -> list[str]:
    """Build one segment's postorder log: the leaves and their ancestors up to ``levels`` levels above them."""
    log, stack = [], []
    for leaf_index, node in enumerate(leaves):
        log.append(node)
        for level in range(levels):
            is_right = leaf_index >> level & 1
            if not is_right and leaf_index + 1 < len(leaves):
                stack.append(node)
                break
            node = hashlib.sha256(
                (stack.pop() + node if is_right else node).encode()
            ).hexdigest()
            log.append(node)
    return log


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf and its inclusion proof."""

    def compute_parent(node: Column, step: Column) -> Column:
        pair = when(step["is_left"], concat(step["sibling"], node))
        return sha2(pair.otherwise(concat_ws("", node, step["sibling"])), 256)

    return aggregate(proof, leaf, compute_parent)


def verify_consistency(
    old_root: Column, old_size: Column, root: Column, leaf: Column, proof: Column
) -> Column:
    """Check that the first ``old_size`` leaves under ``root`` hash to ``old_root``. Null inputs give false.

    ``leaf`` is the last of these leaves, and ``proof`` is its inclusion proof in the new tree. Every subtree to its
    left was already complete and everything to its right is new, so the same proof must reproduce both roots.
    """
    last_index = old_size - 1
    new_proof = transform(
        proof,
        lambda step, level: step.withField("is_left", getbit(last_index, level) == 1),
    )
    prefix = F.slice(
        new_proof, 1, when(last_index == 0, 0).otherwise(length(F.bin(last_index)))
    )
    old_proof = transform(
        prefix,
        lambda step: step.withField("sibling", when(step["is_left"], step["sibling"])),
    )
    return coalesce(
        (root_from_proof(leaf, old_proof) == old_root)
        & (root_from_proof(leaf, new_proof) == root),
        lit(False),
    )


def number_leaves(leaves: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``place``, the zero-based index within each ``tree`` by ``order_by``, and ``n_places``, its leaf count.

    Range partitioning lets a large tree span several partitions; only the per-partition counts are shuffled by tree.
    """
    df = materialize(leaves.withColumn("row_no", monotonically_increasing_id()))
    keys = ["tree", *order_by, "row_no"]
    sorted_df = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("range", spark_partition_id())
    )
    numbered = materialize(
        sorted_df.withColumn("row_no", monotonically_increasing_id())
    )
    counts = numbered.groupBy("tree", "range").agg(
        *named_columns(n="count(*)", first_row="min(row_no)")
    )
    offsets = counts.selectExpr(
        "tree",
        "range",
        "sum(n) OVER (PARTITION BY tree ORDER BY range) - n - first_row AS shift",
        "sum(n) OVER (PARTITION BY tree) AS n_places",
    )
    with_offsets = join_dimension(
        numbered,
        materialize_unless_small(offsets),
        ["tree", "range"],
        spread_by=["row_no"],
    )
    return with_offsets.selectExpr(
        *leaves.columns, "row_no + shift AS place", "n_places"
    )


@dataclass(frozen=True)
class PostorderLog:
    """Postorder logs for any number of Merkle trees. ``tiers`` is ordered bottom-up, with one row per segment.

    A row holds the ``nodes`` of one ``segment`` of a ``tree``: ``width`` leaves and the ``levels`` levels above them.
    In the top tier, every tree has a single segment whose last node is the root.
    """

    tiers: Sequence[DataFrame] = ()

    def extend(
        self, leaves: DataFrame, store: Callable[[DataFrame, int], DataFrame]
    ) -> "PostorderLog":
        """Append leaf rows with a ``digest``. Their indices must continue from the last leaf of each tree.

        ``store`` persists a tier's new segments under the tier index and reads them back.
        """
        max_leaves = leaves.agg(F.max("n_places")).first()[0] or 1

        @arrow_udf("array<string>")
        def build_segments(digests: pa.Array, levels: pa.Array) -> pa.Array:
            logs = (
                append_leaves(segment.as_py(), height)
                for segment, height in zip(digests, levels.to_pylist())
            )
            return pa.array(logs, pa.list_(pa.string()))

        tiers = []
        digests = named_columns(digests=collect_ordered_list("digest", "place"))
        for tier_index in range(
            max(
                1,
                len(self.tiers),
                math.ceil((max_leaves - 1).bit_length() / SEGMENT_LEVELS),
            )
        ):
            if tier_index < len(self.tiers):
                leaves = leaves.select(*_LEAF_COLUMNS).union(
                    _read_tail_leaves(self.tiers[tier_index], leaves)
                )
            segments = leaves.groupBy(
                "tree", "n_places", *named_columns(segment=_segment_index("place"))
            ).agg(*digests)
            levels_expr = f"if(n_places = 1, 0, least(length(bin(n_places - 1)), {SEGMENT_LEVELS})) AS levels"
            segments = segments.selectExpr("*", "size(digests) AS width", levels_expr)
            tier = updates = store(
                segments.withColumn("nodes", build_segments("digests", "levels")).drop(
                    "digests"
                ),
                tier_index,
            )
            if tier_index < len(self.tiers):
                tier = updates.unionByName(
                    self.tiers[tier_index].join(
                        updates, ["tree", "segment"], "left_anti"
                    )
                )
            tiers.append(tier)
            # A newly added tier must also include the trees that received no new leaves.
            leaves = (updates if tier_index + 1 < len(self.tiers) else tier).selectExpr(
                "tree",
                "segment AS place",
                f"{_segment_index('n_places - 1')} + 1 AS n_places",
                "element_at(nodes, -1) AS digest",
            )
        return PostorderLog(tiers)

    def sizes(self) -> DataFrame:
        return _last_segments(self.tiers[0]).select("tree", "n_places")

    def roots(self) -> DataFrame:
        return self.tiers[-1].selectExpr("tree", "element_at(nodes, -1) AS digest")

    def nodes(self) -> DataFrame:
        """Flatten the segments into a single postorder log per tree, with ``position``, ``level`` and ``digest``."""

        def explode_tier(tier_index: int, tier: DataFrame) -> DataFrame:
            levels = tier.selectExpr("*", "explode(sequence(0, levels)) AS up").filter(
                f"up >= {min(tier_index, 1)}"
            )
            digests = f"transform(sequence(0, shiftright(width - 1, up)), i -> nodes[{position('up', 'i', 'width')}])"
            return levels.selectExpr(
                "tree", "segment", "up", f"posexplode({digests}) AS (i, digest)"
            ).selectExpr(
                "tree",
                f"{tier_index * SEGMENT_LEVELS} + up AS level",
                f"shiftleft(segment, {SEGMENT_LEVELS} - up) + i AS index",
                "digest",
            )

        nodes = union_all(
            explode_tier(tier_index, tier) for tier_index, tier in enumerate(self.tiers)
        )
        with_sizes = join_dimension(
            nodes, materialize_unless_small(self.sizes()), "tree", spread_by=["index"]
        )
        return with_sizes.selectExpr(
            "tree",
            f"{position('level', 'index', 'n_places')} AS position",
            "level",
            "digest",
        )

    def with_proofs(
        self,
        rows: DataFrame,
        spread_by: Sequence[str],
        root_proofs: DataFrame | None = None,
    ) -> DataFrame:
        """Add the inclusion ``proof`` and ``tree_root`` for each (``tree``, ``place``), or nulls if no leaf matches.

        A proof has one step per level: the ``sibling`` (null for an unpaired node) and its ``is_left`` flag. If
        ``root_proofs`` is given, its ``proof`` for the tree is appended. The steps above a segment are computed once
        for all its leaves, and the rows are joined to their segments first, so per-leaf proofs are never shuffled.
        """
        top_tier = self.tiers[-1].selectExpr("*", "element_at(nodes, -1) AS tree_root")
        parents = (
            top_tier.selectExpr("*", f"{_EMPTY_PROOF} AS proof")
            if root_proofs is None
            else top_tier.join(root_proofs, "tree")
        )
        for tier in reversed(self.tiers[:-1]):
            parents = _extend_proofs(tier, "segment", parents, DataFrame.join)
        return _extend_proofs(
            rows,
            "place",
            parents,
            lambda *join_args: join_dimension(*join_args, "left", spread_by=spread_by),
        )


def _segment_index(place: str) -> str:
    return f"shiftright({place}, {SEGMENT_LEVELS})"


def _last_segments(tier: DataFrame) -> DataFrame:
    """Return each tree's last segment. It is rewritten whenever the tree grows, so its ``n_places`` is current."""
    return tier.filter(f"segment = {_segment_index('n_places - 1')}")


def _read_tail_leaves(tier: DataFrame, new_leaves: DataFrame) -> DataFrame:
    """Read the existing leaves that precede ``new_leaves`` from the last segment of each tree."""
    updated_trees = new_leaves.groupBy("tree").agg(
        *named_columns(first_place="min(place)", n_places="max(n_places)")
    )
    digests = (
        f"transform(sequence(0, width - 1), i -> nodes[{position('0', 'i', 'width')}])"
    )
    existing = _last_segments(tier).drop("n_places").join(updated_trees, "tree")
    existing = existing.selectExpr("*", f"posexplode({digests}) AS (i, digest)")
    existing = existing.selectExpr(
        "*", f"shiftleft(segment, {SEGMENT_LEVELS}) + i AS place"
    )
    return existing.filter("place < first_place").select(*_LEAF_COLUMNS)


def _extend_proofs(
    rows: DataFrame, place: str, segments: DataFrame, join_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Build each row's proof: the steps within the segment containing its ``place``, then that segment's proof."""

    def build_step(level: int) -> str:
        sibling = f"(shiftright({place} % {1 << SEGMENT_LEVELS}, {level}) ^ 1)"
        digest = f"if(shiftleft({sibling}, {level}) < _width, _nodes[{position(str(level), sibling, '_width')}], NULL)"
        return struct(sibling=digest, is_left=f"getbit({place}, {level}) = 1")

    segment_columns = (
        f"{name} AS _{name}"
        for name in ("segment", "width", "levels", "nodes", "proof")
    )
    keyed_rows = rows.selectExpr("*", f"{_segment_index(place)} AS _segment")
    joined = join_fn(
        keyed_rows,
        segments.selectExpr("tree", "tree_root", *segment_columns),
        ["tree", "_segment"],
    )
    steps = (
        f"slice(array({', '.join(map(build_step, range(SEGMENT_LEVELS)))}), 1, _levels)"
    )
    return joined.selectExpr(*rows.columns, f"{steps} || _proof AS proof", "tree_root")
