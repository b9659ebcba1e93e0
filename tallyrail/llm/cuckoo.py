"""A sharded cuckoo filter: an approximate set of digests that supports deletion, at two to five bytes per digest.

Each digest is stored as a 16-bit fingerprint in one of two buckets of its shard. Either bucket can be derived from the
other and the fingerprint (Fan et al., "Cuckoo Filter: Practically Better Than Bloom", 2014). There are no false
negatives, and the false positive rate is about 1 in 10,000. Each shard is an 8 kB row, so a lookup takes one join and
a few comparisons.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from tallyrail.functions.expressions import any_of, named_columns
from tallyrail.llm.workers import configure_arrow_batch_size
from tallyrail.operators.joins import join_dimension

SHARD_SCHEMA = "shard int, buckets array<bigint>, stash array<int>"
BUCKETS = 1024
# Each bucket packs four 16-bit slots into one bigint. Zero marks an empty slot.
SLOTS_PER_BUCKET = 4
MAX_LOAD_FACTOR = 0.85

_MAX_KICKS = 500
_HASH_MULTIPLIER = 0x5BD1E995


def required_shard_count(n_members: int) -> int:
    """Return the number of shards needed for ``n_members``, with headroom for that count to double."""
    return max(
        1, math.ceil(2 * n_members / (MAX_LOAD_FACTOR * BUCKETS * SLOTS_PER_BUCKET))
    )


class Shard:
    """A mutable shard. Fingerprints that cannot be placed overflow into ``stash``, so none are lost."""

    def __init__(
        self, buckets: list[int] | None = None, stash: list[int] | None = None
    ):
        self.slots = (
            np.array(buckets or [0] * BUCKETS, "<i8")
            .view("<u2")
            .reshape(-1, SLOTS_PER_BUCKET)
            .tolist()
        )
        self.stash = stash or []

    def packed(self) -> dict[str, list[int]]:
        return {
            "buckets": np.array(self.slots, "<u2").view("<i8").ravel().tolist(),
            "stash": self.stash,
        }

    def insert(self, bucket: int, fingerprint: int) -> None:
        for kick in range(_MAX_KICKS):
            if self._replace(bucket, fingerprint, 0, fingerprint):
                return
            bucket = _alternate_bucket(bucket, fingerprint)
            slot = (fingerprint + kick) % SLOTS_PER_BUCKET
            fingerprint, self.slots[bucket][slot] = (
                self.slots[bucket][slot],
                fingerprint,
            )
        self.stash.append(fingerprint)

    def delete(self, bucket: int, fingerprint: int) -> None:
        if not self._replace(bucket, fingerprint, fingerprint, 0):
            self.stash.remove(fingerprint)

    def _replace(self, bucket: int, fingerprint: int, old: int, new: int) -> bool:
        for slots in (
            self.slots[bucket],
            self.slots[_alternate_bucket(bucket, fingerprint)],
        ):
            if old in slots:
                slots[slots.index(old)] = new
                return True
        return False


@dataclass(frozen=True)
class CuckooFilter:
    """A cuckoo filter with ``n_shards`` shards. ``shards`` has one row for each shard that has ever held a member."""

    shards: DataFrame
    n_shards: int

    def has_room_for(self, n_members: int) -> bool:
        return n_members <= MAX_LOAD_FACTOR * BUCKETS * SLOTS_PER_BUCKET * self.n_shards

    def changed(self, changes: DataFrame) -> DataFrame:
        """Return the shards updated by inserting each ``digest`` where ``is_member`` is true and deleting the rest.

        Only members may be deleted, and only non-members inserted. The filter is approximate, so callers must check
        membership against an exact table.
        """
        configure_arrow_batch_size(changes.sparkSession)

        @arrow_udf("buckets array<bigint>, stash array<int>")
        def apply_changes(rows: pa.Array) -> pa.Array:
            def update_shard(row: dict) -> dict:
                shard = Shard(row["buckets"], row["stash"])
                for change in row["changes"]:
                    (shard.insert if change["is_member"] else shard.delete)(
                        change["_bucket"], change["_fingerprint"]
                    )
                return shard.packed()

            result_type = pa.struct(
                [("buckets", pa.list_(pa.int64())), ("stash", pa.list_(pa.int32()))]
            )
            return pa.array((update_shard(row.as_py()) for row in rows), result_type)

        # Digests are evenly distributed, so each list is roughly bounded by the shard capacity. Deletions sort first.
        agg_columns = named_columns(
            changes="sort_array(collect_list(struct(is_member, _bucket, _fingerprint)))"
        )
        changes_by_shard = self._addressed(changes).groupBy("shard").agg(*agg_columns)
        affected = changes_by_shard.join(self.shards, "shard", "left")
        affected = affected.select(
            "shard", apply_changes(struct("buckets", "stash", "changes")).alias("new")
        )
        return affected.select("shard", "new.*")

    def likely_members(self, df: DataFrame, spread_by: list[str]) -> DataFrame:
        """Return rows whose ``digest`` is a member, plus rare false positives. A broadcast filter needs no shuffle."""
        alternate_bucket = (
            f"_bucket ^ shiftright(_fingerprint * {_HASH_MULTIPLIER}L, 16) % {BUCKETS}"
        )
        slot_matches = (
            f"shiftright(buckets[{bucket}], {16 * slot}) & 65535 = _fingerprint"
            for bucket in ("_bucket", alternate_bucket)
            for slot in range(SLOTS_PER_BUCKET)
        )
        joined = join_dimension(
            self._addressed(df), self.shards, "shard", spread_by=spread_by
        )
        return joined.filter(
            any_of([*slot_matches, "array_contains(stash, _fingerprint)"])
        ).select(*df.columns)

    def _addressed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", "shiftrightunsigned(xxhash64(digest), 1) AS _hash"
        ).selectExpr(
            *df.columns,
            f"int(shiftright(_hash, 26) % {self.n_shards}) AS shard",
            f"int(shiftright(_hash, 16) % {BUCKETS}) AS _bucket",
            "int(greatest(_hash & 65535, 1)) AS _fingerprint",
        )


def _alternate_bucket(bucket: int, fingerprint: int) -> int:
    return bucket ^ (fingerprint * _HASH_MULTIPLIER >> 16) % BUCKETS
