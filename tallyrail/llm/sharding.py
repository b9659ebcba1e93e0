"""Uniform random shuffle into shards of exact sizes, using only built-in Spark functions.

Under a uniformly random permutation, the row counts sent from each input partition to each shard follow a multivariate
hypergeometric distribution. It is therefore enough to sample that small matrix, permute each partition, split it into
runs of the sampled lengths, and permute each resulting shard (Gustedt, "Randomized permutations in a coarse grained
parallel environment", 2003).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    ceil,
    col,
    collect_list,
    element_at,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from tallyrail.llm.columns import binary_search_floor, let
from tallyrail.operators.frames import rename_columns_by_position
from tallyrail.operators.sequences import Sequences
from tallyrail.sources.scratch import materialize

# Broadcast the matrix if it has at most this many counts (64 MB); otherwise join it on the partition id.
MAX_BROADCAST_COUNTS = 1 << 23
# monotonically_increasing_id() stores the row index in this many low bits and the partition id in the upper bits.
_ROW_INDEX_BITS = 33
_LEVELS_PER_STAGE = 7
_SLICES_PER_TASK = 8


def shuffle_into_shards(rows: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive zero-based index within its shard.

    If the rows don't divide evenly, the first shards get one extra row. Every assignment with these sizes is equally
    likely. Assignment is independent of row values, so nulls, ties and duplicates are treated like any other row. The
    result is deterministic for a given seed and input partitioning.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    rows = rows.drop("shard", "slot")
    payload = rename_columns_by_position(rows)
    permuted = _permute_partitions(payload, seed)

    partition_sizes = materialize(permuted.groupBy("part").agg(F.count("*").alias("n")))
    num_partitions = partition_sizes.count()
    offsets = materialize(
        communication_matrix(partition_sizes, num_partitions, num_shards, seed).select(
            "part", _prefix_sums(col("counts"))
        )
    )
    assigned = permuted.join(
        (
            broadcast(offsets)
            if num_partitions * num_shards <= MAX_BROADCAST_COUNTS
            else offsets
        ),
        "part",
    ).select(
        *payload.columns,
        "position",
        binary_search_floor(col("starts"), col("place"), num_shards).alias("shard"),
        xxhash64(lit(seed), lit("arrival"), "position").alias("draw"),
    )

    # One window does both the exchange and the second permutation. Slicing by random key spreads a shard across tasks.
    num_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = max(1, (_SLICES_PER_TASK * num_tasks // num_shards).bit_length())
    shard_sequences = Sequences(
        ("shard",), ("draw", "position"), f"shiftright(draw, {64 - slice_bits})"
    )
    numbered = shard_sequences.running(assigned, "sum", ordinal="1L")
    return numbered.select(*payload.columns, "shard", col("ordinal") - 1).toDF(
        *rows.columns, "shard", "slot"
    )


def communication_matrix(
    partition_sizes: DataFrame, num_partitions: int, num_shards: int, seed: int
) -> DataFrame:
    """Sample the row ``counts`` that each partition in ``partition_sizes`` (``part``, ``n``) sends to each shard.

    All partitions start in one group whose counts are the target shard sizes. Each level splits every group in half and
    samples the first half's share of the counts. The initial group holds one count per partition and no per-row data.
    """
    total = F.sum("n")
    groups = partition_sizes.agg(
        sort_array(collect_list(struct("part", "n"))).alias("members"),
        total.alias("total"),
    )
    shard_sizes = f"transform(sequence(0, {num_shards - 1}), shard -> total div {num_shards} + int(shard < total % {num_shards}))"
    groups = groups.filter("total > 0").selectExpr(
        "members", f"{shard_sizes} AS counts"
    )

    members = col("members")
    counts = col("counts")
    sampled = col("drawn")
    midpoint = shiftright(size(members), 1)
    first_half = F.slice(members, 1, midpoint)
    second_half = F.slice(members, midpoint + 1, size(members))
    remaining = zip_with(
        counts, sampled, lambda count, sampled_count: count - sampled_count
    )
    for level in range(max(num_partitions - 1, 0).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            groups = groups.repartition(
                partition_sizes.sparkSession.sparkContext.defaultParallelism,
                members[0]["part"],
            )
        key = xxhash64(lit(seed), lit(level), members[0]["part"])
        halves = array(
            struct(first_half.alias("members"), sampled.alias("counts")),
            struct(second_half.alias("members"), remaining.alias("counts")),
        )
        split = groups.withColumn(
            "drawn",
            multivariate_hypergeometric(counts, _array_sum(first_half["n"]), key),
        )
        groups = split.select(inline(halves)).filter(size(members) > 0)
    return groups.select(members[0]["part"].alias("part"), "counts")


def multivariate_hypergeometric(
    counts: Column, num_draws: Column, key: Column
) -> Column:
    """Sample the per-category counts for ``num_draws`` items drawn without replacement, seeded by ``key``."""

    def make_state(
        sampled: Column, remaining_draws: Column, remaining_items: Column
    ) -> Column:
        return struct(
            sampled.alias("drawn"),
            remaining_draws.alias("wanted"),
            remaining_items.alias("left"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        sampled = acc["drawn"]
        remaining_draws = acc["wanted"]
        remaining_items = acc["left"] - count
        sampled_count = hypergeometric(
            count, remaining_items, remaining_draws, xxhash64(key, size(sampled))
        )
        return let(
            sampled_count,
            lambda n: make_state(
                array_append(sampled, n), remaining_draws - n, remaining_items
            ),
        )

    return aggregate(
        counts,
        make_state(array().cast("array<long>"), num_draws, _array_sum(counts)),
        sample_category,
    )["drawn"]


def hypergeometric(
    num_good: Column, num_bad: Column, num_draws: Column, key: Column
) -> Column:
    """Sample the number of good items in ``num_draws`` draws without replacement. All three counts must be bigint.

    Uses the Gumbel-max trick: the outcome maximizing log probability plus Gumbel noise has exactly the target
    distribution. Each log probability is derived from the previous one. Tails with probability below 1e-13 are skipped.
    """
    mean = num_draws.cast("double") * num_good / greatest(num_good + num_bad, lit(1))
    max_deviation = 8 * sqrt(mean) + 24
    lower_bound = greatest(lit(0), num_draws - num_bad, floor(mean - max_deviation))
    upper_bound = least(num_good, num_draws, ceil(mean + max_deviation))

    def make_state(log_p: Column, best: Column) -> Column:
        return struct(log_p.alias("log_p"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return struct(score.alias("score"), outcome.alias("outcome"))

    def score_outcome(acc: Column, outcome: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, outcome), 12) + 0.5) / 2.0**52
        best = greatest(
            acc["best"], make_candidate(acc["log_p"] - log(-log(uniform)), outcome)
        )
        pmf_ratio = (
            (num_good - outcome)
            / (outcome + 1)
            * (num_draws - outcome)
            / (num_bad - num_draws + outcome + 1)
        )
        return make_state(acc["log_p"] + log(pmf_ratio), best)

    initial_state = make_state(
        lit(0.0), make_candidate(lit(float("-inf")), lower_bound)
    )
    return aggregate(sequence(lower_bound, upper_bound), initial_state, score_outcome)[
        "best"
    ]["outcome"]


def _permute_partitions(payload: DataFrame, seed: int) -> DataFrame:
    """Add the partition id ``part``, a random index ``place`` within it, and ``position``, which encodes both.

    The result is materialized because the communication matrix is only valid for this exact partitioning.
    """
    with_sort_key = payload.withColumn(
        "draw", xxhash64(lit(seed), monotonically_increasing_id())
    )
    permuted = (
        with_sort_key.sortWithinPartitions("draw")
        .withColumn("position", monotonically_increasing_id())
        .drop("draw")
    )
    return materialize(permuted).selectExpr(
        "*",
        f"shiftright(position, {_ROW_INDEX_BITS}) AS part",
        f"position & {(1 << _ROW_INDEX_BITS) - 1} AS place",
    )


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)


def _prefix_sums(counts: Column) -> Column:
    """Return the start offset of each run, followed by the total count."""
    zero = array(lit(0)).cast("array<long>")
    return aggregate(
        counts, zero, lambda acc, count: array_append(acc, element_at(acc, -1) + count)
    ).alias("starts")
