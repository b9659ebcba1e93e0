"""Mix sources to target weights using deterministic hash-based sampling.

Each document's id is hashed to a value, ``draw``. A source is repeated for a whole number of epochs, and documents
whose hash is below a threshold are included once more. Thresholds are computed from histograms of size by source and
hash, so documents are never sorted or shuffled. Sampling is monotonic in the budget: a smaller mix is a subset of every
larger one.

Null is treated as a separate source. Null or negative sizes count as 0. Rows with the same id and source, including
null ids, have the same hash and are sampled together.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallyrail.llm.columns import column
from tallyrail.operators.frames import collect_at_most, literal_frame, union_all
from tallyrail.operators.joins import join_dimension
from tallyrail.sources.scratch import materialize

Source = str | int | None

# Weights are configured per source. Higher cardinality suggests the wrong source column and raises an error.
MAX_SOURCES = 200_000
_BUCKET_BITS = 12
_DRAW_BITS = 60
_PLAN_COLUMNS = ("origin", "budget", "source_size", "target", "epochs")


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> dict[Source, float]:
    """Assign ``weights`` round-robin to the sources, sorted by code point with null last."""
    sources = [
        row[0]
        for row in collect_at_most(
            docs.select(column(source_column)).distinct(), MAX_SOURCES
        )
    ]
    return dict(
        zip(
            sorted(sources, key=lambda source: (source is None, source)), cycle(weights)
        )
    )


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: Fraction,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate a budget by weight, capping each source at ``max_epochs`` and redistributing the excess by weight."""
    shares = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        targets[source] = min(
            budget * shares[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        budget -= targets[source]
        remaining_weight -= shares[source]
    return targets


class Mixer:
    """Computes sampling thresholds for one or more ``budgets``, each a multiple of the corpus's total ``size``.

    Sources without a weight are excluded. Every other source is sampled to within half a document of its target.
    """

    def __init__(
        self,
        docs: DataFrame,
        size: Column,
        weights: Mapping[Source, float],
        budgets: Sequence[float],
        *,
        max_epochs: int = 2,
        seed: int = 0,
        id_column: str = "doc_id",
        source_column: str = "source",
    ):
        if not budgets or min(budgets) < 0:
            raise ValueError("Give at least one budget, and no negative one")
        self._docs = docs
        self._budgets = sorted(set(map(float, budgets)))
        # Structs with null fields compare equal, so wrapping the source makes the join key null-safe.
        self._origin = struct(column(source_column).alias("source")).alias("origin")
        self._draw = shiftrightunsigned(
            xxhash64(lit(seed), column(id_column)), 64 - _DRAW_BITS
        ).alias("draw")
        sizes = materialize(
            docs.select(
                self._origin, self._draw, greatest(size, lit(0)).cast("long").alias("n")
            )
        )
        self.thresholds = _find_thresholds(
            sizes.filter("n > 0"),
            _compute_targets(sizes, weights, self._budgets, max_epochs),
        )

    def copies(self, budget: float) -> DataFrame:
        """Return every row with its source's ``source_size`` and ``target``, and its number of sampled ``copies``."""
        docs = self._docs.drop("source_size", "target", "copies")
        return self._decide(budget, docs.columns).select(
            "row.*", "source_size", "target", "copies"
        )

    def mix(self, budget: float) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy."""
        sampled = self._decide(budget, self._docs.columns).filter("copies > 0")
        return sampled.selectExpr("row", "explode(sequence(1, copies))").select("row.*")

    def _decide(self, budget: float, columns: list[str]) -> DataFrame:
        if budget not in self._budgets:
            raise ValueError(
                f"{budget} is not among the planned budgets {self._budgets}"
            )
        keyed = self._docs.select(
            struct(*map(column, columns)).alias("row"), self._origin, self._draw
        )
        joined = join_dimension(
            keyed,
            self.thresholds.filter(col("budget") == budget),
            "origin",
            spread_by=["draw"],
        )
        return joined.selectExpr("*", "epochs + int(draw < threshold) AS copies")


def _compute_targets(
    doc_sizes: DataFrame,
    weights: Mapping[Source, float],
    budgets: list[float],
    max_epochs: int,
) -> DataFrame:
    """Compute the target size per source and budget, split into full ``epochs`` and a remainder, ``wanted``."""
    sizes = dict(
        collect_at_most(doc_sizes.groupBy("origin.source").sum("n"), MAX_SOURCES)
    )
    rows = []
    for budget in budgets:
        for source, target in allocate_budget(
            sizes, weights, Fraction(budget) * sum(sizes.values()), max_epochs
        ).items():
            epochs, remainder = divmod(target, sizes[source] or 1)
            rows.append(
                (
                    {"source": source},
                    budget,
                    sizes[source],
                    float(target),
                    epochs,
                    float(remainder),
                )
            )
    origin_type = doc_sizes.schema["origin"].dataType.simpleString()
    schema = f"origin {origin_type}, budget double, source_size bigint, target double, epochs int, wanted double"
    return literal_frame(doc_sizes.sparkSession, rows, schema)


def _find_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the hash ``threshold`` that brings each source's sampled size closest to its ``wanted`` remainder.

    The first histogram covers all rows. Later passes refine only the buckets where the cumulative size reaches a
    target, until the bucket contains a single hash value. That value is included if it brings the source closer to its
    target.
    """
    results = [
        targets.filter("wanted = 0").selectExpr(*_PLAN_COLUMNS, "0L AS threshold")
    ]
    pending = targets.filter("wanted > 0").selectExpr(
        *_PLAN_COLUMNS, "wanted", "0L AS parent"
    )
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        observation = Observation()
        buckets = _find_boundary_buckets(doc_sizes, pending, shift)
        buckets = materialize(
            buckets.observe(observation, expr("count_if(low < high) AS unsettled"))
        )
        results.append(
            buckets.filter("low = high").selectExpr(
                *_PLAN_COLUMNS, "low + int(2 * wanted >= n) AS threshold"
            )
        )
        if not observation.get.get("unsettled"):
            break
        pending = buckets.filter("low < high").selectExpr(
            *_PLAN_COLUMNS, "wanted", "bucket AS parent"
        )
        keyed = doc_sizes.selectExpr(
            "origin", "draw", "n", f"shiftright(draw, {shift}) AS parent"
        )
        doc_sizes = materialize(
            join_dimension(
                keyed, pending, ["origin", "parent"], "left_semi", spread_by=["draw"]
            )
        )
    return union_all(results)


def _find_boundary_buckets(
    doc_sizes: DataFrame, pending: DataFrame, shift: int
) -> DataFrame:
    """For each pending target, find the bucket where the cumulative size reaches it and the remainder needed there."""
    histogram = (
        doc_sizes.groupBy("origin", shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("n").alias("n"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        .selectExpr("*", f"shiftright(bucket, {_BUCKET_BITS}) AS parent")
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY origin, parent ORDER BY bucket) - n AS earlier",
        )
    )
    buckets = histogram.join(pending, ["origin", "parent"]).filter(
        "earlier < wanted AND wanted <= earlier + n"
    )
    return buckets.selectExpr(
        *_PLAN_COLUMNS, "wanted - earlier AS wanted", "bucket", "n", "low", "high"
    )
