"""Aggregate metrics by dimension with optional filters, using the names defined in the glossary."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from tallyrail.catalog import BUSINESS_TABLES
from tallyrail.functions.expressions import (
    all_matching_cases,
    named_columns,
    quote,
    struct,
)
from tallyrail.functions.periods import Period, in_time_range
from tallyrail.operators.frames import fits_broadcast, union_all
from tallyrail.operators.id_sets import count_distinct_ids
from tallyrail.operators.joins import join_dimension
from tallyrail.plans.analytics.glossary import (
    DISPUTE_COUNT,
    HIGH_CARDINALITY_KEYS,
    PAYER_COUNT,
    SUBJECTS,
    Dimension,
    AdditiveMeasure,
)
from tallyrail.sources.tables import Tables


@dataclass(frozen=True)
class Breakdown:
    """A metric query on one table, such as ``Breakdown(("gmv",), by=("region",)).narrow("rail", "UPI")``.

    Records with a null or unmatched foreign key go into that dimension's null group, or are dropped if ``known_only``
    is set. ``period`` restricts payments to a half-open date range. Alternatively, ``periods`` defines several named,
    possibly overlapping ranges, which become the values of the ``period`` dimension. If payments are partitioned by
    month, only the partitions covering these periods are read.
    """

    metrics: tuple[str, ...]
    by: tuple[str, ...] = ()
    subject: str = "payments"
    filters: tuple[tuple[str, tuple[object, ...]], ...] = ()
    period: tuple[date, date] | None = None
    known_only: bool = False
    periods: tuple[Period, ...] = ()

    def __post_init__(self) -> None:
        _require_known("subject", [self.subject], SUBJECTS)
        _require_known("metric", self.metrics, SUBJECTS[self.subject].metrics)
        _require_known(
            "dimension",
            [*self.by, *(name for name, _ in self.filters)],
            self._dimensions,
        )
        if not self.metrics:
            raise ValueError("A breakdown needs at least one metric")
        if (self.period or self.periods) and self.subject != "payments":
            raise ValueError("Only payments can be limited to a period")
        if (
            self.period
            and self.periods
            or len({period.name for period in self.periods}) < len(self.periods)
        ):
            raise ValueError("Give either one period, or periods with different names")

    def narrow(self, dimension: str, *values: object) -> "Breakdown":
        """Return a copy of this query filtered to records whose ``dimension`` is one of ``values``."""
        return replace(self, filters=(*self.filters, (dimension, values)))

    def run(self, tables: Tables) -> DataFrame:
        """Compute the metrics for each combination of the dimensions in ``by``."""
        df = self._shares(tables)
        if "period" in self.by:
            df = df.withColumn("period", explode("period"))
        local_dims = {
            name: self._dimensions[name]
            for name in self.by
            if not self._dimensions[name].path
        }
        joined_dims = [name for name in self.by if name not in local_dims]
        join_type = "inner" if self.known_only else "left"
        counts_payers = PAYER_COUNT in self._totals
        for name in joined_dims:
            join_key = self._dimensions[name].key
            labels = self._labels(tables, name)
            if name == joined_dims[-1] and not counts_payers:
                # Pre-aggregate by key so that a hot merchant or payer does not skew the join.
                df = self._summed(
                    df,
                    [
                        *(dimension.key for dimension in local_dims.values()),
                        *joined_dims[:-1],
                        join_key,
                    ],
                )
            if len(joined_dims) == 1 and not counts_payers:
                df = df.join(labels, join_key, join_type)
            else:
                df = join_dimension(
                    df,
                    labels,
                    join_key,
                    join_type,
                    spread_by=df.columns,
                    key_source=self._records(tables),
                )
        keys = [*(dimension.key for dimension in local_dims.values()), *joined_dims]
        if counts_payers:
            df = self._summed(df, [*keys, "user_id"]).withColumn(
                PAYER_COUNT.name, expr("int(user_id IS NOT NULL)")
            )
        aggregated_df = self._summed(df, keys)
        dimension_exprs = (
            f"{local_dims[name].own_label} AS {name}" if name in local_dims else name
            for name in self.by
        )
        return aggregated_df.selectExpr(*dimension_exprs, *self._formulas)

    def run_each(self, tables: Tables) -> DataFrame:
        """Aggregate separately by each dimension in ``by`` in one scan, keyed by ``dimension`` and ``group_value``."""
        if not self.by:
            raise ValueError("Name at least one dimension")
        if PAYER_COUNT in self._totals or "period" in self.by:
            raise ValueError(
                "Distinct payers and overlapping periods don't add up, so they need a run per dimension"
            )
        dimensions = {name: self._dimensions[name] for name in self.by}
        keys = list(dict.fromkeys(dimension.key for dimension in dimensions.values()))
        # Each grouping set replicates every record, so the low-cardinality keys share one set.
        low_cardinality_keys = [key for key in keys if key not in HIGH_CARDINALITY_KEYS]
        grouping_sets = [[key] for key in keys if key in HIGH_CARDINALITY_KEYS] + [
            low_cardinality_keys
        ] * bool(low_cardinality_keys)
        totals_by_key = (
            self._shares(tables)
            .groupingSets(grouping_sets, *keys)
            .agg(
                *self._sums,
                *named_columns(**{f"by_{key}": f"grouping({key}) = 0" for key in keys}),
            )
        )
        dimension_cases = [
            (
                f"by_{d.key}",
                struct(
                    dimension=quote(name),
                    has_path=str(bool(d.path)),
                    key=f"string({d.own_label})",
                ),
            )
            for name, d in dimensions.items()
        ]
        df = totals_by_key.selectExpr(
            f"inline({all_matching_cases(dimension_cases)})",
            *(measure.name for measure in self._totals),
        )
        group_value = "key"
        if joined_dims := [
            name for name, dimension in dimensions.items() if dimension.path
        ]:
            labels = union_all(
                self._labels(tables, name).selectExpr(
                    f"{quote(name)} AS dimension",
                    f"string({dimensions[name].key}) AS key",
                    f"string({name}) AS label",
                    "true AS is_known",
                )
                for name in joined_dims
            )
            df = df.join(labels, ["dimension", "key"], "left")
            df = df.filter("is_known OR NOT has_path") if self.known_only else df
            group_value = "if(has_path, label, key)"
        aggregated_df = df.groupBy(
            "dimension", *named_columns(group_value=group_value)
        ).agg(*self._sums)
        return aggregated_df.selectExpr("dimension", "group_value", *self._formulas)

    def run_with_follow_up(
        self, tables: Tables, dimension: str, value: object
    ) -> DataFrame:
        """Return this breakdown as ``turn_no`` 1, and the same breakdown filtered to ``value`` as ``turn_no`` 2."""
        base_df = self.run(tables)
        if dimension not in self.by:
            follow_up_df = self.narrow(dimension, value).run(tables)
            return base_df.withColumn("turn_no", lit(1)).union(
                follow_up_df.withColumn("turn_no", lit(2))
            )
        # Filtering on a grouping dimension selects a subset of the base result, so one scan covers both turns.
        n_turns = when(col(dimension) == value, 2).otherwise(1)
        return base_df.withColumn("turn_no", explode(sequence(lit(1), n_turns)))

    @property
    def _dimensions(self) -> dict[str, Dimension]:
        # A payment's periods stay in an array on a single row until after deduplication.
        periods_expr = all_matching_cases(
            (in_time_range("transaction_ts", start, end), quote(name))
            for name, start, end in self.periods
        )
        period_dim = (
            {"period": Dimension("period", key_sql=periods_expr)}
            if self.periods
            else {}
        )
        return SUBJECTS[self.subject].dimensions | period_dim

    @property
    def _totals(self) -> list[AdditiveMeasure]:
        metrics = SUBJECTS[self.subject].metrics
        return list(
            dict.fromkeys(
                measure for name in self.metrics for measure in metrics[name].totals
            )
        )

    @property
    def _sums(self) -> list[Column]:
        return named_columns(
            **{measure.name: f"sum({measure.name})" for measure in self._totals}
        )

    @property
    def _formulas(self) -> list[str]:
        return [
            f"{SUBJECTS[self.subject].metrics[name].formula} AS {name}"
            for name in self.metrics
        ]

    def _summed(self, df: DataFrame, group_cols: list[str]) -> DataFrame:
        return df.groupBy(*dict.fromkeys(group_cols)).agg(*self._sums)

    def _shares(self, tables: Tables) -> DataFrame:
        """Return the dimension keys and additive measure values of the filtered, deduplicated records."""
        table = BUSINESS_TABLES[self.subject]
        measures = self._totals
        keys = {
            self._dimensions[name].key: self._dimensions[name].key_column
            for name in self.by
        }
        if PAYER_COUNT in measures:
            keys["user_id"] = "user_id"
        measure_exprs = [
            f"{measure.sql} AS {measure.name}" for measure in measures if measure.sql
        ]
        df = self._filtered(tables).selectExpr(
            table.key, *keys.values(), *measure_exprs
        )
        if DISPUTE_COUNT in measures:
            dispute_counts = count_distinct_ids(
                tables.landed("disputes"), "dispute_id", [table.key], DISPUTE_COUNT.name
            )
            return deduplicate_and_join_payments(tables, df, dispute_counts).fillna(
                {DISPUTE_COUNT.name: 0}
            )
        use_bitmaps = (
            all(measure.is_count for measure in measures)
            and not keys.keys() & HIGH_CARDINALITY_KEYS
        )
        if use_bitmaps and tables.may_repeat(table.name):
            distinct_counts = count_distinct_ids(
                df,
                table.key,
                [*keys, *(measure.name for measure in measures)],
                "n_alike",
            )
            return distinct_counts.selectExpr(
                *keys,
                *(
                    f"n_alike * {measure.name} AS {measure.name}"
                    for measure in measures
                ),
            )
        return tables.without_repeats(table.name, df)

    def _records(self, tables: Tables) -> DataFrame:
        date_ranges = (
            [self.period]
            if self.period
            else [(period.start, period.end) for period in self.periods]
        )
        return (
            tables.payments_during(date_ranges)
            if date_ranges
            else tables.landed(self.subject)
        )

    def _filtered(self, tables: Tables) -> DataFrame:
        df = raw_df = self._records(tables)
        for name, values in self.filters:
            dimension = self._dimensions[name]
            if dimension.path:
                matching_keys = (
                    self._labels(tables, name)
                    .filter(col(name).isin(*values))
                    .select(dimension.key)
                )
                primary_key = BUSINESS_TABLES[self.subject].key
                df = join_dimension(
                    df,
                    matching_keys,
                    dimension.key,
                    "left_semi",
                    spread_by=[primary_key],
                    key_source=raw_df,
                )
            else:
                if dimension.key_sql:
                    df = df.withColumn(dimension.key, expr(dimension.key_sql))
                df = df.filter(expr(dimension.own_label).isin(*values))
        return df

    def _labels(self, tables: Tables, name: str) -> DataFrame:
        return resolve_dimension_labels(tables, self.subject, name)


def resolve_dimension_labels(tables: Tables, subject: str, name: str) -> DataFrame:
    """Build a dimension's key-to-label lookup by following the declared foreign keys. Unmatched keys are dropped."""
    dimension = SUBJECTS[subject].dimensions[name]
    table = BUSINESS_TABLES[subject].parent_of(dimension.key)
    labels = tables.landed(table.name).selectExpr(
        f"{table.key} AS _key", f"{dimension.path[0]} AS _value"
    )
    for foreign_key, column in zip(dimension.path, dimension.path[1:]):
        table = table.parent_of(foreign_key)
        parent_df = tables.landed(table.name).selectExpr(
            f"{table.key} AS _value", f"{column} AS _next"
        )
        labels = join_dimension(
            labels, parent_df, "_value", spread_by=["_key"]
        ).selectExpr("_key", "_next AS _value")
    return labels.toDF(dimension.key, name)


def deduplicate_and_join_payments(
    tables: Tables, payments: DataFrame, per_payment_df: DataFrame
) -> DataFrame:
    """Deduplicate the raw ``payments`` and left join ``per_payment_df`` on ``transaction_id``."""
    if tables.may_repeat("payments") and not fits_broadcast(per_payment_df):
        # Deduplicating on the join key alone requires a sort, but shares its shuffle with the join.
        payments = payments.dropDuplicates(["transaction_id"])
    else:
        payments = tables.without_repeats("payments", payments)
    return payments.join(per_payment_df, "transaction_id", "left")


def _require_known(kind: str, names: Iterable[str], known: dict) -> None:
    for name in names:
        if name not in known:
            raise ValueError(f"Unknown {kind} {name!r}; choose from {', '.join(known)}")
