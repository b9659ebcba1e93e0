"""Central definitions of the business metrics and dimensions."""

from dataclasses import dataclass

from tallyrail.functions.numbers import percent, ratio
from tallyrail.functions.periods import quarter_label, quarter_start


@dataclass(frozen=True)
class AdditiveMeasure:
    """A measure that is summed over records and therefore supports partial aggregation.

    ``sql`` is the per-record expression to sum. If it is None, the payment's dispute count is used.
    """

    name: str
    sql: str | None
    is_count: bool = False


@dataclass(frozen=True)
class Metric:
    formula: str
    totals: tuple[AdditiveMeasure, ...]


@dataclass(frozen=True)
class Dimension:
    """An attribute to group or filter by.

    ``key`` is a source column, or a column derived by ``key_sql``. If it is a foreign key, ``path`` is the join path
    starting at the referenced table; its last column holds the dimension value.
    """

    key: str
    path: tuple[str, ...] = ()
    key_sql: str | None = None
    label_sql: str | None = None

    @property
    def key_column(self) -> str:
        return f"{self.key_sql or self.key} AS {self.key}"

    @property
    def own_label(self) -> str:
        """The SQL expression for the value of a dimension that has no join path."""
        return self.label_sql or self.key


@dataclass(frozen=True)
class Subject:
    """The metrics and dimensions available for one table."""

    metrics: dict[str, Metric]
    dimensions: dict[str, Dimension]


RECORD_COUNT = AdditiveMeasure("n_records", "1", is_count=True)
SUCCESS_COUNT = AdditiveMeasure(
    "n_successes", "int(status <=> 'SUCCESS')", is_count=True
)
FAILURE_COUNT = AdditiveMeasure("n_failures", "int(status <=> 'FAILED')", is_count=True)
AMOUNT_COUNT = AdditiveMeasure("n_amounts", "int(amount IS NOT NULL)", is_count=True)
ACTIVE_COUNT = AdditiveMeasure("n_active", "int(is_active <=> true)", is_count=True)
AMOUNT_SUM = AdditiveMeasure("amount_sum", "amount")
SETTLED_SUM = AdditiveMeasure("settled_sum", "if(status = 'SUCCESS', amount, NULL)")
DISPUTE_COUNT = AdditiveMeasure("n_disputes", None)
# This measure has no per-record value. Records are first aggregated by payer, then each payer is counted once.
PAYER_COUNT = AdditiveMeasure("n_payers", "0")

# Dimension keys whose cardinality grows with the business.
HIGH_CARDINALITY_KEYS = ("merchant_id", "card_id", "user_id")

_REGION = Dimension("state_code", ("region",))

SUBJECTS = {
    "payments": Subject(
        metrics={
            # Volume is a transaction count, not a monetary amount.
            "volume": Metric("coalesce(n_records, 0)", (RECORD_COUNT,)),
            "success_count": Metric("coalesce(n_successes, 0)", (SUCCESS_COUNT,)),
            "dispute_count": Metric("coalesce(n_disputes, 0)", (DISPUTE_COUNT,)),
            "transacting_users": Metric("coalesce(n_payers, 0)", (PAYER_COUNT,)),
            # Gross merchandise value includes successful payments only.
            "gmv": Metric("CAST(settled_sum AS decimal(22,2))", (SETTLED_SUM,)),
            "avg_amount": Metric(
                ratio("amount_sum", "n_amounts", 12, 2), (AMOUNT_SUM, AMOUNT_COUNT)
            ),
            # The denominator includes pending and unknown statuses.
            "success_rate_pct": Metric(
                percent("n_successes", "n_records"), (SUCCESS_COUNT, RECORD_COUNT)
            ),
            "failed_pct": Metric(
                percent("n_failures", "n_records"), (FAILURE_COUNT, RECORD_COUNT)
            ),
            "dispute_rate_pct": Metric(
                percent("n_disputes", "n_successes", 18, 4),
                (DISPUTE_COUNT, SUCCESS_COUNT),
            ),
        },
        dimensions={
            "total": Dimension("everything", key_sql="true", label_sql="'all'"),
            "rail": Dimension("transaction_type"),
            "transaction_type": Dimension("transaction_type"),
            "status": Dimension("status"),
            "quarter": Dimension(
                "quarter_start",
                key_sql=quarter_start("transaction_ts"),
                label_sql=quarter_label("quarter_start"),
            ),
            # The state where the payment was made, not the payer's home state.
            "state_code": Dimension("state_code"),
            "region": _REGION,
            "merchant_name": Dimension("merchant_id", ("merchant_name",)),
            "category": Dimension("merchant_id", ("category_id", "category_name")),
            "category_group": Dimension(
                "merchant_id", ("category_id", "category_group")
            ),
            # The settlement bank receives the merchant's proceeds; the issuing bank issued the payer's card.
            "settlement_bank_id": Dimension("merchant_id", ("settlement_bank_id",)),
            "settlement_bank": Dimension(
                "merchant_id", ("settlement_bank_id", "bank_name")
            ),
            "issuing_bank_id": Dimension("card_id", ("bank_id",)),
            "issuing_bank": Dimension("card_id", ("bank_id", "bank_name")),
            "card_network": Dimension("card_id", ("card_network",)),
            "segment": Dimension("user_id", ("user_segment",)),
        },
    ),
    "disputes": Subject(
        metrics={"dispute_count": Metric("coalesce(n_records, 0)", (RECORD_COUNT,))},
        dimensions={"reason": Dimension("reason"), "status": Dimension("status")},
    ),
    "users": Subject(
        metrics={
            "user_count": Metric("coalesce(n_records, 0)", (RECORD_COUNT,)),
            # Based on the account's is_active flag, not on recent activity.
            "active_users": Metric("coalesce(n_active, 0)", (ACTIVE_COUNT,)),
        },
        dimensions={
            "segment": Dimension("user_segment"),
            "state_code": Dimension("state_code"),
            "region": _REGION,
        },
    ),
    "merchants": Subject(
        metrics={"merchant_count": Metric("coalesce(n_records, 0)", (RECORD_COUNT,))},
        dimensions={
            "category": Dimension("category_id", ("category_name",)),
            "category_group": Dimension("category_id", ("category_group",)),
            "settlement_bank": Dimension("settlement_bank_id", ("bank_name",)),
            "state_code": Dimension("state_code"),
            "region": _REGION,
        },
    ),
}
