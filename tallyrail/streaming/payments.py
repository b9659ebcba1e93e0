"""Streaming jobs for payment ingestion, daily metrics and dispute matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyrail.catalog import PAYMENTS
from tallyrail.functions.expressions import any_of, case_when
from tallyrail.functions.numbers import percent
from tallyrail.operators.joins import flag_orphans
from tallyrail.plans.analytics.disputes import join_payments
from tallyrail.plans.analytics.glossary import SETTLED_SUM, SUCCESS_COUNT
from tallyrail.sources.scratch import new_scratch_path
from tallyrail.sources.stored import StoredTable
from tallyrail.sources.tables import Tables
from tallyrail.streaming.runtime import (
    BatchTable,
    upsert_totals,
    filter_by_keys,
    with_deduplication,
    start,
)

_VALIDATED_SCHEMA = f"{PAYMENTS.schema}, outcome string, destination string"
_MATCH_SCHEMA = """dispute_id bigint, transaction_id bigint, reason string, dispute_status string, merchant_id bigint,
            amount decimal(12,2), days_to_dispute int"""


def validate_payments(payments: DataFrame, parent_tables: Tables) -> DataFrame:
    """Fill in defaults and add ``outcome``: ``missing_value``, ``orphan`` or ``stored``."""
    parent_keys = {
        field.name: parent_tables.keys(field.parent) for field in PAYMENTS.foreign_keys
    }
    missing_required = any_of(
        f"{field.name} IS NULL" for field in PAYMENTS.fields if not field.nullable
    )
    outcome = case_when(
        [(missing_required, "'missing_value'"), ("is_orphan", "'orphan'")],
        otherwise="'stored'",
    )
    flagged = flag_orphans(
        payments.selectExpr(*PAYMENTS.columns_with_defaults),
        parent_keys,
        spread_by=[PAYMENTS.key],
    )
    return flagged.selectExpr(*PAYMENTS.columns, f"{outcome} AS outcome")


def start_payment_stream(
    tables: Tables, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that deduplicates and validates payments and appends them to the ``payments`` table.

    Rows are partitioned by ``destination`` (``accepted`` or ``quarantine``), with the reason in ``outcome``. Parent
    tables are reloaded for each micro-batch.
    """

    def write_batch(payments: DataFrame, batch_id: int) -> None:
        spark = payments.sparkSession
        validated = validate_payments(payments, Tables(spark, tables.folder))
        routed = validated.selectExpr(
            "*", "if(outcome = 'stored', 'accepted', 'quarantine') AS destination"
        )
        BatchTable(spark, f"{output_dir}/payments", _VALIDATED_SCHEMA).add(
            routed, batch_id, "destination"
        )

    return start(
        tables.stream("payments"),
        with_deduplication([PAYMENTS.key], output_dir, write_batch),
        output_dir,
        interval,
    )


def stream_payments_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the available payments and return all payments ingested so far with their validation outcome."""
    output_dir = output_dir or new_scratch_path(spark, "payments-stream")
    start_payment_stream(Tables(spark, data_dir), output_dir).awaitTermination()
    return (
        BatchTable(spark, f"{output_dir}/payments", _VALIDATED_SCHEMA)
        .read()
        .drop("destination")
    )


def start_daily_metrics_stream(
    tables: Tables, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the days and rails affected by each micro-batch into the ``metrics`` table."""
    key_columns = ["payment_day", "transaction_type"]
    aggregations = dict.fromkeys(["volume", "n_successes", "gmv"], "sum")

    def upsert_metrics(payments: DataFrame, batch_id: int) -> None:
        updates = payments.selectExpr(
            *key_columns,
            "1L AS volume",
            "n_successes",
            "CAST(settled AS decimal(22,2)) AS gmv",
        )
        rate_expr = f"{percent('n_successes', 'volume')} AS success_rate_pct"
        upsert_totals(
            StoredTable(payments.sparkSession, f"{output_dir}/metrics"),
            updates,
            key_columns,
            aggregations,
            batch_id,
            rate_expr,
        )

    dated_payments = (
        tables.stream("payments")
        .filter("transaction_ts IS NOT NULL")
        .selectExpr(
            PAYMENTS.key,
            "date(transaction_ts) AS payment_day",
            "transaction_type",
            f"bigint({SUCCESS_COUNT.sql}) AS n_successes",
            f"{SETTLED_SUM.sql} AS settled",
        )
    )
    return start(
        dated_payments,
        with_deduplication([PAYMENTS.key], output_dir, upsert_metrics),
        output_dir,
        interval,
    )


def stream_daily_rail_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return volume, GMV and success rate per day and rail. Late payments count toward their transaction date."""
    output_dir = output_dir or new_scratch_path(spark, "daily-metrics")
    start_daily_metrics_stream(Tables(spark, data_dir), output_dir).awaitTermination()
    return StoredTable(spark, f"{output_dir}/metrics").read().drop("n_successes")


def start_dispute_stream(
    tables: Tables, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each dispute to the ``matches`` table once both it and its payment have arrived.

    There is no limit on the delay between the two. The required columns of both feeds are persisted. New payments are
    joined to earlier disputes and new disputes to all payments, which avoids joining the two full histories.
    """
    payments = tables.stream("payments").selectExpr(
        PAYMENTS.key, "merchant_id", "amount", "date(transaction_ts) AS paid_on"
    )
    disputes = (
        tables.stream("disputes")
        .filter("transaction_id IS NOT NULL")
        .drop("resolved_date")
    )

    def match_disputes(batch_df: DataFrame, batch_id: int) -> None:
        arrivals = BatchTable(
            batch_df.sparkSession, f"{output_dir}/arrivals", batch_df.schema
        )
        matches = BatchTable(
            batch_df.sparkSession, f"{output_dir}/matches", _MATCH_SCHEMA
        )
        arrivals.add(batch_df, batch_id, "feed")

        def read_feeds(batch_filter: str) -> tuple[DataFrame, DataFrame]:
            df = arrivals.read(batch_filter)
            return (
                df.filter("feed = 'payments'").selectExpr(*payments.columns),
                df.filter("feed = 'disputes'").selectExpr(*disputes.columns),
            )

        candidate_payments, candidate_disputes = read_feeds(f"batch_id = {batch_id}")
        if batch_id > 0:
            prior_payments, prior_disputes = read_feeds(f"batch_id < {batch_id}")
            candidate_payments, candidate_disputes = (
                candidate_payments.unionByName(
                    filter_by_keys(
                        prior_payments,
                        candidate_disputes.select(PAYMENTS.key).distinct(),
                    )
                ),
                candidate_disputes.unionByName(
                    filter_by_keys(
                        prior_disputes,
                        candidate_payments.select(PAYMENTS.key).distinct(),
                    )
                ),
            )
            already_matched = filter_by_keys(
                matches.read(f"batch_id < {batch_id}"),
                candidate_disputes.select("dispute_id").distinct(),
            )
            candidate_disputes = candidate_disputes.join(
                already_matched, "dispute_id", "left_anti"
            )
        new_matches = join_payments(
            candidate_disputes.distinct(), candidate_payments
        ).selectExpr(
            "dispute_id",
            "transaction_id",
            "reason",
            "status AS dispute_status",
            "merchant_id",
            "amount",
            "datediff(opened_date, paid_on) AS days_to_dispute",
        )
        matches.add(new_matches, batch_id)

    combined_stream = payments.selectExpr("*", "'payments' AS feed").unionByName(
        disputes.selectExpr("*", "'disputes' AS feed"), allowMissingColumns=True
    )
    return start(combined_stream, match_disputes, output_dir, interval)


def stream_dispute_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return matched disputes with their payment's merchant and amount. Unmatched disputes persist across restarts."""
    output_dir = output_dir or new_scratch_path(spark, "dispute-matches")
    start_dispute_stream(Tables(spark, data_dir), output_dir).awaitTermination()
    return BatchTable(spark, f"{output_dir}/matches", _MATCH_SCHEMA).read()
