"""Token usage and cost of the model calls made for live requests."""

from pyspark.sql import DataFrame, SparkSession

from tallyrail.functions.expressions import named_columns
from tallyrail.functions.pricing import cost_units, units_to_dollars
from tallyrail.sources.tables import Tables


def token_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate calls, tokens and estimated cost by day, provider, model and call name, including failed requests."""
    requests = Tables(spark, folder).once(
        "chat_requests", "date(request_ts) AS usage_day", "token_usage"
    )
    return (
        requests.selectExpr("usage_day", "explode(token_usage) AS entry")
        .filter("entry IS NOT NULL")
        .groupBy("usage_day", "entry.provider", "entry.model", "entry.call_name")
        .agg(
            *named_columns(
                n_calls="count(*)",
                input_tokens="coalesce(sum(entry.input_tokens), 0)",
                output_tokens="coalesce(sum(entry.output_tokens), 0)",
                cost_usd=units_to_dollars(f"sum({cost_units('entry')})"),
            )
        )
    )
