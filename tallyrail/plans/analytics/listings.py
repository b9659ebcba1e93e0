"""Reference data listings and summary counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tallyrail.functions.expressions import named_columns
from tallyrail.operators.frames import union_all
from tallyrail.operators.id_sets import count_distinct_ids
from tallyrail.operators.joins import join_dimension
from tallyrail.plans.analytics.breakdown import Breakdown
from tallyrail.sources.tables import Tables


def reference_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Return five lookups: southern states, state regions, bank codes, discretionary categories and card networks."""
    tables = Tables(spark, folder)
    states = tables.landed("states")
    null_string = "CAST(NULL AS string)"
    discretionary = tables.landed("merchant_categories").filter(
        "category_group = 'Discretionary'"
    )
    lookups = {
        "south_states": (states.filter("region = 'South'"), "state_code", "state_name"),
        "state_regions": (states, "state_code", "region"),
        "bank_codes": (tables.landed("banks"), "bank_name", "bank_code"),
        "discretionary_categories": (discretionary, "category_name", null_string),
        "card_networks": (
            tables.landed("cards").select("card_network").distinct(),
            "card_network",
            null_string,
        ),
    }
    return union_all(
        df.selectExpr(
            f"'{name}' AS list_name",
            f"{first_expr} AS first_value",
            f"{second_expr} AS second_value",
        )
        for name, (df, first_expr, second_expr) in lookups.items()
    )


def headline_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with distinct counts of premium users, open disputes, merchants and payments."""
    tables = Tables(spark, folder)
    sources = {
        "premium_users": (
            tables.landed("users").filter("user_segment = 'Premium'"),
            "user_id",
        ),
        "open_disputes": (
            tables.landed("disputes").filter("status = 'OPEN'"),
            "dispute_id",
        ),
        "merchant_count": (tables.landed("merchants"), "merchant_id"),
        "transaction_count": (tables.landed("payments"), "transaction_id"),
    }
    ids = union_all(
        df.selectExpr(f"{index} AS figure", f"{key} AS id")
        for index, (df, key) in enumerate(sources.values())
    )
    return count_distinct_ids(ids, "id", ["figure"], "n").agg(
        *named_columns(
            **{
                name: f"coalesce(max(if(figure = {index}, n, NULL)), 0)"
                for index, name in enumerate(sources)
            }
        )
    )


def merchant_directory(spark: SparkSession, folder: str) -> DataFrame:
    """List merchants that have a matching category and settlement bank, sorted by name."""
    tables = Tables(spark, folder)
    banks = tables.landed("banks").selectExpr(
        "bank_id AS settlement_bank_id", "bank_name"
    )
    merchants = tables.landed("merchants")
    for dim_df, join_key in (
        (tables.landed("merchant_categories"), "category_id"),
        (banks, "settlement_bank_id"),
    ):
        merchants = join_dimension(
            merchants, dim_df, join_key, spread_by=["merchant_id"]
        )
    directory_df = merchants.select(
        "merchant_id", "merchant_name", "category_name", "category_group", "bank_name"
    )
    return directory_df.orderBy(asc_nulls_last("merchant_name"), "merchant_id")


def premium_users_with_region(spark: SparkSession, folder: str) -> DataFrame:
    """List premium users that have a matching home state, sorted by name."""
    tables = Tables(spark, folder)
    premium_users = tables.landed("users").filter("user_segment = 'Premium'")
    return (
        join_dimension(
            premium_users, tables.landed("states"), "state_code", spread_by=["user_id"]
        )
        .select("user_id", "full_name", "state_name", "region")
        .orderBy(asc_nulls_last("full_name"), "user_id")
    )


def bank_card_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct pairs of issuing bank name and card network."""
    tables = Tables(spark, folder)
    bank_networks = tables.landed("cards").select("bank_id", "card_network").distinct()
    return (
        bank_networks.join(tables.landed("banks"), "bank_id")
        .select("bank_name", "card_network")
        .distinct()
    )


def merchants_by_category_group(spark: SparkSession, folder: str) -> DataFrame:
    """Count merchants by category group (essential or discretionary)."""
    breakdown = Breakdown(
        ("merchant_count",), ("category_group",), subject="merchants", known_only=True
    )
    return breakdown.run(Tables(spark, folder))
