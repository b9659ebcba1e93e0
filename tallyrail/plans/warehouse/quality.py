"""Data quality checks on the raw extracts: declared constraints and business rules.

Violations are rare, so each check filters to the invalid rows first and deduplicates only those.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyrail.catalog import AS_OF_DATE, BUSINESS_TABLES, PAYMENTS, Field, Table
from tallyrail.functions.expressions import (
    any_of,
    all_matching_cases,
    named_columns,
    quote,
    quote_all,
    struct,
)
from tallyrail.operators.frames import union_all
from tallyrail.operators.id_sets import (
    bit_mask_expr,
    count_distinct_ids,
    bitmap_bucket_expr,
)
from tallyrail.operators.joins import join_dimension
from tallyrail.plans.analytics.disputes import join_payments
from tallyrail.sources.scratch import materialize
from tallyrail.sources.tables import Tables

_STRING_KEY_TABLES = [
    name
    for name, table in BUSINESS_TABLES.items()
    if table.fields[0].data_type == "string"
]


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate values in primary key and unique columns. ``n_versions = 1`` means exact duplicate rows.

    Rows with the same primary key are compared by a 64-bit hash, so full rows are never shuffled.
    """
    tables = Tables(spark, folder)

    def read_with_fingerprint(table: Table) -> DataFrame:
        hash_args = ", ".join(f"{column}, {column} IS NULL" for column in table.columns)
        return tables.landed(table.name).selectExpr(
            "*", f"xxhash64({hash_args}) AS fingerprint"
        )

    def unpivot_keys(df: DataFrame, table: Table) -> DataFrame:
        key_columns = [table.key, *table.unique_columns]
        stack_args = ", ".join(
            f"'{column}', string({column})" for column in key_columns
        )
        return df.selectExpr(
            f"'{table.name}' AS table_name",
            f"stack({len(key_columns)}, {stack_args}) AS (column_name, key_value)",
            f"string({table.key}) AS row_key",
            "fingerprint",
        )

    # Counting versions takes two shuffles. For payments, the largest table, IDs with identical rows need only one.
    table_dfs = {
        name: read_with_fingerprint(table) for name, table in BUSINESS_TABLES.items()
    }
    agg_exprs = named_columns(n="count(*)", agree="min(fingerprint) = max(fingerprint)")
    id_stats = table_dfs["payments"].groupBy(PAYMENTS.key).agg(*agg_exprs)
    duplicate_ids = materialize(id_stats.filter("n > 1"))
    exact_duplicates = duplicate_ids.filter("agree").selectExpr(
        "'payments'",
        f"'{PAYMENTS.key}'",
        f"string({PAYMENTS.key})",
        "n AS n_rows",
        "1L AS n_versions",
    )
    conflicts = duplicate_ids.filter("NOT agree").select(PAYMENTS.key)
    if conflicts.isEmpty():
        del table_dfs["payments"]
    else:
        table_dfs["payments"] = join_dimension(
            table_dfs["payments"],
            conflicts,
            PAYMENTS.key,
            "left_semi",
            spread_by=["fingerprint"],
        )

    group_columns = ("table_name", "column_name", "key_value")
    return (
        union_all(
            unpivot_keys(df, BUSINESS_TABLES[name]) for name, df in table_dfs.items()
        )
        .filter("key_value IS NOT NULL")
        .groupBy(*group_columns, "row_key", "fingerprint")
        .agg(*named_columns(copies="count(*)"))
        .groupBy(*group_columns)
        .agg(*named_columns(n_rows="sum(copies)", n_versions="count(*)"))
        .filter("n_rows > 1")
        .union(exact_duplicates)
    )


def required_and_length_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find values that violate a NOT NULL or maximum length constraint, before defaults are applied."""
    tables = Tables(spark, folder)

    def check_table(table: Table) -> DataFrame:
        checks = [
            (field, "null", f"{field.name} IS NULL")
            for field in table.fields
            if not field.nullable
        ]
        checks += [
            (f, "too_long", f"length({f.name}) > {f.max_length}")
            for f in table.fields
            if f.max_length
        ]
        cases = [
            (cond, struct(column_name=quote(f.name), violation=quote(kind)))
            for f, kind, cond in checks
        ]
        return _find_violations(tables, table, cases)

    return union_all(map(check_table, BUSINESS_TABLES.values())).distinct()


def allowed_value_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find values outside a categorical column's allowed set, with a row count for each."""
    tables = Tables(spark, folder)
    violation_dfs = []
    for table in BUSINESS_TABLES.values():
        cases = [
            (
                f"{f.name} NOT IN ({quote_all(f.allowed)})",
                struct(column_name=quote(f.name), bad_value=f.name),
            )
            for f in table.fields
            if f.allowed
        ]
        if cases:
            violation_dfs.append(_find_violations(tables, table, cases))
    grouped = union_all(violation_dfs).groupBy("table_name", "column_name", "bad_value")
    return grouped.agg(*named_columns(n_rows="count(DISTINCT row_key)"))


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign key values missing from the parent table, with a row count for each. Nulls are ignored.

    Each table is scanned twice, regardless of how many keys it has. The first pass encodes referenced and existing
    keys as bitmaps, so a single skew-free aggregation finds the missing values. There are usually few of them, and
    the second pass counts the rows that reference them in place.
    """
    tables = Tables(spark, folder)
    bucket_columns = ["parent_table", "run", "code"]

    def encode_keys(table: Table, parent_by_field: dict[Field, str]) -> DataFrame:
        """Unpivot the non-null key values and map each to a bucket and bit. Each string key gets its own bucket."""
        stack_args = [
            f"'{field.name}', '{parent}', "
            + (
                f"{field.name}, ''"
                if field.data_type == "bigint"
                else f"0L, {field.name}"
            )
            for field, parent in parent_by_field.items()
        ]
        stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (child_column, parent_table, number, code)"
        return (
            tables.landed(table.name)
            .selectExpr(
                f"'{table.name}' AS child_table",
                f"try_cast({table.key} AS bigint) AS child_key",
                stack_expr,
            )
            .filter("number IS NOT NULL AND code IS NOT NULL")
            .selectExpr(
                "*",
                f"{bitmap_bucket_expr('number')} AS run",
                f"{bit_mask_expr('number')} AS bit",
            )
        )

    references = {
        table: {field: field.parent for field in table.foreign_keys}
        for table in BUSINESS_TABLES.values()
    }
    all_keys = union_all(
        encode_keys(table, keys | {table.fields[0]: table.name})
        for table, keys in references.items()
    )
    missing_bits_expr = "bit_or(if(child_table = parent_table, 0, bit)) & ~bit_or(if(child_table = parent_table, bit, 0))"
    missing_keys = (
        all_keys.groupBy(*bucket_columns)
        .agg(*named_columns(absent=missing_bits_expr))
        .filter("absent != 0")
    )
    # Use a regular join so that AQE can split skewed partitions if there are too many missing keys to broadcast.
    orphans = (
        union_all(
            encode_keys(table, keys) for table, keys in references.items() if keys
        )
        .join(materialize(missing_keys), bucket_columns)
        .filter("absent & bit != 0")
        .selectExpr(
            "*",
            f"if(parent_table IN ({quote_all(_STRING_KEY_TABLES)}), code, string(number)) AS missing_value",
        )
    )
    return count_distinct_ids(
        orphans,
        "child_key",
        ["child_table", "child_column", "missing_value", "parent_table"],
        "n_rows",
    )


def cross_row_rule_violations(
    spark: SparkSession, folder: str, data_end: date = AS_OF_DATE
) -> DataFrame:
    """Find payments and disputes that violate a rule spanning columns, rows or tables.

    A condition that evaluates to null is not a violation. Payments are scanned twice: once for the payment and card
    rules, and once for the dispute rules.
    """
    tables = Tables(spark, folder)
    payments = tables.landed("payments")
    payment_rules = {
        "card_missing": "transaction_type = 'CARD' AND card_id IS NULL",
        "card_unexpected": "transaction_type != 'CARD' AND card_id IS NOT NULL",
        "after_data_end": f"transaction_ts > TIMESTAMP_NTZ '{data_end}'",
    }
    candidates = payments.filter(
        any_of([*payment_rules.values(), "card_id IS NOT NULL"])
    )
    cardholders = tables.landed("cards").selectExpr("card_id", "user_id AS holder_id")
    # A regular join avoids an extra pass to detect hot card IDs; AQE splits skewed partitions at runtime.
    flagged_payments = candidates.select(
        "transaction_id", "card_id", "user_id", *named_columns(**payment_rules)
    ).join(cardholders, "card_id", "left")
    outcomes = payments.select(
        "transaction_id",
        *named_columns(succeeded="status = 'SUCCESS'", paid_on="date(transaction_ts)"),
    )
    disputed_payments = join_payments(
        tables.once("disputes", "transaction_id", "opened_date"), outcomes
    )

    def build_cases(id_column: str, **conditions: str) -> list[tuple[str, str]]:
        return [
            (cond, struct(rule_name=quote(name), record_id=id_column))
            for name, cond in conditions.items()
        ]

    checks = {
        flagged_payments: build_cases(
            "transaction_id",
            **{name: name for name in payment_rules},
            card_of_other_user="holder_id != user_id",
        ),
        disputed_payments: build_cases("transaction_id", several_disputes="true")
        + build_cases(
            "dispute_id",
            dispute_not_on_success="NOT succeeded",
            opened_before_payment="opened_date < paid_on",
        ),
        tables.landed("disputes"): build_cases(
            "dispute_id",
            resolved_not_after_opened="resolved_date <= opened_date",
            open_but_resolved="status = 'OPEN' AND resolved_date IS NOT NULL",
        ),
    }
    violations = union_all(
        df.filter(any_of(cond for cond, _ in cases)).selectExpr(
            f"inline({all_matching_cases(cases)})"
        )
        for df, cases in checks.items()
    )
    violation_counts = violations.groupBy("rule_name", "record_id").agg(
        *named_columns(n="count(*)")
    )
    return violation_counts.filter("rule_name != 'several_disputes' OR n > 1").drop("n")


def _find_violations(
    tables: Tables, table: Table, cases: list[tuple[str, str]]
) -> DataFrame:
    """Return ``table_name``, ``row_key`` and the case's struct fields for each raw row and each case it matches."""
    return (
        tables.landed(table.name)
        .filter(any_of(cond for cond, _ in cases))
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"CAST({table.key} AS string) AS row_key",
            f"inline({all_matching_cases(cases)})",
        )
    )
