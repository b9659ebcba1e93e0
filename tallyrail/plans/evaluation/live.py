"""Evaluate answers by running their SQL against the current business tables rather than comparing logged rows."""

from pyspark.sql import DataFrame, Row, SparkSession

from tallyrail.operators.joins import join_dimension
from tallyrail.operators.multisets import compute_result_digest
from tallyrail.plans.evaluation.comparison import RECORD_KEY
from tallyrail.plans.guardrails.dialect import StatementError
from tallyrail.plans.guardrails.runner import for_each_statement
from tallyrail.plans.guardrails.sandbox import Sandbox
from tallyrail.plans.guardrails.screen import screen
from tallyrail.sources.tables import Tables


def compute_statement_digests(sandbox: Sandbox, statements: DataFrame) -> DataFrame:
    """Run each ``statement`` and return its ``outcome``.

    Successful statements get the ``n_rows`` and ``digest`` of their full result; the others get an ``error_text``.
    """

    def execute_statement(row: Row) -> tuple:
        if row.verdict != "valid":
            return row.statement, "rejected", row.message, None, None
        try:
            with sandbox.running():
                return (
                    row.statement,
                    "ok",
                    None,
                    *compute_result_digest(sandbox.query(row.masked)).first(),
                )
        except StatementError as error:
            return row.statement, "error", str(error), None, None

    schema = "statement string, outcome string, error_text string, n_rows bigint, digest string"
    return for_each_statement(
        sandbox, screen(statements, "statement"), execute_statement, schema
    )


def eval_live_results(
    spark: SparkSession, folder: str, timeout: float | None = None
) -> DataFrame:
    """Check whether each agent statement returns the same full result set as its gold statement.

    Logged results are truncated to 50 rows and come from a small test database, where incorrect SQL can match by chance.
    Each distinct statement runs once, even if it appears in several pairs. ``is_match`` is null unless both succeed.
    """
    tables = Tables(spark, folder)
    records = tables.once("eval_records", "gold_sql", "agent_sql").dropna()
    statements = records.selectExpr(
        "explode(array(gold_sql, agent_sql)) AS statement"
    ).distinct()
    digests = compute_statement_digests(Sandbox(tables, timeout=timeout), statements)
    for side in ("gold", "agent"):
        results = digests.toDF(
            *(
                f"{side}_{suffix}"
                for suffix in ("sql", "outcome", "error", "count", "digest")
            )
        )
        records = join_dimension(records, results, f"{side}_sql", spread_by=RECORD_KEY)
    comparison_exprs = (
        "gold_outcome",
        "agent_outcome",
        "gold_count",
        "agent_count",
        "gold_digest = agent_digest AS is_match",
    )
    return records.selectExpr(
        *RECORD_KEY, *comparison_exprs, "gold_error", "agent_error"
    )
