"""Ground-truth results from running the gold queries against the business tables."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tallyrail.catalog import BUSINESS_TABLES
from tallyrail.functions.expressions import named_columns
from tallyrail.functions.results import row_text
from tallyrail.operators.frames import literal_frame, rename_columns_by_position
from tallyrail.operators.joins import join_dimension
from tallyrail.plans.guardrails.dialect import StatementError
from tallyrail.plans.guardrails.runner import for_each_statement
from tallyrail.plans.guardrails.sandbox import Sandbox
from tallyrail.plans.guardrails.screen import screen
from tallyrail.sources.files import Location
from tallyrail.sources.scratch import new_scratch_path
from tallyrail.sources.stored import StoredTable
from tallyrail.sources.tables import Tables

log = logging.getLogger(__name__)

_STATEMENT_SCHEMA = (
    "gold_sql string, outcome string, error_text string, result_id string"
)
_RESULT_ROW_SCHEMA = "row_text string, n_times bigint, result_id string"


def run_gold_queries(
    sandbox: Sandbox,
    queries: DataFrame,
    results_path: str,
    serialize_row: Callable[[StructType], str],
) -> DataFrame:
    """Run each of the distinct ``gold_sql`` queries without a row limit and return its outcome.

    Executors write each result under ``results_path`` as distinct rows, serialized by ``serialize_row``, with counts.
    """

    def run_query(row: Row) -> tuple:
        if row.verdict != "valid":
            log.warning("Gold statement refused: %s (%s)", row.gold_sql, row.message)
            return row.gold_sql, "rejected", row.message, None
        result_id = f"r{uuid.uuid4().hex}"
        try:
            with sandbox.running():
                result = rename_columns_by_position(sandbox.query(row.masked))
                row_counts = result.groupBy(
                    *named_columns(row_text=serialize_row(result.schema))
                ).agg(*named_columns(n_times="count(*)"))
                row_counts.write.parquet(f"{results_path}/result_id={result_id}")
        except StatementError as error:
            log.warning("Gold statement failed: %s (%s)", row.gold_sql, error)
            return row.gold_sql, "error", str(error), None
        return row.gold_sql, "ok", None, result_id

    return for_each_statement(
        sandbox, screen(queries, "gold_sql"), run_query, _STATEMENT_SCHEMA
    )


def gold_rows(outcomes: DataFrame, results_path: str) -> DataFrame:
    """Read ``gold_sql``, ``row_text`` and ``n_times`` for the queries that succeeded in :func:`run_gold_queries`."""
    spark = outcomes.sparkSession
    if Location(spark, results_path).exists():
        results_df = spark.read.schema(_RESULT_ROW_SCHEMA).parquet(results_path)
    else:
        results_df = literal_frame(spark, [], _RESULT_ROW_SCHEMA)
    successful_df = join_dimension(
        results_df,
        outcomes.filter("outcome = 'ok'"),
        "result_id",
        spread_by=["row_text"],
    )
    return successful_df.select("gold_sql", "row_text", "n_times")


def gold_query_results(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    timeout: float | None = None,
) -> DataFrame:
    """Run each distinct gold query once, without a row limit, and return all result rows.

    Results are written to ``output/results`` and query outcomes to ``output/statements``. A rerun with the same
    ``output`` executes only the queries without a stored result, or all of them if a business table has changed.
    """
    tables, output = Tables(spark, folder), output or new_scratch_path(spark, "gold")
    registry = StoredTable(spark, f"{output}/statements")
    version = tables.version(*BUSINESS_TABLES)
    gold_queries = tables.landed("eval_records").select("gold_sql").dropna().distinct()

    def run_queries(queries: DataFrame) -> DataFrame:
        sandbox = Sandbox(tables, timeout=timeout, cache_folder=f"{output}/_feeds")
        return run_gold_queries(sandbox, queries, f"{output}/results", row_text)

    if registry.label() != version:
        return gold_rows(
            registry.replace(run_queries(gold_queries), label=version),
            f"{output}/results",
        )
    pending = gold_queries.join(
        registry.read().filter("outcome = 'ok'"), "gold_sql", "left_anti"
    )
    if not pending.isEmpty():
        registry.upsert(run_queries(pending), ["gold_sql"], label=version)
    return gold_rows(
        registry.read().join(gold_queries, "gold_sql", "left_semi"), f"{output}/results"
    )
