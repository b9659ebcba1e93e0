"""An isolated Spark session that restricts screened statements to reading the business tables."""

import re
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Row

from tallyrail.catalog import AS_OF_DATE, BUSINESS_TABLES, Table
from tallyrail.plans.guardrails.allow_list import check_plan
from tallyrail.plans.guardrails.analyzed import FAMILIES, Step, family_of, read_plan
from tallyrail.plans.guardrails.dialect import (
    StatementError,
    UnsupportedStatement,
    to_spark_sql,
)
from tallyrail.plans.guardrails.type_rules import apply_type_rules
from tallyrail.session import map_concurrently
from tallyrail.sources.scratch import new_scratch_path
from tallyrail.sources.stored import StoredTable
from tallyrail.sources.tables import Tables

_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    # JOIN binds tighter than a comma, and quoted identifiers keep their case. All others are already lowercased.
    "spark.sql.ansi.relationPrecedence": "true",
    "spark.sql.caseSensitive": "true",
    # Match PostgreSQL: decimal sums and products fail rather than lose precision, and 2.5e0 is a decimal literal.
    "spark.sql.decimalOperations.allowPrecisionLoss": "false",
    "spark.sql.legacy.decimal.retainFractionDigitsOnTruncate": "true",
    "spark.sql.legacy.exponentLiteralAsDecimal.enabled": "true",
    # An argument bound once to a lambda variable may be a subquery. It is passed in, never placed in the lambda body.
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true",
    "spark.sql.lateralColumnAlias.enableImplicitResolution": "false",
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
    "spark.sql.scripting.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}
_INHERITED_SETTINGS = (
    "spark.checkpoint.dir",
    "spark.sql.shuffle.partitions",
    "spark.sql.autoBroadcastJoinThreshold",
)
_MIN_READS_TO_MATERIALIZE = 4
_RESULT_FAMILIES = set(FAMILIES.values()) - {"interval"}
_CAST = "org.apache.spark.sql.catalyst.expressions.Cast"
_DATASET = "org.apache.spark.sql.classic.Dataset"
# Syntax that can read a column without its literal name: a wildcard, a quoted identifier, or a column alias list.
_IMPLICIT_COLUMN_READ = re.compile(
    rf"""(?:select|distinct|all|[,.]) ?\*|"|\b(?:natural|table)\b|\b(?:{"|".join(BUSINESS_TABLES)}) (?:as )?\w+ ?\("""
)
# SQLSTATE classes caused by the statement: unsupported feature, cardinality, data, syntax or name, limit, raised error.
_STATEMENT_SQLSTATE_CLASSES = ("0A", "21", "22", "42", "54", "P0")
_DATA_EXCEPTIONS = ("java.lang.ArithmeticException", "java.time.DateTimeException")


class Sandbox:
    """Runs statements against deduplicated business tables, as a second line of defence after screening.

    Statements are cancelled after ``timeout`` seconds, if set. Frequently read feeds are cached under
    ``cache_folder``, where later sandboxes reuse them until the feed's source files change.
    """

    def __init__(
        self,
        tables: Tables,
        today: date = AS_OF_DATE,
        *,
        timeout: float | None = None,
        cache_folder: str | None = None,
    ):
        self.today, self.timeout = today, timeout
        self.spark = tables.spark.newSession()
        inherited_settings = {
            name: tables.spark.conf.get(name, None) for name in _INHERITED_SETTINGS
        }
        for name, value in (inherited_settings | _SETTINGS).items():
            if value not in (None, self.spark.conf.get(name, None)):
                self.spark.conf.set(name, value)
        self._has_function = cache(self.spark.catalog.functionExists)
        self._written_cast = getattr(self.spark._jvm, _CAST).USER_SPECIFIED_CAST()
        self._tables = Tables(self.spark, tables.folder)
        self._cache_folder = cache_folder or new_scratch_path(tables.spark, "feeds")
        # Columns in each feed's cached copy; empty until a copy is in use.
        self._stored_columns: dict[str, set[str]] = {
            name: set() for name in BUSINESS_TABLES if tables.may_repeat(name)
        }
        for name, table in BUSINESS_TABLES.items():
            df = self._tables.landed(name)
            (
                df.dropDuplicates([table.key]) if name in self._stored_columns else df
            ).createTempView(name)

    def check_tables(self) -> None:
        """Raise if any business table file cannot be opened."""
        map_concurrently(
            self.spark, lambda name: self._tables.landed(name).count(), BUSINESS_TABLES
        )

    def prepare(self, statements: Sequence[Row]) -> None:
        """Cache the feeds that these screened statements read frequently. Call this before running each batch.

        Materializing a deduplicated copy avoids a shuffle on every read. The copy is pruned to the columns that
        the statements reference.
        """

        def cache_table(table: Table) -> None:
            queries = [
                row.masked.lower()
                for row in statements
                if row.verdict == "valid" and table.name in row.tables
            ]
            cached_columns = self._stored_columns[table.name]
            used_columns = {
                name
                for name in table.columns
                for sql in queries
                if name in sql or _IMPLICIT_COLUMN_READ.search(sql)
            }
            should_cache = cached_columns or len(queries) >= _MIN_READS_TO_MATERIALIZE
            if should_cache and not used_columns | {table.key} <= cached_columns:
                cached_df = self._copy_of(
                    table, cached_columns | used_columns | {table.key}
                )
                cached_df.createOrReplaceTempView(table.name)
                self._stored_columns[table.name] = set(cached_df.columns)

        map_concurrently(
            self.spark, cache_table, map(BUSINESS_TABLES.get, self._stored_columns)
        )

    def query(self, masked_sql: str) -> DataFrame:
        """Return the result of a statement that passed screening, given its masked SQL.

        Screening ignores schema prefixes and trusts CTE names, so table access is checked again on the analyzed plan.
        """
        sql = to_spark_sql(masked_sql, self.today, self._has_function)
        previous_sql = None
        while sql != previous_sql:
            result, plan_nodes = self._analyze(sql)
            sql, previous_sql = apply_type_rules(sql, plan_nodes), sql
        if isinstance(result, AnalysisException):
            raise result
        check_plan(sql, plan_nodes, BUSINESS_TABLES)
        if not result.columns:
            raise UnsupportedStatement("A result without columns is not supported")
        if (
            unsupported_types := {
                family_of(data_type) for _, data_type in result.dtypes
            }
            - _RESULT_FAMILIES
        ):
            raise UnsupportedStatement(
                f"A result of the type {min(unsupported_types)} is not supported"
            )
        for node in (node for node in plan_nodes if node.kind == "Expand"):
            self._check_grand_total(node)
        return result

    @contextmanager
    def running(self) -> Iterator[None]:
        """Enforce the timeout on a single statement that is built and executed inside this context.

        Errors caused by the statement are raised as :class:`StatementError`. Anything else, such as an unreadable file
        or a failed stage, propagates unchanged so that it fails the job instead of counting against the statement.
        """
        sc = self.spark.sparkContext
        job_tag = uuid.uuid4().hex
        done = threading.Event()
        timed_out = threading.Event()

        def cancel_on_timeout() -> None:
            # A statement runs as a sequence of jobs, so keep cancelling in case an attempt falls between two jobs.
            while not done.wait(0.1 if timed_out.is_set() else self.timeout):
                timed_out.set()
                sc.cancelJobsWithTag(job_tag)

        sc.addJobTag(job_tag)
        threading.Thread(target=cancel_on_timeout, daemon=True).start()
        try:
            yield
        except RecursionError as error:
            raise StatementError("The statement is nested too deeply") from error
        except (PySparkException, Py4JJavaError) as error:
            if timed_out.is_set():
                raise StatementError(
                    f"The statement ran past its time limit of {self.timeout} s"
                ) from error
            if message := _get_statement_error(error):
                raise StatementError(message.strip().splitlines()[0]) from error
            raise
        finally:
            done.set()
            sc.removeJobTag(job_tag)

    def _analyze(self, sql: str) -> tuple[DataFrame | AnalysisException, list[Step]]:
        """Return the result or the analysis error, along with the (possibly partially resolved) plan.

        The error is returned rather than raised because a rewrite may still fix it.
        """
        try:
            result = self.spark.sql(sql)
        except AnalysisException as error:
            has_plan = "plan" in dir(error._origin) and error._origin.plan().isDefined()
            return error, (
                read_plan(error._origin.plan().get(), self._written_cast)
                if has_plan
                else []
            )
        return result, read_plan(
            result._jdf.queryExecution().analyzed(), self._written_cast
        )

    def _check_grand_total(self, expand_node: Step) -> None:
        """Reject grouping sets over empty input, where Spark omits the grand total row of a ROLLUP or CUBE."""
        input_jdf = getattr(self.spark._jvm, _DATASET).ofRows(
            self.spark._jsparkSession, expand_node.inputs[0].alone()
        )
        if input_jdf.isEmpty():
            raise UnsupportedStatement("Grouping sets over no rows are not supported")

    def _copy_of(self, table: Table, columns: set[str]) -> DataFrame:
        cached_table = StoredTable(self.spark, f"{self._cache_folder}/{table.name}")
        source_version = self._tables.version(table.name)
        if cached_table.label() == source_version and columns <= set(
            cached_table.read().columns
        ):
            return cached_table.read()
        value_columns = [name for name in table.columns[1:] if name in columns] or [
            table.columns[1]
        ]
        return cached_table.replace(
            self._tables.once(table.name, *value_columns), label=source_version
        )


def _get_statement_error(error: PySparkException | Py4JJavaError) -> str | None:
    """Return the error message if the statement caused the error, otherwise None.

    The error is classified by the outermost cause that has a SQLSTATE.
    """
    if isinstance(error, AnalysisException):
        return str(error)
    cause = (
        error.java_exception
        if isinstance(error, Py4JJavaError)
        else getattr(error, "_origin", None)
    )
    while cause is not None:
        sql_state = cause.getSqlState() if "getSqlState" in dir(cause) else None
        if sql_state or cause.getClass().getName() in _DATA_EXCEPTIONS:
            return (
                cause.getMessage()
                if not sql_state or sql_state.startswith(_STATEMENT_SQLSTATE_CLASSES)
                else None
            )
        cause = cause.getCause()
    return None
