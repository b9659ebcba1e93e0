"""Load the CSV export into typed tables, enforcing every declared constraint.

The export is staged once, partitioned by table, and each line is parsed once, with all tables processed concurrently.
The typed records are validated using only their keys and positions, and the few exceptions are joined back when the
final tables are written. This avoids shuffling the full records, as long as the exceptions can be broadcast.
"""

import logging
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tallyrail.catalog import BUSINESS_TABLES, PAYMENTS, Table
from tallyrail.functions.expressions import (
    any_of,
    case_when,
    named_columns,
    quote,
    quote_all,
)
from tallyrail.functions.periods import month_start
from tallyrail.operators.duplicates import reject_duplicates
from tallyrail.operators.frames import fits_broadcast, literal_frame, union_all
from tallyrail.operators.joins import flag_orphans, materialize_unless_small
from tallyrail.plans.warehouse.export import (
    POSITION_COLUMNS,
    get_landed_records,
    parse_records,
)
from tallyrail.session import run_concurrently
from tallyrail.sources.scratch import materialize, new_scratch_path
from tallyrail.sources.stored import StoredTable, Versions
from tallyrail.sources.tables import MONTH_COLUMN, Tables
from tallyrail.sources.text_files import read_lines

log = logging.getLogger(__name__)

_QUARANTINE_SCHEMA = (
    "file_id bigint, line_no bigint, reason string, line_text string, table_name string"
)
_AUDIT_SCHEMA = "table_name string, n_records bigint, n_loaded bigint, n_rejected bigint, max_key bigint"


class Warehouse:
    """The latest committed load at a path. Any report can be run against ``tables.folder``."""

    def __init__(self, spark: SparkSession, path: str):
        commit = Versions(spark, path).required()
        self.tables = Tables(spark, f"{path}/{commit['folder']}")
        self.missing_files: list[str] = commit["missing_files"]
        self._audit = commit["audit"]

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their rejection reasons."""
        return self.tables.spark.read.schema(_QUARANTINE_SCHEMA).parquet(
            f"{self.tables.folder}/quarantine"
        )

    def audit(self) -> DataFrame:
        """Return each table's read, loaded and rejected record counts and its maximum key, all collected at write time."""
        return literal_frame(self.tables.spark, self._audit, _AUDIT_SCHEMA)


def check_row_constraints(records: DataFrame, table: Table) -> DataFrame:
    """Return each record's position and parsed values, with the first failed row-level check in ``rejection``."""
    rejection = case_when(
        [
            ("malformed", "'malformed'"),
            ("size(bad_columns) > 0", "'bad_value'"),
            (
                any_of(
                    f"length({f.name}) > {f.max_length}"
                    for f in table.fields
                    if f.max_length
                ),
                "'too_long'",
            ),
            (
                any_of(f"{f.name} IS NULL" for f in table.fields if not f.nullable),
                "'missing_value'",
            ),
        ]
    )
    return parse_records(records, table).selectExpr(
        *POSITION_COLUMNS, "row_no", *table.columns, f"{rejection} AS rejection"
    )


def check_key_constraints(
    records: DataFrame, table: Table, accepted_keys: dict[str, DataFrame]
) -> DataFrame:
    """Reject foreign key, primary key and unique constraint violations, in that order, after the row-level checks.

    Returns one row per line, with the number of its staged ``copies`` and the ``first_row`` among them.
    ``accepted_keys`` maps each parent table to the primary keys of its accepted records.
    """
    # Data small enough to broadcast also fits in one partition, which needs no shuffle, so all columns can be kept.
    is_small = fits_broadcast(records)
    retained_columns = table.columns if is_small else [table.key, *table.unique_columns]
    parent_keys = {
        field.name: accepted_keys[field.parent] for field in table.foreign_keys
    }
    validated = (
        flag_orphans(
            records.coalesce(1) if is_small else records,
            parent_keys,
            spread_by=POSITION_COLUMNS,
        )
        .selectExpr(
            "* EXCEPT (rejection)",
            "coalesce(rejection, if(is_orphan, 'orphan', NULL)) AS rejection",
        )
        .groupBy(*POSITION_COLUMNS, *retained_columns, "rejection")
        .agg(*named_columns(copies="count(*)", first_row="min(row_no)"))
    )
    reasons = {table.key: "duplicate_key"} | dict.fromkeys(
        table.unique_columns, "duplicate_unique"
    )
    for column, reason in reasons.items():
        validated = reject_duplicates(
            validated, column, POSITION_COLUMNS, reason, in_heats=not is_small
        )
    return validated if is_small else validated.drop(*table.unique_columns)


class TableValidation(NamedTuple):
    """A table's ``typed`` records, including duplicates, and its per-line validation results (``verdicts``)."""

    typed: DataFrame
    verdicts: DataFrame


@dataclass(frozen=True)
class ExportValidation:
    """The staged ``records`` of an export, and a future for each table's validation results."""

    records: DataFrame
    tables: dict[str, Future[TableValidation]]

    def accepted(self, table: Table) -> DataFrame:
        typed, results = self.tables[table.name].result()
        if set(table.columns) <= set(results.columns):
            return results.filter("rejection IS NULL").selectExpr(*table.columns)
        exceptions = results.filter("rejection IS NOT NULL OR copies > 1")
        exceptions = materialize_unless_small(
            exceptions.select(*POSITION_COLUMNS, "rejection", "first_row").toDF(
                "file", "line", "why", "row"
            )
        )
        is_excluded = expr(
            "file_id = file AND line_no = line AND (why IS NOT NULL OR row_no != row)"
        )
        return typed.join(exceptions, is_excluded, "left_anti").selectExpr(
            *table.columns
        )

    def refused(self) -> DataFrame:
        results = (future.result().verdicts for future in self.tables.values())
        rejections = (
            df.selectExpr("first_row AS row_no", "rejection") for df in results
        )
        return self.records.join(
            materialize_unless_small(union_all(rejections).dropna()), "row_no"
        ).selectExpr(
            *POSITION_COLUMNS,
            "replace(file_name, '.csv') AS table_name",
            "rejection AS reason",
            "line_text",
        )


def validate_export(
    lines: DataFrame, *consumers: Callable[[ExportValidation], object]
) -> list:
    """Validate all tables concurrently, each waiting for its parent tables, and run ``consumers`` in parallel with them."""
    landed = get_landed_records(lines, *BUSINESS_TABLES.values())
    records = materialize(
        landed.selectExpr("*", "monotonically_increasing_id() AS row_no"),
        partition_by="file_name",
    )
    validation = ExportValidation(records, {})
    thread_target = inheritable_thread_target(lines.sparkSession)

    def validate_table(table: Table) -> TableValidation:
        typed = check_row_constraints(
            records.filter(f"file_name = '{table.name}.csv'"), table
        )
        # Materialize a child table regardless of size, so it is parsed while its parents are still being validated.
        typed = (
            materialize(typed)
            if table.foreign_keys
            else materialize_unless_small(typed)
        )
        accepted_keys = {
            name: validation.tables[name]
            .result()
            .verdicts.filter("rejection IS NULL")
            .select(BUSINESS_TABLES[name].key)
            for name in {field.parent for field in table.foreign_keys}
        }
        return TableValidation(
            typed, materialize(check_key_constraints(typed, table, accepted_keys))
        )

    with ThreadPoolExecutor(len(BUSINESS_TABLES) + len(consumers)) as pool:
        for table in BUSINESS_TABLES.values():
            validation.tables[table.name] = pool.submit(
                thread_target(validate_table), table
            )
        return [
            future.result()
            for future in [
                pool.submit(thread_target(consumer), validation)
                for consumer in consumers
            ]
        ]


def check_files(lines: DataFrame) -> list[str]:
    """Log a warning for each missing export file or mismatched header, and return the missing file names."""
    headers = {
        f"{name}.csv": ",".join(table.columns)
        for name, table in BUSINESS_TABLES.items()
    }
    expected_header = case_when(
        (f"file_name = '{name}'", quote(header)) for name, header in headers.items()
    )
    export = lines.filter(f"file_name IN ({quote_all(headers)})")
    # Two separate scans read the text of the header lines only, and just the file name for all other lines.
    header_checks = export.filter("line_no = 1").selectExpr(
        "file_name", f"replace(line_text, '\"') != {expected_header} AS differs"
    )
    combined = header_checks.union(export.selectExpr("file_name", "false"))
    found_files = (
        combined.groupBy("file_name")
        .agg(*named_columns(differs="bool_or(differs)"))
        .collect()
    )
    for name in sorted(row.file_name for row in found_files if row.differs):
        log.warning(
            "A header of %s is not %s; its fields are read in that order all the same",
            name,
            headers[name],
        )
    missing = sorted(headers.keys() - {row.file_name for row in found_files})
    for name in missing:
        log.warning("The export has no %s; its table is loaded empty", name)
    return missing


def load_export(lines: DataFrame, output: str, label: str | None = None) -> Warehouse:
    """Load the export's lines, atomically replacing the eight tables and the quarantine at ``output``.

    Payments are partitioned by month, so reports can prune partitions outside their period.
    """
    spark = lines.sparkSession
    folder = Versions.new_folder()
    tables = Tables(spark, f"{output}/{folder}")

    def write_table(table: Table, validation: ExportValidation) -> dict[str, int]:
        rows = validation.accepted(table)
        by_month = table is PAYMENTS
        if by_month:
            rows = rows.selectExpr(
                "*", f"{month_start('transaction_ts')} AS {MONTH_COLUMN}"
            )
        metrics = {"n_loaded": "count(*)", "max_key": f"max({table.key})"}
        return _write_with_metrics(
            rows, tables.path(table.name), MONTH_COLUMN if by_month else None, **metrics
        )

    def write_quarantine(validation: ExportValidation) -> dict[str, int]:
        counts = {
            name: f"count(if(table_name = '{name}', 1, NULL))"
            for name in BUSINESS_TABLES
        }
        return _write_with_metrics(
            validation.refused(), f"{tables.folder}/quarantine", "table_name", **counts
        )

    def build_audit_row(
        table: Table, metrics: dict[str, int], n_rejected: int
    ) -> tuple:
        n_loaded = metrics.get("n_loaded", 0)
        has_numeric_key = table.fields[0].data_type == "bigint"
        max_key = metrics["max_key"] if n_loaded else 1
        return (
            table.name,
            n_loaded + n_rejected,
            n_loaded,
            n_rejected,
            max_key if has_numeric_key else None,
        )

    writers = [
        write_quarantine,
        *(partial(write_table, table) for table in BUSINESS_TABLES.values()),
    ]
    (rejected_counts, *load_metrics), missing = run_concurrently(
        spark, lambda: validate_export(lines, *writers), lambda: check_files(lines)
    )
    audit = [
        build_audit_row(t, metrics, rejected_counts.get(t.name, 0))
        for t, metrics in zip(BUSINESS_TABLES.values(), load_metrics)
    ]
    tables.declare_no_repeats()
    Versions(spark, output).commit(
        folder=folder, missing_files=missing, audit=audit, label=label
    )
    return Warehouse(spark, output)


def _write_with_metrics(
    rows: DataFrame, path: str, partition_by: str | None, **metrics: str
) -> dict[str, int]:
    """Write the rows and return the observed metrics, which are empty if Spark knew in advance that there are no rows."""
    observation = Observation()
    rows.observe(observation, *named_columns(**metrics)).write.parquet(
        path, partitionBy=partition_by
    )
    return observation.get


def seed_load(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load the CSV export in ``folder`` into the warehouse at ``output``, and return the load audit."""
    return load_export(
        read_lines(spark, folder, ".csv"),
        output or new_scratch_path(spark, "warehouse"),
    ).audit()


def seed_rejected_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Dry-run the load: quarantine every record it would reject, with the reason, partitioned by table.

    Rejections cascade, so the cards and payments of a rejected user are rejected as orphans.
    """
    (rejected,) = validate_export(
        read_lines(spark, folder, ".csv"), ExportValidation.refused
    )
    return StoredTable(spark, output or new_scratch_path(spark, "quarantine")).replace(
        rejected, partition_by="table_name"
    )
