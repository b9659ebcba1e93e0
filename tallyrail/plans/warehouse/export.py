"""Parse the CSV export into typed records."""

from pyspark.sql import DataFrame, SparkSession

from tallyrail.catalog import PAYMENTS, Table
from tallyrail.functions.csv_fields import split_fields, parse_field
from tallyrail.functions.expressions import (
    named_columns_once,
    all_matching_cases,
    quote,
    quote_all,
)
from tallyrail.sources.text_files import read_lines

POSITION_COLUMNS = ("file_id", "line_no")


def get_landed_records(lines: DataFrame, *tables: Table) -> DataFrame:
    """Return the non-empty, non-header lines of the given tables' files, including duplicates."""
    file_names = quote_all(f"{table.name}.csv" for table in tables)
    data_lines = lines.filter(
        f"file_name IN ({file_names}) AND line_no > 1 AND line_text != ''"
    )
    return data_lines.selectExpr(*POSITION_COLUMNS, "file_name", "line_text")


def get_distinct_records(lines: DataFrame, *tables: Table) -> DataFrame:
    """Return the deduplicated result of :func:`get_landed_records`."""
    return get_landed_records(lines, *tables).distinct()


def parse_records(records: DataFrame, table: Table) -> DataFrame:
    """Parse one table's CSV lines into typed columns. Invalid lines never raise an error.

    A line with invalid quoting or the wrong number of fields is flagged ``malformed`` and all its values are null. A
    field that is invalid for its data type becomes null and is listed in ``bad_columns``.
    """
    raw_exprs = {
        field: f"get(fields, {position})" for position, field in enumerate(table.fields)
    }
    bad_column_cases = [
        (f"{field.name} IS NULL AND {expr} != ''", quote(field.name))
        for field, expr in raw_exprs.items()
        if field.data_type != "string"
    ]
    passthrough_columns = records.drop("file_name").columns
    return (
        records.selectExpr(
            *passthrough_columns, f"{split_fields('line_text')} AS fields"
        )
        .selectExpr(
            *passthrough_columns,
            f"if(size(fields) = {len(raw_exprs)}, fields, NULL) AS fields",
        )
        .select(
            "*",
            named_columns_once(
                malformed="fields IS NULL",
                **{f.name: parse_field(expr, f) for f, expr in raw_exprs.items()},
            ),
        )
        .selectExpr(
            *passthrough_columns,
            *table.columns,
            "malformed",
            f"{all_matching_cases(bad_column_cases)} AS bad_columns",
        )
    )


def seed_payments_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every record of the payments export into typed columns, flagging parse failures."""
    return parse_records(
        get_distinct_records(read_lines(spark, folder, ".csv"), PAYMENTS), PAYMENTS
    ).drop("line_text")
