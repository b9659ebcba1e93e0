"""Helpers for building small test tables and comparing results."""

import os
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyrail.catalog import SCHEMAS
from tallyrail.operators.frames import literal_frame


def get_sample_data_dir(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def append_rows(
    data_dir: Path, table_name: str, rows: Iterable[dict] | pa.Table
) -> str:
    """Append rows to a table in ``data_dir`` as a new Parquet file. Columns missing from a row are null."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        )
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    pq.write_table(rows, table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )
    return str(data_dir)


def make_synthetic_requests() -> list[dict]:
    """Generate a shuffled chat log with duplicates, tied timestamps, resets and two very long conversations."""
    rng = random.Random(11)
    questions = [
        "Now UPI",
        "just card ",
        "only OPEN",
        "restrict: Kavela",
        "just essential",
        "now occupied",
    ]
    questions += ["?", "", None]
    replies = [
        "SELECT 😀 FROM t\nwhere a group by b",
        "SQL: SELECT _limit, élimit",
        "x ORDER  BY y Limit 1 WHERE",
        None,
    ]
    rows = [
        {
            "request_id": request_id,
            "conversation_id": (
                conversation_id := rng.choice(
                    ["wall"] * 5 + ["kiosk"] * 5 + ["a", "A", "", None]
                )
            ),
            "request_ts": datetime(2026, 3, 7)
            + timedelta(minutes=25 * rng.randrange(200)),
            "request_type": (
                "reset" if conversation_id != "wall" and rng.random() < 0.1 else "ask"
            ),
            "question": rng.choice(questions),
            "attempts": rng.choice(
                [
                    None,
                    [],
                    [None],
                    *([{"model_reply": "x"}, {"model_reply": r}] for r in replies),
                ]
            ),
            "crash_error": rng.choice([None] * 9 + ["died"]),
            "fetched_rows": rng.choice([None, 3]),
        }
        for request_id in range(600)
    ]
    rows += rng.choices(rows, k=100)
    rng.shuffle(rows)
    return rows


def run_duckdb_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql).arrow())


def row_text(row: tuple) -> str:
    """Serialize a result row in the text format used by the gold results."""

    def format_cell(value: object) -> str:
        if isinstance(value, bool):
            return str(value).lower()
        if isinstance(value, int | float | Decimal):
            return str(Decimal(str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        return "<null>" if value is None else str(value)

    return " | ".join(map(format_cell, row))


def records(result: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    return sorted((tuple(row.values()) for row in records(result)), key=repr)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[dict]
) -> None:
    """Assert that the results are equal as multisets, with matching column names and a small float tolerance."""

    def is_floating_point(value: object) -> bool:
        return isinstance(
            value[0] if isinstance(value, list) and value else value, float
        )

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows,
            key=lambda row: repr(
                [value for value in row.values() if not is_floating_point(value)]
            ),
        )

    actual = sort_rows(records(actual))
    expected = sort_rows(records(expected))
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = {
                k: pytest.approx(v, rel=1e-12, abs=1e-12) if is_floating_point(v) else v
                for k, v in expected_row.items()
            }
            assert actual_row == approx_row, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def evaluate_expression(
    spark: SparkSession, expression: str, schema: str, rows: list[tuple]
) -> list:
    """Evaluate a SQL expression and return its value for each row."""
    return [
        row[0]
        for row in literal_frame(spark, rows, schema).selectExpr(expression).collect()
    ]


def get_plan_metrics(
    df: DataFrame, operator_name: str
) -> list[tuple[str, dict[str, int]]]:
    """Return the description and metrics of each matching physical plan node. ``df`` must be collected first."""
    matches = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        class_name, children = node.getClass().getSimpleName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if class_name == "AdaptiveSparkPlanExec" or class_name.endswith(
            "QueryStageExec"
        ):
            stack.append(node.plan() if "Stage" in class_name else node.executedPlan())
        elif class_name == operator_name:
            metric_names = node.metrics().keys().mkString(",").split(",")
            matches.append(
                (
                    node.toString(),
                    {name: node.metrics().apply(name).value() for name in metric_names},
                )
            )
    return matches


def count_started_jobs(spark: SparkSession) -> int:
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()
