"""End-to-end tests for the period and corpus refresh CLI commands, from arguments to saved output."""

import pyarrow.parquet as pq
import pytest

from tallyrail import cli
from tests.support import run_duckdb_sql, get_sample_data_dir, to_sorted_tuples


@pytest.fixture
def run(spark, tmp_path_factory, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def run_command(*args):
        output_path = tmp_path_factory.mktemp("command") / "result"
        cli.main([*map(str, args), "--save", str(output_path)])
        return to_sorted_tuples(pq.read_table(output_path))

    return run_command


def test_metrics_by_named_and_custom_periods(run):
    data_dir = get_sample_data_dir("sf0.001")
    date_args = (
        "--as-of",
        "2026-03-09",
        "--start",
        "2026-02-01",
        "--end",
        "2026-03-01",
    )
    reference_sql = "SELECT count(DISTINCT user_id) FROM payments WHERE strftime(transaction_ts, '%Y-%m') = '2026-02'"
    (expected,) = to_sorted_tuples(run_duckdb_sql(data_dir, reference_sql))
    actual = run(
        "metrics",
        data_dir,
        "transacting_users",
        "--by",
        "period",
        "--period",
        "last_month",
        *date_args,
    )
    assert actual == [("custom", *expected), ("last_month", *expected)]
    with pytest.raises(SystemExit, match="Unknown period"):
        run("period_report", data_dir, "--period", "someday")


def test_index_refresh_reports_document_counts(run, tmp_path):
    corpus_path = f"{get_sample_data_dir('sf0.001')}/documents.parquet"
    assert run("refresh", corpus_path, tmp_path) == [("added", 200), ("stored", 200)]
    assert run("refresh", corpus_path, tmp_path) == [
        ("stored", 200),
        ("unchanged", 200),
    ]
