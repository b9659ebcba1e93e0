"""Tests for loading and describing warehouse tables. All personal data and invalid CSV lines here are synthetic."""

import csv
import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyrail.catalog import BUSINESS_TABLES
from tallyrail.operators import joins
from tallyrail.plans.analytics import disputes
from tallyrail.plans.analytics.payments import gmv_by_region
from tallyrail.plans.warehouse import bootstrap, describe, load, payments_store, quality
from tallyrail.sources.scratch import materialize
from tallyrail.sources.stored import StoredTable, Versions
from tallyrail.sources.tables import Tables
from tests.support import (
    append_rows,
    records,
    run_duckdb_sql,
    get_sample_data_dir,
    to_sorted_tuples,
)

VALID_PAYMENT_FIELDS = "KA,10.50,,UPI,SUCCESS,2026-01-05 10:00:00"
# CSV lines per table, mapped to their expected rejection reason (None if valid).
EXPORT_VALIDATION_CASES = {
    "states": {
        "KA,Kavela,South": None,
        "KAV,Kavela,South": "too_long",
        "OV,,South": "missing_value",
    },
    "banks": {
        "1,One,B1,Public": None,
        "2,Two,B1,Odd": "duplicate_unique",
        "2,Two,B2,Odd": "duplicate_key",
    },
    "merchant_categories": {
        '1,"Lamps, ""Rugs""",Essential': None,
        '2,"Open,Essential': "malformed",
    },
    "users": {
        "1,Ann,a@example.test,1,OV,2025-01-01,SME,True": "orphan",
        "1,Zoë,a@example.test,1,KA,2025-01-01T00:00:00,SME,": None,
        "2,Bob,b@example.test,1,KA,2025-02-30,SME,True": "bad_value",
    },
    "merchants": {
        "7,Shop,1,KA,1,2025-01-01,False": None,
        "8,Stall,1,KA,2,2025-01-01,False": "orphan",
    },
    "cards": {"1,2,1,DEBIT,VISA,2025-01-01,True": "orphan"},
    "payments": {
        f"5,1,,7,{VALID_PAYMENT_FIELDS}": None,
        f"6,1,1,7,{VALID_PAYMENT_FIELDS}": "orphan",
        f"9,1,,7,{VALID_PAYMENT_FIELDS},": "malformed",
    },
}


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("export")
    for name, lines in EXPORT_VALIDATION_CASES.items():
        (export_dir / f"{name}.csv").write_text(
            "\n".join([",".join(BUSINESS_TABLES[name].columns), "", *lines]), "utf-8"
        )
    terms = [
        {"doc_id": i, "doc_type": "glossary", "title": f"Term {i}"}
        for i in (10**12, -4, 3)
    ]
    return append_rows(
        export_dir,
        "context_docs",
        [*terms, {"doc_id": 1, "doc_type": "table", "title": "note"}],
    )


def reference_cast(text, field):
    if not text:
        return {"currency": "INR", "is_active": True}.get(field.name)
    pattern, convert = {
        "string": (r".*", str),
        "bigint": (
            r"-?\d+",
            lambda s: int.from_bytes(int(s).to_bytes(8, signed=True), signed=True),
        ),
        "decimal(12,2)": (r"-?\d{1,10}(\.\d\d?)?", Decimal),
        "boolean": (r"True|False", "True".__eq__),
        "date": (r"\d{4}-\d\d-\d\d(T00:00:00)?", lambda s: date.fromisoformat(s[:10])),
        "timestamp_ntz": (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", datetime.fromisoformat),
    }[field.data_type]
    if not re.fullmatch(pattern, text, re.ASCII | re.DOTALL):
        raise ValueError(text)
    return convert(text)


def reference_insert(table, line, seen_keys):
    """Validate and insert one record as a database would. Return the rejection reason, or None on success.

    ``seen_keys`` tracks the values in use per (table, column) and stores inserted rows by (table, primary key).
    """
    if not re.fullmatch(
        rf'(("([^"]|"")*"|[^",]*),){{{len(table.fields)}}}', line + ","
    ):
        return "malformed"
    try:
        row = {
            field: reference_cast(text, field)
            for field, text in zip(table.fields, next(csv.reader([line])))
        }
    except (ValueError, OverflowError):
        return "bad_value"
    if any(f.max_length and len(v or "") > f.max_length for f, v in row.items()):
        return "too_long"
    if any(v is None and not f.nullable for f, v in row.items()):
        return "missing_value"
    if any(
        f.parent and v is not None and (f.parent, v) not in seen_keys
        for f, v in row.items()
    ):
        return "orphan"
    for field in [table.fields[0], *(field for field in table.fields if field.unique)]:
        if (table.name, field, row[field]) in seen_keys:
            return "duplicate_unique" if field.unique else "duplicate_key"
        seen_keys[table.name, field, row[field]] = True
    seen_keys[table.name, row[table.fields[0]]] = tuple(row.values())
    return None


def test_load_matches_row_by_row_inserts(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.01")
    seen_keys = {}
    rejected = []
    for name, table in BUSINESS_TABLES.items():
        predicate = f"file_name = '{name}.csv' AND line_no > 1 AND line_text <> ''"
        lines_sql = f"SELECT DISTINCT * FROM file_lines WHERE {predicate} ORDER BY file_id, line_no"
        for line in records(run_duckdb_sql(data_dir, lines_sql)):
            if reason := reference_insert(table, line["line_text"], seen_keys):
                rejected.append(
                    (line["file_id"], line["line_no"], name, reason, line["line_text"])
                )

    assert to_sorted_tuples(load.seed_rejected_lines(spark, data_dir)) == sorted(
        rejected, key=repr
    )
    rejected_counts = Counter(row[2] for row in rejected)
    for row in records(load.seed_load(spark, data_dir, str(tmp_path))):
        name = row.pop("table_name")
        expected_rows = {
            values
            for key, values in seen_keys.items()
            if len(key) == 2 and key[0] == name
        }
        assert (
            set(to_sorted_tuples(load.Warehouse(spark, tmp_path).tables.landed(name)))
            == expected_rows
        )
        max_key = (
            None if name == "states" else max(values[0] for values in expected_rows)
        )
        assert tuple(row.values()) == (
            len(expected_rows) + rejected_counts[name],
            len(expected_rows),
            rejected_counts[name],
            max_key,
        )


def test_bootstrap_from_csv_files_resumes_after_interruption(
    no_broadcast, export, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(bootstrap, "describe_stage", interrupt)
        bootstrap.warehouse_bootstrap(no_broadcast, export, str(tmp_path))
    monkeypatch.setattr(bootstrap, "load_stage", interrupt)
    index_rows = (
        bootstrap.warehouse_bootstrap(no_broadcast, export, str(tmp_path))
        .orderBy("index_id")
        .collect()
    )
    completed_run_label = Versions(no_broadcast, tmp_path / "index").label()
    bootstrap.warehouse_bootstrap(
        no_broadcast, export, str(tmp_path), completed_run_label
    )
    with pytest.raises(InterruptedError):
        bootstrap.warehouse_bootstrap(no_broadcast, export, str(tmp_path))

    warehouse = load.Warehouse(no_broadcast, tmp_path / "warehouse")
    assert warehouse.missing_files == ["disputes.csv"]
    rejected = {
        line: reason
        for lines in EXPORT_VALIDATION_CASES.values()
        for line, reason in lines.items()
        if reason
    }
    assert (
        dict(to_sorted_tuples(warehouse.quarantine().select("line_text", "reason")))
        == rejected
    )
    assert to_sorted_tuples(warehouse.tables.landed("users")) == [
        (1, "Zoë", "a@example.test", "1", "KA", date(2025, 1, 1), "SME", True)
    ]
    assert not warehouse.tables.may_repeat("payments")
    assert to_sorted_tuples(gmv_by_region(no_broadcast, warehouse.tables.folder)) == [
        ("South", Decimal("10.50"))
    ]
    assert {
        ("cards", 1, 0, 1, 1),
        ("disputes", 0, 0, 0, 1),
        ("payments", 3, 1, 2, 5),
    } < set(to_sorted_tuples(warehouse.audit()))

    titles = [*sorted(BUSINESS_TABLES), "Term -4", "Term 3", f"Term {10**12}"]
    assert [(row.index_id, row.title) for row in index_rows] == list(
        enumerate(titles, 1)
    )
    assert [row.stated_rows for row in index_rows] == [
        1,
        0,
        0,
        1,
        1,
        1,
        1,
        1,
        None,
        None,
        None,
    ]
    assert index_rows[7].content == (tmp_path / "documents" / "users.txt").read_text(
        "utf-8"
    )
    assert (
        "full_name=Zoë" in index_rows[7].content
        and "SAMPLE" not in index_rows[1].content
    )
    assert all(
        sum(x * x for x in row.embedding) == pytest.approx(1) for row in index_rows
    )


def test_missing_files_and_mismatched_headers_are_reported(spark, tmp_path, caplog):
    headers = {
        "states.csv": '"state_code",state_name,region',
        "banks.csv": "bank_name,bank_id,bank_code,bank_type",
    }
    rows = [
        {"file_name": name, "line_no": 1, "line_text": text}
        for name, text in headers.items()
    ]
    assert (
        len(
            load.check_files(
                Tables(spark, append_rows(tmp_path, "file_lines", rows)).landed(
                    "file_lines"
                )
            )
        )
        == 6
    )
    assert "A header of banks.csv" in caplog.text and "has no cards.csv" in caplog.text
    assert "states.csv" not in caplog.text


def test_stages_raise_on_missing_input(spark, export, tmp_path):
    with pytest.raises(FileNotFoundError, match="warehouse"):
        bootstrap.describe_stage(spark, str(tmp_path), "run")
    with pytest.raises(FileNotFoundError, match="banks.txt"):
        bootstrap.index_stage(spark, export, str(tmp_path), "run")


def test_table_documents_and_column_profile_match_source_data(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.01")
    documents_df = describe.table_documents_write(spark, data_dir, str(tmp_path))
    docs_by_table = {row["table_name"]: row for row in records(documents_df)}
    assert {path.stem for path in tmp_path.glob("*.txt")} == set(BUSINESS_TABLES)
    assert docs_by_table["banks"]["document"] == (
        "TABLE: banks\nROW COUNT (at seed time): 20\n\n"
        "COLUMNS:\n  - bank_id (bigint) [PRIMARY KEY, NOT NULL]\n  - bank_name (string) [NOT NULL]\n"
        "  - bank_code (string) [NOT NULL]\n  - bank_type (string) [NOT NULL]\n\n"
        "REFERENCED BY (other tables -> this table):\n"
        "  - cards.bank_id -> banks.bank_id\n  - merchants.settlement_bank_id -> banks.bank_id"
    )
    assert "(at seed time): 36,000\n" in docs_by_table["payments"]["document"]
    assert all(
        len(set(row["sample_section"].split("\n  - "))) == 4
        for row in docs_by_table.values()
    )

    profile = records(describe.column_profile(spark, data_dir))
    assert (
        len(profile),
        sum(row["references_table"] is not None for row in profile),
    ) == (48, 11)
    deduplicated_tables = {
        name: run_duckdb_sql(data_dir, f"SELECT DISTINCT * FROM {name}")
        for name in BUSINESS_TABLES
    }
    for row in profile:
        column = deduplicated_tables[row["table_name"]].column(row["ordinal"] - 1)
        assert (row["row_count"], row["null_count"]) == (len(column), column.null_count)
        assert docs_by_table[row["table_name"]]["row_count"] == len(column)


def test_payments_upsert_is_idempotent(spark, tmp_path):
    base_payment = {
        "state_code": "KA",
        "amount": Decimal("10.50"),
        "transaction_type": "UPI",
        "status": "SUCCESS",
    }
    base_payment["transaction_ts"] = datetime(2026, 1, 5, 10)
    data_dir = append_rows(
        tmp_path,
        "payments",
        [base_payment | {"transaction_id": i} for i in (1, 1, 2, 3)],
    )
    lines = [
        "header",
        f"1,,,,{VALID_PAYMENT_FIELDS}",
        f"2,,,,{VALID_PAYMENT_FIELDS}",
        "2,,,,,,,,,",
        f"3,x,,,{VALID_PAYMENT_FIELDS}",
        f"4,,,,{VALID_PAYMENT_FIELDS}",
        f",,,,{VALID_PAYMENT_FIELDS}",
    ]
    (tmp_path / "payments.csv").write_text("\n".join(lines))
    output_dir = tmp_path / "out"

    first_run_df = payments_store.payments_upsert(spark, data_dir, str(output_dir))
    assert to_sorted_tuples(
        first_run_df.select("transaction_id", "status", "currency", "change_kind")
    ) == [
        (1, "SUCCESS", "INR", "unchanged"),
        (2, None, "INR", "updated"),
        (3, "SUCCESS", "INR", "unchanged"),
        (4, "SUCCESS", "INR", "inserted"),
    ]
    quarantine_df = StoredTable(spark, output_dir / "quarantine").read()
    assert to_sorted_tuples(quarantine_df.select("reason")) == [
        ("bad_value",),
        ("missing_key",),
    ]
    version = Versions(spark, output_dir / "payments").latest()
    second_run_df = payments_store.payments_upsert(spark, data_dir, str(output_dir))
    assert to_sorted_tuples(second_run_df) == [
        (*row[:-1], "unchanged") for row in to_sorted_tuples(first_run_df)
    ]
    assert Versions(spark, output_dir / "payments").latest() == version


def test_overwriting_one_month_preserves_other_partitions(spark, tmp_path):
    timestamps = [datetime(2026, 1, 31, 23, 59), datetime(2026, 2, 1), None]
    data_dir = append_rows(
        tmp_path,
        "payments",
        [
            {"transaction_id": i, "transaction_ts": ts}
            for i, ts in enumerate(timestamps)
        ],
    )
    payments_df = Tables(spark, data_dir).landed("payments")
    output_dir = str(tmp_path / "out")
    payments_store.write_monthly_partitions(payments_df, output_dir)
    files_before = set(tmp_path.rglob("part-*"))
    payments_store.write_monthly_partitions(
        payments_df.fillna({"status": "NEW"}), output_dir, [date(2026, 2, 1)]
    )
    assert [
        path.parent.name for path in files_before ^ set(tmp_path.rglob("part-*"))
    ] == ["month_start=2026-02-01"]
    stored_df = (
        StoredTable(spark, output_dir)
        .read()
        .select("transaction_id", "month_start", "status")
    )
    assert to_sorted_tuples(stored_df) == [
        (0, date(2026, 1, 1), None),
        (1, date(2026, 2, 1), "NEW"),
        (2, None, None),
    ]


def test_overwrite_drops_month_partitions_with_no_payments(spark, tmp_path):
    def write_and_read(name, payment_months, overwrite_months=None):
        rows = [
            {"transaction_id": i, "transaction_ts": m and datetime(2026, m, 9)}
            for i, m in enumerate(payment_months)
        ]
        payments_df = Tables(
            spark, append_rows(tmp_path / name, "payments", rows)
        ).landed("payments")
        payments_store.write_monthly_partitions(
            payments_df, str(tmp_path / "out"), overwrite_months
        )
        return to_sorted_tuples(
            StoredTable(spark, tmp_path / "out")
            .read()
            .selectExpr("transaction_id", "month(month_start)")
        )

    write_and_read("first", [1, 3, None])
    assert write_and_read("corrected", [2, 3, None]) == [(0, 2), (1, 3), (2, None)]
    assert write_and_read("emptied", [], [date(2026, 3, 1), None]) == [(0, 2)]


@pytest.mark.parametrize(
    "job", [quality.foreign_key_orphans, quality.cross_row_rule_violations]
)
def test_payments_are_scanned_only_twice_without_broadcast(
    no_broadcast, monkeypatch, job
):
    captured_dfs = []
    for module in (quality, joins):
        monkeypatch.setattr(
            module, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
        )
    captured_dfs.append(job(no_broadcast, get_sample_data_dir("sf0.001")))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert plans.count("/payments.parquet") == 2


def test_disputed_payments_are_semi_joined_before_deduplication(no_broadcast):
    result_df = disputes.open_disputes_with_amount(
        no_broadcast, get_sample_data_dir("sf0.001")
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Aggregate"
        not in plan[plan.index("LeftSemi") : plan.index("/payments.parquet")]
    )


def test_each_business_rule_detects_its_violation(no_broadcast, tmp_path):
    payment_date = date(2026, 1, 5)
    valid_payment = {
        "user_id": 1,
        "transaction_type": "UPI",
        "status": "SUCCESS",
        "transaction_ts": datetime(2026, 1, 5, 23),
    }
    payment_overrides = [
        {},
        {"transaction_type": "CARD"},
        {"card_id": 1, "user_id": 2},
        {"transaction_ts": datetime(2026, 8, 10, 0, 0, 0, 1)},
        {"transaction_ts": datetime(2026, 8, 10), "status": "success"},
        {"transaction_type": None, "status": None, "card_id": 99},
    ]
    dispute_rows = [
        {"transaction_id": 0, "opened_date": payment_date, "status": "RESOLVED"},
        {
            "transaction_id": 0,
            "opened_date": payment_date,
            "status": "OPEN",
            "resolved_date": payment_date,
        },
        {"transaction_id": 4, "opened_date": payment_date},
        *({"transaction_id": txn_id} for txn_id in (5, 77, 77, None, None)),
    ]
    append_rows(tmp_path, "cards", [{"card_id": 1, "user_id": 1}])
    append_rows(
        tmp_path,
        "payments",
        [
            valid_payment | row | {"transaction_id": i}
            for i, row in enumerate(payment_overrides)
        ]
        * 2,
    )
    append_rows(
        tmp_path,
        "disputes",
        [row | {"dispute_id": i} for i, row in enumerate(dispute_rows, 10)] * 2,
    )
    assert to_sorted_tuples(
        quality.cross_row_rule_violations(no_broadcast, str(tmp_path))
    ) == [
        ("after_data_end", 3),
        ("card_missing", 1),
        ("card_of_other_user", 2),
        ("card_unexpected", 2),
        ("dispute_not_on_success", 12),
        ("open_but_resolved", 11),
        ("opened_before_payment", 12),
        ("resolved_not_after_opened", 11),
        ("several_disputes", 0),
    ]


def test_key_violations_distinguish_exact_duplicates_from_conflicts(spark, tmp_path):
    for name in BUSINESS_TABLES:
        append_rows(tmp_path, name, [])
    append_rows(
        tmp_path,
        "payments",
        [{"transaction_id": 1, "user_id": 5}] * 2
        + [{"transaction_id": 1, "card_id": 5}],
    )
    append_rows(
        tmp_path,
        "users",
        [
            {"user_id": i, "email": email}
            for i, email in enumerate(["a", "a", "A", None, None])
        ],
    )
    assert to_sorted_tuples(quality.key_violations(spark, str(tmp_path))) == [
        ("payments", "transaction_id", "1", 3, 2),
        ("users", "email", "a", 2, 2),
    ]
