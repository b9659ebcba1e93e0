import json
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tallyrail.operators.frames import literal_frame
from tallyrail.sources import stored
from tallyrail.sources.scratch import new_scratch_path
from tallyrail.sources.stored import StoredTable, Versions
from tallyrail.sources.text_files import read_lines, read_notes
from tests.support import to_sorted_tuples


def test_versions_returns_latest_commit(spark, tmp_path):
    versions = Versions(spark, tmp_path)
    assert versions.latest() is None
    for commit_no in range(1, 20):
        versions.commit(label=str(commit_no))
        assert versions.label() == str(commit_no)


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError, match="No finished output"):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('stopped')) AS id")
        )
    assert to_sorted_tuples(table.read()) == [(0,), (1,)]
    assert to_sorted_tuples(table.replace(spark.range(7, 8))) == [(7,)]


def test_compaction_preserves_upsert_results(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_CHANGE_SETS", 2)
    table, expected = StoredTable(spark, tmp_path), {}
    for changes in [
        {"a": 1, None: 2, "b": 3},
        {None: 4, "a": None},
        {"a": 5, "b": None},
        {"c": 6},
        {None: None},
    ]:
        table.upsert(
            literal_frame(spark, changes.items(), "k string, v int"),
            ["k"],
            remove_if="v IS NULL",
        )
        expected = {k: v for k, v in (expected | changes).items() if v is not None}
        assert to_sorted_tuples(table.read()) == sorted(expected.items(), key=repr)
    assert len(table.latest()["changes"]) == 1


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    def make_fake_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_scratch_path(
        make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"}), "x"
    ).startswith("hdfs:///shared/")
    assert new_scratch_path(make_fake_session("local[2]", {}), "x") != new_scratch_path(
        make_fake_session("local[2]", {}), "x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn", {}), "x")


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    files = {
        "a b+c.csv": [f"line {n}" * (n % 4) for n in range(1, 302)],
        "z.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    (tmp_path / "other.txt").write_text("not wanted")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    lines_df = read_lines(session, str(tmp_path), ".csv").drop("written_ts")
    assert sorted(to_sorted_tuples(lines_df)) == [
        (file_id, name, line_no, line)
        for file_id, (name, lines) in enumerate(files.items(), 1)
        for line_no, line in enumerate(lines, 1)
    ]


def test_read_lines_raises_without_input_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nor any .csv file"):
        read_lines(spark, str(tmp_path), ".csv")


def test_reads_notes_and_glossary_files(spark, tmp_path):
    (tmp_path / "users.txt").write_text("Payers.\n\nZoë too.", encoding="utf-8")
    (tmp_path / "banks.txt").write_text("Banks.")
    glossary_path = tmp_path / "terms.json"
    terms = [
        {"term": "Rail", "definition": "A channel.", "related_tables": ["payments"]}
    ]
    glossary_path.write_text(json.dumps(terms, indent=1))
    assert to_sorted_tuples(read_notes(spark, str(tmp_path), str(glossary_path))) == [
        (1, "table", "banks", "Banks.", None),
        (2, "table", "users", "Payers.\n\nZoë too.", None),
        (3, "glossary", "Rail", "A channel.", ["payments"]),
    ]
    with pytest.raises(FileNotFoundError):
        read_notes(spark, str(tmp_path / "absent"), str(glossary_path))
