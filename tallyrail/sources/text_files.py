"""Text file readers: CSV exports and trace logs as numbered lines, notes and the glossary as documents."""

from pyspark.sql import DataFrame, SparkSession

from tallyrail.functions.expressions import quote
from tallyrail.operators.joins import join_dimension
from tallyrail.operators.sequences import Sequences
from tallyrail.sources.files import Location
from tallyrail.sources.scratch import materialize
from tallyrail.sources.tables import Tables

_FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
_GLOSSARY_SCHEMA = (
    "array<struct<term:string,definition:string,related_tables:array<string>>>"
)


def read_lines(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Read the files in ``folder`` whose names end in ``suffix`` as numbered lines with the ``file_lines`` schema.

    If the directory contains a ``file_lines`` table, read from that instead.
    """
    if Location(spark, f"{folder}/file_lines.parquet").exists():
        return (
            Tables(spark, folder)
            .landed("file_lines")
            .filter(f"endswith(file_name, {quote(suffix)})")
        )

    options = {"pathGlobFilter": f"*{suffix}", "recursiveFileLookup": "true"}
    raw_lines = spark.read.text(folder, **options)
    if not raw_lines.inputFiles():
        raise FileNotFoundError(
            f"{folder} holds neither file_lines.parquet nor any {suffix} file"
        )
    lines = raw_lines.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place_in_split",
        "value AS line_text",
    )
    lines = join_dimension(
        lines,
        _read_files_with_ids(spark, folder, **options),
        "path",
        spread_by=["split_start"],
    ).drop("path")
    # Large files are split across tasks, so line numbering has to continue across splits.
    numbered = Sequences(("file_id",), ("place_in_split",), "split_start").running(
        lines, "sum", line_no="1L"
    )
    return numbered.selectExpr(
        "file_id", "file_name", "line_no", "line_text", "written_ts"
    )


def read_notes(spark: SparkSession, notes_folder: str, glossary_file: str) -> DataFrame:
    """Read a directory of ``<title>.txt`` notes and a JSON array of glossary terms into the ``context_docs`` schema.

    Document IDs are assigned to notes in path order, then to terms in glossary order.
    """
    for path in (notes_folder, glossary_file):
        if not Location(spark, path).exists():
            raise FileNotFoundError(f"{path} does not exist")
    notes = read_whole_files(spark, notes_folder)
    terms = spark.read.text(glossary_file, wholetext=True).selectExpr(
        f"posexplode(from_json(value, '{_GLOSSARY_SCHEMA}', map('mode', 'FAILFAST'))) AS (place, entry)"
    )
    return (
        notes.join(
            _read_files_with_ids(spark, notes_folder, pathGlobFilter="*.txt"), "path"
        )
        .selectExpr("file_id AS doc_id", "'table' AS doc_type", "title", "body")
        .unionByName(
            terms.selectExpr(
                f"{len(notes.inputFiles())}L + place + 1 AS doc_id",
                "'glossary' AS doc_type",
                "entry.term AS title",
                "entry.definition AS body",
                "entry.related_tables",
            ),
            allowMissingColumns=True,
        )
    )


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id`` and ``text`` from a Parquet table or the non-empty ``<doc_id>.txt`` files in a directory."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"{path} does not exist")
    files = spark.read.load(path, "binaryFile", pathGlobFilter="*.txt")
    if not files.inputFiles():
        return spark.read.parquet(path).select("doc_id", "text")
    return read_whole_files(spark, path).selectExpr("title AS doc_id", "body AS text")


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``<title>.txt`` file as one row with ``path``, ``title`` and ``body``."""
    return spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt").selectExpr(
        "_metadata.file_path AS path",
        f"regexp_replace({_FILE_NAME}, '[.]txt$', '') AS title",
        "value AS body",
    )


def _read_files_with_ids(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """List the files and assign a 1-based ``file_id`` in path order. Only file metadata is read and sorted."""
    listing = spark.read.load(folder, "binaryFile", **options).selectExpr(
        "_metadata.file_path AS path",
        f"{_FILE_NAME} AS file_name",
        "CAST(modificationTime AS timestamp_ntz) AS written_ts",
    )
    return materialize(
        listing.selectExpr("*", "bigint(row_number() OVER (ORDER BY path)) AS file_id")
    )
