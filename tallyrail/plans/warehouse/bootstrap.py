"""Bootstrap the warehouse in one resumable job: load the export, describe the loaded tables, index the descriptions.

Each stage reads the previous stage's output and commits its own, labelled with the run ID. Rerunning the job with the
same run ID skips the stages already committed under it.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyrail.catalog import BUSINESS_TABLES
from tallyrail.functions.embedding import HASHING_EMBEDDER
from tallyrail.functions.expressions import quote, quote_all
from tallyrail.operators.sequences import Sequences
from tallyrail.plans.retrieval.context import CONTENT, ContextIndex
from tallyrail.plans.warehouse.describe import write_table_documents
from tallyrail.plans.warehouse.load import Warehouse, load_export
from tallyrail.sources.files import Location
from tallyrail.sources.scratch import new_scratch_path
from tallyrail.sources.stored import Versions
from tallyrail.sources.tables import Tables
from tallyrail.sources.text_files import read_lines, read_whole_files

_ROW_COUNT_PATTERN = quote(r"ROW COUNT \(at seed time\): ([0-9,]+)")


def load_stage(spark: SparkSession, folder: str, output: str, run_id: str) -> None:
    load_export(read_lines(spark, folder, ".csv"), f"{output}/warehouse", label=run_id)


def describe_stage(spark: SparkSession, output: str, run_id: str) -> None:
    write_table_documents(
        Warehouse(spark, f"{output}/warehouse").tables, f"{output}/documents"
    )
    Versions(spark, f"{output}/documents").commit(label=run_id)


def index_stage(spark: SparkSession, folder: str, output: str, run_id: str) -> None:
    table_names = sorted(BUSINESS_TABLES)
    missing_files = sorted(
        {f"{name}.txt" for name in table_names}
        - set(Location(spark, f"{output}/documents").names())
    )
    if missing_files:
        raise FileNotFoundError(
            f"{output}/documents lacks {', '.join(missing_files)}: describe the tables first"
        )

    table_docs = (
        read_whole_files(spark, f"{output}/documents")
        .selectExpr(
            f"array_position(array({quote_all(table_names)}), title) AS doc_id",
            "'table' AS doc_type",
            "title",
            f"CAST(replace(regexp_extract(body, {_ROW_COUNT_PATTERN}, 1), ',') AS bigint) AS stated_rows",
            "body AS content",
        )
        .filter("doc_id > 0")
    )
    glossary = (
        Tables(spark, folder).landed("context_docs").filter("doc_type = 'glossary'")
    )
    glossary_docs = (
        Sequences(("doc_type",), ("doc_id",), "shiftright(doc_id, 16)")
        .running(glossary, "sum", place="1L")
        .selectExpr(
            f"{len(table_names)} + place",
            "doc_type",
            "title",
            "CAST(NULL AS bigint)",
            CONTENT,
        )
    )
    documents = table_docs.union(glossary_docs).withColumn(
        "embedding", HASHING_EMBEDDER.embed("content")
    )
    ContextIndex(documents).store(f"{output}/index", label=run_id)


def warehouse_bootstrap(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Set up the warehouse, its documents and the retrieval index, and return the index.

    If ``run_id`` is omitted, resume the interrupted run at ``output``, or rerun every stage if the last run finished.
    """
    output = output or new_scratch_path(spark, "bootstrap")
    started_run_id, finished_run_id = (
        Versions(spark, f"{output}/{name}").label() for name in ("warehouse", "index")
    )
    run_id = run_id or (
        started_run_id
        if started_run_id and started_run_id != finished_run_id
        else uuid.uuid4().hex
    )
    stages = {
        "warehouse": lambda: load_stage(spark, folder, output, run_id),
        "documents": lambda: describe_stage(spark, output, run_id),
        "index": lambda: index_stage(spark, folder, output, run_id),
    }
    for name, run_stage in stages.items():
        if Versions(spark, f"{output}/{name}").label() != run_id:
            run_stage()
    return ContextIndex.open(spark, f"{output}/index").documents.withColumnRenamed(
        "doc_id", "index_id"
    )
