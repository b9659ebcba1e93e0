"""Payments warehouse and SQL assistant jobs on Spark."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tallyrail.catalog import AS_OF_DATE
from tallyrail.functions.embedding import HASHING_EMBEDDER
from tallyrail.functions.periods import NAMED_PERIODS, resolve_periods
from tallyrail.jobs import find_jobs
from tallyrail.operators.frames import literal_frame
from tallyrail.operators.multisets import compare_results
from tallyrail.plans.analytics.breakdown import Breakdown
from tallyrail.plans.analytics.glossary import SUBJECTS
from tallyrail.plans.guardrails.runner import run_statements
from tallyrail.plans.guardrails.sandbox import Sandbox
from tallyrail.plans.retrieval.context import CHECK_HITS, ContextIndex, check_retrieval
from tallyrail.plans.retrieval.corpus_index import CorpusIndex
from tallyrail.session import build_session
from tallyrail.sources.tables import MonthlyTables, Tables
from tallyrail.sources.text_files import read_corpus, read_notes
from tallyrail.streaming.session_store import SessionStore

_CELL_WIDTH = 200
_MAX_HORIZONTAL_COLUMNS = 9
_TABLES_HELP = "folder with the input tables"
# Options of any other type are resolved to Python objects from a module:attribute path.
_CONVERTERS = {str: str, int: int, float: float, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyrail").setLevel(logging.INFO)
    try:
        result_df = options.command(build_session(options.master), options)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"tallyrail: {error}") from error
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(
            options.show,
            truncate=_CELL_WIDTH,
            vertical=len(result_df.columns) > _MAX_HORIZONTAL_COLUMNS,
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str, command: Callable[[SparkSession, argparse.Namespace], DataFrame]
    ) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="N",
            help="otherwise print this many rows",
        )
        subparser.set_defaults(command=command)
        return subparser

    metrics = add("metrics", _run_metrics)
    metrics.add_argument("folder", help=_TABLES_HELP)
    metrics.add_argument("metrics", nargs="+")
    metrics.add_argument("--of", choices=SUBJECTS, default="payments")
    metrics.add_argument("--by", nargs="+", default=[], metavar="DIMENSION")
    metrics.add_argument(
        "--where",
        nargs="+",
        action="append",
        default=[],
        metavar=("DIMENSION", "VALUE"),
    )
    metrics.add_argument(
        "--each", action="store_true", help="break down by each dimension apart"
    )
    metrics.add_argument(
        "--period",
        nargs="+",
        default=[],
        choices=NAMED_PERIODS,
        help="also the dimension 'period'",
    )
    metrics.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=AS_OF_DATE,
        help="the day that periods end by",
    )
    metrics.add_argument(
        "--start", type=date.fromisoformat, help="first day of a period of your own"
    )
    metrics.add_argument(
        "--end", type=date.fromisoformat, help="the day after its last"
    )
    metrics.add_argument(
        "--store", metavar="PATH", help="read the payments from this monthly store"
    )

    sql = add("sql", _sql)
    sql.add_argument("folder", help=_TABLES_HELP)
    sql.add_argument("statements", nargs="+")
    sql.add_argument("--timeout", type=float, metavar="SECONDS")

    index = add("index", _run_index)
    index.add_argument("notes", help="folder of <title>.txt files")
    index.add_argument(
        "glossary", help="JSON list of term, definition and related_tables"
    )
    index.add_argument("index", help="location of the index")

    search = add("search", _run_search)
    search.add_argument("index", help="location of the index")
    search.add_argument("questions", nargs="+")
    search.add_argument("--hits", type=int, default=CHECK_HITS)

    refresh = add("refresh", _run_refresh)
    refresh.add_argument(
        "corpus",
        help="Parquet table of doc_id and text, or folder of <doc_id>.txt files",
    )
    refresh.add_argument("index", help="location of the corpus index")
    for subparser in (index, search, refresh):
        subparser.add_argument(
            "--embedder",
            type=pkgutil.resolve_name,
            default=HASHING_EMBEDDER,
            metavar="MODULE:NAME",
        )

    add("compact", _run_compact).add_argument(
        "store", help="output of the session stream"
    )

    compare = add("compare", _run_compare)
    compare.add_argument("gold", help="Parquet file or folder")
    compare.add_argument("candidate", help="Parquet file or folder")

    for name, job in find_jobs().items():
        optional_params = list(inspect.signature(job).parameters.values())[2:]
        job_parser = add(
            name, _make_job_command(job, [param.name for param in optional_params])
        )
        job_parser.add_argument("folder", help=_TABLES_HELP)
        for param in optional_params:
            param_type = (*get_args(param.annotation), param.annotation)[0]
            flag = "--" + param.name.replace("_", "-")
            job_parser.add_argument(
                flag,
                type=_CONVERTERS.get(param_type, pkgutil.resolve_name),
                default=param.default,
            )
    return parser


def _make_job_command(
    job: Callable[..., DataFrame], names: list[str]
) -> Callable[..., DataFrame]:
    def run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
        return job(
            spark, options.folder, **{name: getattr(options, name) for name in names}
        )

    run_job.__doc__ = job.__doc__
    return run_job


def _run_metrics(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compute glossary metrics grouped by dimensions, with optional filters."""
    periods = resolve_periods(options.period, options.as_of, options.start, options.end)
    breakdown = Breakdown(
        tuple(options.metrics), tuple(options.by), options.of, periods=periods
    )
    for dimension, *values in options.where:
        breakdown = breakdown.narrow(dimension, *values)
    tables = (
        MonthlyTables(spark, options.folder, options.store)
        if options.store
        else Tables(spark, options.folder)
    )
    return (breakdown.run_each if options.each else breakdown.run)(tables)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Validate PostgreSQL statements, apply a row limit and run the accepted ones."""
    return run_statements(
        Sandbox(Tables(spark, options.folder), timeout=options.timeout),
        options.statements,
    )


def _run_index(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the retrieval index from a folder of notes and a glossary file."""
    notes_df = read_notes(spark, options.notes, options.glossary)
    return ContextIndex.of(notes_df, options.embedder).store(options.index).documents


def _run_search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Retrieve the top matching documents from a stored index for each question."""
    return check_retrieval(
        ContextIndex.open(spark, options.index, options.embedder),
        options.questions,
        options.hits,
    )


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build or incrementally refresh a corpus search index, embedding only new or changed documents."""
    refresh_result = CorpusIndex(spark, options.index, options.embedder).refresh(
        read_corpus(spark, options.corpus)
    )
    counts = [
        *sorted(refresh_result.counts.items()),
        ("stored", refresh_result.n_stored),
    ]
    return literal_frame(spark, counts, "documents string, n bigint")


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact the session stream's batches into one and list the sessions. Safe to run while the stream is active."""
    store = SessionStore(spark, options.store)
    store.compact()
    return store.sessions()


def _run_compare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the rows that differ between two result sets, ignoring column names and order."""
    return compare_results(
        spark.read.parquet(options.gold), spark.read.parquet(options.candidate)
    )
