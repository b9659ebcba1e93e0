"""Parse trace lines into typed events."""

from pyspark.sql import DataFrame, SparkSession

from tallyrail.functions.expressions import named_columns_once, quote_all
from tallyrail.functions.text import truncate
from tallyrail.operators.frames import repartition_small_input
from tallyrail.sources.scratch import new_scratch_path
from tallyrail.sources.stored import StoredTable
from tallyrail.sources.tables import Tables
from tallyrail.sources.text_files import read_lines

TRACE_SUFFIX = ".jsonl"
EVENT_KINDS = ("node_start", "node_end", "node_error")
MAX_PREVIEW_LENGTH = 2000

# Elapsed time counts as latency only for end and error events.
LATENCY = "if(event = 'node_start', NULL, elapsed_ms)"

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"""


def _variant_to_string(value: str) -> str:
    return f"if(schema_of_variant({value}) = 'STRING', string({value}), NULL)"


def _variant_to_double(value: str) -> str:
    return f"if(schema_of_variant({value}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({value} AS double))"


# Read fields as variants and check their types, because a string field would coerce any JSON value to text.
_OUTPUT_KEYS = "try_cast(line.output_keys AS array<variant>)"
OPTIONAL_FIELDS = {
    "elapsed_ms": _variant_to_double("line.elapsed_ms"),
    "output_keys": f"""if(forall({_OUTPUT_KEYS}, key -> schema_of_variant(key) <=> 'STRING'),
                          try_cast(line.output_keys AS array<string>), NULL)""",
    "output_preview": _variant_to_string("line.output_preview"),
    "error": _variant_to_string("line.error"),
}


def parse_lines(lines: DataFrame, *fields: str) -> DataFrame:
    """Add ``event``, ``node``, the requested optional fields and ``is_event``. Malformed lines never raise an error.

    A valid event is a complete JSON object with a known event type and a string node. Fields of the wrong type are null.
    """
    line_schema = ", ".join(
        ["event: string", *(f"{name}: variant" for name in ("node", *fields))]
    )
    # The parser ignores trailing content after a complete value. Wrapping the line in an array makes it a corrupt record.
    wrapped = """'{"lines":[' || line_text || ',{}]}'"""
    parsed = f"from_json({wrapped}, 'lines array<struct<{line_schema}>>, broken string', {_STRICT_JSON_OPTIONS})"
    optional_exprs = {name: OPTIONAL_FIELDS[name] for name in fields}
    typed_columns = named_columns_once(
        event="line.event", node=_variant_to_string("line.node"), **optional_exprs
    )
    return (
        lines.selectExpr("*", f"{parsed} AS parsed")
        .selectExpr(
            "*",
            "if(parsed.broken IS NULL AND size(parsed.lines) = 2, parsed.lines[0], NULL) AS line",
        )
        .select(*lines.columns, typed_columns)
        .selectExpr(
            "*",
            f"node IS NOT NULL AND coalesce(event, '') IN ({quote_all(EVENT_KINDS)}) AS is_event",
        )
    )


def trace_events(tables: Tables) -> DataFrame:
    """Return deduplicated events with their position, ``event``, ``node`` and ``latency_ms``.

    Deduplication runs after parsing, so it does not shuffle the raw lines.
    """
    events = parse_lines(
        repartition_small_input(_read_trace_lines(tables)), "elapsed_ms"
    ).filter("is_event")
    return events.selectExpr(
        "file_id", "line_no", "event", "node", f"{LATENCY} AS latency_ms"
    ).distinct()


def trace_events_parse(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write parsed events to ``kind=event``, truncating long previews, and all other lines to ``kind=quarantine``."""
    lines = _read_trace_lines(Tables(spark, folder)).distinct()
    classified = parse_lines(
        repartition_small_input(lines), *OPTIONAL_FIELDS
    ).selectExpr(
        "file_id",
        "line_no",
        "event",
        "node",
        "elapsed_ms",
        "output_keys",
        f"{truncate('output_preview', MAX_PREVIEW_LENGTH)} AS output_preview",
        "error",
        "if(is_event, NULL, line_text) AS line_text",
        "if(is_event, 'event', 'quarantine') AS kind",
    )
    stored = StoredTable(
        spark, output or new_scratch_path(spark, "trace-events")
    ).replace(classified, partition_by="kind")
    return stored.filter("kind = 'event'").drop("line_text", "kind")


def _read_trace_lines(tables: Tables) -> DataFrame:
    return read_lines(tables.spark, tables.folder, TRACE_SUFFIX).selectExpr(
        "file_id", "line_no", "line_text"
    )
