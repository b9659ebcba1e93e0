"""Derive a metadata record and a plain-text conversion record from each web archive (WARC, ISO 28500) response."""

import gzip
import io
import zlib
from collections.abc import Iterator, Mapping
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    lit,
    lpad,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from tallyrail.llm.columns import explode_structs, column, let
from tallyrail.llm.warc_responses import (
    MAX_DECOMPRESSED_BYTES,
    ParsedResponse,
    headers_to_dict,
    content_length,
    parse_response,
    parse_message,
)
from tallyrail.llm.workers import configure_arrow_batch_size

RECORD_END = "\r\n\r\n"
_BYTES_PER_BATCH = 16 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_LINK_COLUMNS = (
    "refers_to",
    "target_uri",
    "warc_date",
    "source_block_digest",
    "source_payload_digest",
    "problem",
)


def sha1_label(data: Column) -> Column:
    """Return a SHA-1 digest in WARC format: ``sha1:`` followed by 32 Base32 characters."""

    def hex_to_base32(hex_digits: Column) -> Column:
        groups = (
            lpad(conv(substring(hex_digits, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        )
        return translate(
            concat(*groups),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return concat(lit("sha1:"), let(sha1(data), hex_to_base32))


def record_id(name: Column) -> Column:
    """Return the UUIDv5 (URL namespace) of ``name`` as a record ID, so that IDs are stable across reruns."""

    def format_uuid_urn(hex_digits: Column) -> Column:
        variant = translate(
            substring(hex_digits, 17, 1), "0123456789abcdef", "89ab" * 4
        )
        parts = [
            substring(hex_digits, *span)
            for span in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
        ]
        return format_string(
            "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts[:3], variant, *parts[3:]
        )

    namespace = unhex(lit("6ba7b8119dad11d180b400c04fd430c8"))
    return let(sha1(concat(namespace, name.cast("binary"))), format_uuid_urn)


def build_warc_record(headers: Mapping[str, Column], block: Column) -> Column:
    """A record's bytes up to the end of its block. Null headers are left out, and ``Content-Length`` is added."""
    fields = {**headers, "Content-Length": octet_length(block).cast("string")}
    lines = (
        concat(lit(f"{name}: "), regexp_replace(value, r"[\r\n]", " "))
        for name, value in fields.items()
    )
    header = concat(concat_ws("\r\n", lit("WARC/1.1"), *lines), lit(RECORD_END))
    return concat(header.cast("binary"), block.cast("binary"))


def derive_records(
    records: DataFrame,
    record_column: str = "record",
    max_decompressed_bytes: int | None = MAX_DECOMPRESSED_BYTES,
) -> DataFrame:
    """Derive a ``metadata`` record for each response, plus a ``conversion`` record if its payload is text or HTML.

    Both reference the response in ``WARC-Refers-To`` and keep its URI and date. The metadata is JSON with all WARC and
    HTTP headers, the digests, and the page's title, meta tags and links. The conversion has all visible text in UTF-8.

    Each row has the other input columns, plus ``warc_type``, ``record_id``, ``block_digest``, ``refers_to``,
    ``target_uri``, ``warc_date``, ``source_block_digest``, ``source_payload_digest``, ``problem`` and the new
    ``record``. Declared digests are preserved and verified, and missing ones are computed. A response that is truncated
    or fails validation is still processed, and is flagged in ``problem``. A null or unparseable record yields one row
    with only its ``problem``. Other record types are skipped. Duplicate responses yield identical records. No shuffle
    is required.

    A corrupt body yields all recoverable text and a ``problem``. A body that decompresses to more than
    ``max_decompressed_bytes`` yields only its metadata and a ``problem``; pass None to disable the limit.
    """
    configure_arrow_batch_size(records.sparkSession)

    @arrow_udf(", ".join(f"{name} string" for name in ParsedResponse._fields))
    def parse_responses(raw_records: pa.Array) -> pa.Array:
        response_type = pa.struct(
            [(name, pa.string()) for name in ParsedResponse._fields]
        )
        return pa.array(
            [
                parse_response(record.as_py(), max_decompressed_bytes)
                for record in raw_records
            ],
            response_type,
        )

    def build_derivatives(response: Column) -> Column:
        record_specs = array(
            _record_type_struct(
                when(response["metadata"].isNotNull(), "metadata"),
                "application/json",
                response["metadata"],
            ),
            _record_type_struct(
                lit("conversion"), "text/plain; charset=utf-8", response["text"]
            ),
        )
        num_records = response.isNotNull().cast("int") + response[
            "text"
        ].isNotNull().cast("int")
        return transform(
            F.slice(record_specs, 1, num_records),
            lambda spec: _build_derived_record(response, spec),
        )

    responses = records.withColumn(
        record_column, parse_responses(column(record_column).cast("binary"))
    )
    derived_df = explode_structs(
        responses, let(column(record_column), build_derivatives)
    )
    return (
        derived_df
        if record_column.lower() == "record"
        else derived_df.drop(record_column)
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a directory as rows of ``path``, ``record_no`` and ``record``.

    A task holds one raw file in memory, which Spark limits to 2 GB, and decompresses it one record at a time. If a
    file is corrupt, a null record is emitted in place of the unreadable remainder.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,txt,gz}", recursiveFileLookup="true"
    )

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("path", pa.string()), ("record_no", pa.int64()), ("record", pa.binary())]
        )
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, buffered_bytes = [], 0
                for record_no, record in enumerate(_iter_records(content.as_buffer())):
                    rows.append(
                        {"path": file_path, "record_no": record_no, "record": record}
                    )
                    buffered_bytes += len(record or b"")
                    if buffered_bytes > _BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("path", "content").mapInArrow(
        split_records, "path string, record_no bigint, record binary"
    )


def write_derivatives(derived_df: DataFrame, path: str) -> None:
    """Write :func:`derive_records` output to a new directory as gzipped archives, partitioned by ``warc_type``."""
    records = derived_df.filter("record IS NOT NULL").select(
        "warc_type", col("record").cast("string")
    )
    records.write.partitionBy("warc_type").text(
        path, compression="gzip", lineSep=RECORD_END
    )


def _record_type_struct(warc_type: Column, content_type: str, block: Column) -> Column:
    return struct(
        warc_type.alias("warc_type"),
        lit(content_type).alias("content_type"),
        block.alias("block"),
    )


def _build_derived_record(response: Column, spec: Column) -> Column:
    def build_row(identifiers: Column) -> Column:
        headers = {
            "WARC-Type": spec["warc_type"],
            "WARC-Record-ID": identifiers["record_id"],
            "WARC-Refers-To": response["refers_to"],
            "WARC-Target-URI": response["target_uri"],
            "WARC-Date": response["warc_date"],
            "WARC-Block-Digest": identifiers["block_digest"],
            "Content-Type": spec["content_type"],
        }
        return struct(
            spec["warc_type"].alias("warc_type"),
            *(identifiers[name].alias(name) for name in ("record_id", "block_digest")),
            *(response[name].alias(name) for name in _LINK_COLUMNS),
            build_warc_record(headers, spec["block"]).alias("record"),
        )

    derived_id = record_id(concat(response["refers_to"], lit("#"), spec["warc_type"]))
    return let(
        struct(
            derived_id.alias("record_id"),
            sha1_label(spec["block"]).alias("block_digest"),
        ),
        build_row,
    )


def _iter_records(content: pa.Buffer) -> Iterator[bytes | None]:
    """Records end where their ``Content-Length`` says, so a payload may itself look like an archive."""
    reader = pa.BufferReader(content)
    stream = (
        gzip.GzipFile(fileobj=reader)
        if content[:2].to_pybytes() == _GZIP_MAGIC
        else io.BufferedReader(reader)
    )
    try:
        for first_line in filter(bytes.strip, stream):
            header = first_line + b"".join(takewhile(bytes.strip, stream)) + b"\r\n"
            remaining_bytes = content_length(headers_to_dict(parse_message(header)[1]))
            if remaining_bytes is None or not header.startswith(b"WARC/"):
                yield None
                return
            chunks = [header]
            while remaining_bytes and (
                chunk := stream.read(min(remaining_bytes, _BYTES_PER_BATCH))
            ):
                chunks.append(chunk)
                remaining_bytes -= len(chunk)
            yield b"".join(chunks)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None
