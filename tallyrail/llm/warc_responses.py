"""Parse an archived HTTP response into its headers, digests, and payload text and links."""

import base64
import hashlib
import html
import json
import re
import zlib
from typing import NamedTuple

from tallyrail.llm.page_lines import shorten_char_references

# Default limit that guards against decompression bombs. Larger bodies are flagged instead of decompressed.
MAX_DECOMPRESSED_BYTES = 256 << 20

Headers = list[tuple[str, str]]

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_META_CHARSET = re.compile(rb"<meta\s[^<>]*?" + _CHARSET.pattern, re.IGNORECASE)
_UTF16_BOMS = (b"\xff\xfe", b"\xfe\xff")
_PADDING = re.compile(rb"[\0\r\n]*+")
_BYTES_PER_STEP = 1 << 16
_HTML_TYPES = ("", "text/html", "application/xhtml+xml")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

# Every alternative can also terminate at the end of input, so unclosed markup never causes backtracking.
_MARKUP = re.compile(
    r"""<(?: (script|style|template|title)\b [^>]*+ >? ((?:[^<]++|<(?!/\1))*+) (?:</\1[^>]*+>?)?
           | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) >?
           | !--.*?(?:-->|\Z) | [!?][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
}
# Tags that produce a line break in the extracted text.
_LINE_BREAK_TAGS = frozenset(
    f"{slash}{tag}"
    for slash in ("", "/")
    for tag in "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol option p pre section table td th tr ul".split()
)


class ParsedResponse(NamedTuple):
    """Fields used to build the derived records. ``text`` is null for non-text payloads."""

    refers_to: str | None = None
    target_uri: str | None = None
    warc_date: str | None = None
    source_block_digest: str | None = None
    source_payload_digest: str | None = None
    problem: str | None = None
    metadata: str | None = None
    text: str | None = None


def parse_message(message: bytes) -> tuple[str, Headers, bytes]:
    """Split a WARC or HTTP message into its start line, headers and body, preserving header order and case."""
    header_end = _HEADER_END.search(message)
    header, body = (
        (message[: header_end.start()], message[header_end.end() :])
        if header_end
        else (message, b"")
    )
    try:
        text = header.decode("utf-8")
    except UnicodeDecodeError:
        text = header.decode("latin-1")
    start_line, *lines = _HEADER_CONTINUATION.sub(" ", text).split("\n")
    fields = (line.partition(":") for line in lines)
    return (
        start_line.strip(),
        [(name.strip(), value.strip()) for name, colon, value in fields if colon],
        body,
    )


def headers_to_dict(headers: Headers) -> dict[str, str]:
    return {name.lower(): value for name, value in reversed(headers)}


def content_length(fields: dict[str, str]) -> int | None:
    length = fields.get("content-length", "")
    return (
        int(length)
        if length.isascii() and length.isdigit() and len(length) < 19
        else None
    )


def parse_response(
    record: bytes | None, max_decompressed_bytes: int | None = MAX_DECOMPRESSED_BYTES
) -> ParsedResponse | None:
    """Parse a response record, or return None for other types. An unparseable record has only ``problem`` set."""
    version, headers, remainder = parse_message(record or b"")
    fields = headers_to_dict(headers)
    length = content_length(fields)
    if (
        not version.startswith("WARC/")
        or length is None
        or not fields.get("warc-record-id")
    ):
        return ParsedResponse(problem="unreadable record")
    if fields.get("warc-type", "").lower() != "response":
        return None

    block = remainder[:length]
    is_http = block.startswith(b"HTTP/")
    status, http_headers, payload = parse_message(block) if is_http else ("", [], block)
    http_fields = headers_to_dict(http_headers)
    is_chunked = "chunked" in http_fields.get("transfer-encoding", "").lower()
    entity, has_all_chunks = _decode_chunked(payload) if is_chunked else (payload, True)
    body, is_complete = _decompress(
        entity, http_fields.get("content-encoding", "").lower(), max_decompressed_bytes
    )
    text, html_metadata, is_decoded = _parse_body(
        body if is_http else None, http_fields.get("content-type", "")
    )

    block_digest = fields.get("warc-block-digest")
    payload_digest = fields.get("warc-payload-digest")
    problems = {
        "cut off": len(block) < length or "warc-truncated" in fields,
        "block digest differs": not _digest_matches(block_digest, block),
        # Crawlers differ on whether the payload digest is computed before or after dechunking.
        "payload digest differs": not (
            _digest_matches(payload_digest, entity)
            or _digest_matches(payload_digest, payload)
        ),
        "body can't be unpacked": body is None,
        "body is incomplete": not (has_all_chunks and is_complete),
        "undecodable bytes": not is_decoded,
    }
    http_metadata = {
        "Response-Message": dict(
            zip(("Version", "Status", "Reason"), status.split(" ", 2))
        ),
        "Headers": _group_headers(http_headers),
        "Entity-Length": len(entity),
        "Entity-Digest": payload_digest or _sha1_label(entity),
        "HTML-Metadata": html_metadata,
    }
    block_metadata = {
        "Actual-Content-Length": len(block),
        "Block-Digest": block_digest or _sha1_label(block),
    }
    envelope = {
        "Format": version,
        "WARC-Header-Metadata": _group_headers(headers),
        "Payload-Metadata": block_metadata
        | {"HTTP-Response-Metadata": http_metadata if is_http else None},
    }
    return ParsedResponse(
        refers_to=fields["warc-record-id"],
        target_uri=fields.get("warc-target-uri"),
        warc_date=fields.get("warc-date"),
        source_block_digest=block_metadata["Block-Digest"],
        source_payload_digest=http_metadata["Entity-Digest"],
        problem=next((problem for problem, found in problems.items() if found), None),
        metadata=json.dumps({"Envelope": envelope}),
        text=text,
    )


def _group_headers(headers: Headers) -> dict[str, str | list[str]]:
    """Group headers by name. Repeated headers map to a list of values."""
    values_by_name: dict[str, list[str]] = {}
    for name, value in headers:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in values_by_name.items()
    }


def _sha1_label(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _digest_matches(label: str | None, data: bytes) -> bool:
    """Check the data against a declared Base32 or hex digest. A missing digest or unknown algorithm passes."""
    algorithm, _, declared = (label or "").lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, data).digest()
    return declared == digest.hex() or declared.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _decode_chunked(payload: bytes) -> tuple[bytes, bool]:
    """Return the dechunked payload and whether it is complete. Some crawlers dechunk it but keep the header."""
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER.match(payload, offset):
        offset = min(chunk_header.end() + int(chunk_header[1], 16), len(payload))
        chunks.append(payload[chunk_header.end() : offset])
        if not chunk_header[1].strip(b"0"):
            return b"".join(chunks), True
    return (b"".join(chunks), False) if chunks else (payload, True)


def _decompress(
    entity: bytes, encoding: str, max_bytes: int | None
) -> tuple[bytes | None, bool]:
    """Decompress each member and return the recovered body (None on failure) and whether it is complete."""
    if encoding in ("", "identity") or not entity:
        return entity, True
    # The first wbits value auto-detects a gzip or zlib header, and the second reads a raw deflate stream.
    for wbits in (
        (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS)
        if encoding in ("gzip", "x-gzip", "deflate")
        else ()
    ):
        body = bytearray()
        offset = 0
        chunk_size = _BYTES_PER_STEP
        decompressor = zlib.decompressobj(wbits)
        while offset < len(entity) and not (
            decompressor.eof and _PADDING.fullmatch(entity, offset)
        ):
            decompressor = (
                zlib.decompressobj(wbits) if decompressor.eof else decompressor
            )
            snapshot = decompressor.copy()
            chunk = entity[offset : offset + chunk_size]
            try:
                body += decompressor.decompress(chunk)
                offset += len(chunk) - len(decompressor.unused_data)
            except zlib.error:
                # A failed call returns no output, so retry with smaller chunks to recover data up to the corruption.
                decompressor, chunk_size = snapshot, chunk_size // 2
                if not chunk_size:
                    break
            if max_bytes is not None and len(body) > max_bytes:
                return None, False
        if decompressor.eof or body and (wbits > 0 or encoding == "deflate"):
            return bytes(body), decompressor.eof
    return None, False


def _parse_body(
    body: bytes | None, content_type: str
) -> tuple[str | None, dict | None, bool]:
    """Return the plain text, any HTML metadata (title, meta tags and links), and whether all bytes were decoded."""
    media_type = content_type.partition(";")[0].strip().lower()
    is_html = media_type in _HTML_TYPES
    if body is None or not is_html and not media_type.startswith("text/"):
        return None, None, True
    charset_match = (
        _CHARSET.search(content_type.encode()) or is_html and _META_CHARSET.search(body)
    )
    charset = (
        "utf-16"
        if body.startswith(_UTF16_BOMS)
        else charset_match[1].decode() if charset_match else "utf-8"
    )
    try:
        text = body.decode(charset, "replace")
        text.encode()
    except (LookupError, UnicodeError):
        charset, text = "utf-8", body.decode("utf-8", "replace")
    is_decoded = "\N{REPLACEMENT CHARACTER}" not in text or len(
        body.decode(charset, "ignore")
    ) == len(text)
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    return *(_parse_html(text) if is_html else (text, None)), is_decoded


def _parse_html(page: str) -> tuple[str, dict]:
    leading_text, *tokens = _MARKUP.split(page)
    title = None
    metas = []
    links = []
    parts = [leading_text.replace("\n", " ")]
    for raw_tag, raw_text, tag, attributes, trailing_text in zip(*[iter(tokens)] * 5):
        tag = (tag or raw_tag or "").lower()
        if tag in _LINE_BREAK_TAGS:
            parts.append("\n")
        elif tag in _LINK_ATTRIBUTES:
            if url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag]):
                links.append(
                    {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
                )
        elif tag == "meta":
            metas.append(_parse_attributes(attributes))
        elif tag == "title" and title is None:
            title = " ".join(_unescape(raw_text).split())
        parts.append(trailing_text.replace("\n", " "))
    lines = [
        title,
        *(
            " ".join(line.split())
            for line in _unescape("".join(parts)).split("\n")
            if line
        ),
    ]
    return "\n".join(filter(None, lines)), {
        "Head": {"Title": title, "Metas": metas},
        "Links": links,
    }


def _parse_attributes(markup: str) -> dict[str, str]:
    return {
        name.lower(): _unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(markup)
        if name != "/"
    }


def _unescape(text: str) -> str:
    return html.unescape(shorten_char_references(text)) if "&" in text else text
