"""Test WARC parsing and derived records. All archives are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import json
import random
import uuid
import zlib
from html.parser import HTMLParser
from http.client import HTTPResponse
from itertools import batched
from types import SimpleNamespace

import pytest

from tallyrail.llm.warc import derive_records, read_archives, write_derivatives
from tallyrail.llm.warc_responses import parse_response
from tallyrail.operators.frames import literal_frame
from tests.llm.corpus import kept_clashing_columns, with_clashing_columns
from tests.support import records

PAGE_HTML = """<html><head><title>Café &amp; bar</title><meta name="author" content="A > B"><script>x = "<p>";</script>
    </head><body><!-- <p>no</p> --><p>One\n<b>tw</b>o &lt; 3<br><A HREF='/next?a=1&amp;b=2'>Next</a><img src=pic.png>"""
EXPECTED_TEXT = "Café & bar\nOne two < 3\nNext"


def label(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(
    payload=PAGE_HTML.encode(),
    http_headers="Content-Type: text/html",
    name="1",
    warc_type="response",
):
    block = (
        f"HTTP/1.1 200 All fine\r\n{http_headers}\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n\r\n".encode()
        + payload
    )
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:test:{name}>\r\n"
        f"WARC-Date: 2026-01-02T03:04:05Z\r\nWARC-Target-URI: http://example.org/{name}\r\n"
        f"X-Note: folded\r\n\tline\r\nWARC-Block-Digest: {label(block)}\r\n"
        f"WARC-Payload-Digest: {label(payload)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block


def parse_warc_record(record):
    warc_header, block = record.split(b"\r\n\r\n", 1)
    return (
        dict(line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]),
        block,
    )


def run_derive_records(spark, sources):
    df = literal_frame(spark, [(source,) for source in sources], "record binary")
    return derive_records(with_clashing_columns(df))


def test_derived_records_reference_source_response(spark):
    rows = records(run_derive_records(spark, [response()]))
    source_headers = parse_warc_record(response().replace(b"\r\n\t", b" "))[0]
    for row, warc_type in zip(rows, ("metadata", "conversion"), strict=True):
        headers, block = parse_warc_record(row["record"])
        expected_id = (
            f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'<urn:test:1>#{warc_type}')}>"
        )
        assert headers["WARC-Type"] == row["warc_type"] == warc_type
        assert headers["WARC-Record-ID"] == row["record_id"] == expected_id
        assert headers["WARC-Refers-To"] == row["refers_to"] == "<urn:test:1>"
        assert headers["WARC-Block-Digest"] == row["block_digest"] == label(block)
        assert headers["Content-Length"] == str(len(block))
        assert all(
            headers[name] == source_headers[name]
            for name in ("WARC-Date", "WARC-Target-URI")
        )
        assert (
            row["source_payload_digest"] == label(PAGE_HTML.encode())
            and row["problem"] is None
        )
        assert kept_clashing_columns(row)

    envelope = json.loads(parse_warc_record(rows[0]["record"])[1])["Envelope"]
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"] == source_headers
    assert http_metadata["Response-Message"] == {
        "Version": "HTTP/1.1",
        "Status": "200",
        "Reason": "All fine",
    }
    assert http_metadata["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a", "b"],
    }
    assert http_metadata["HTML-Metadata"] == {
        "Head": {
            "Title": "Café & bar",
            "Metas": [{"name": "author", "content": "A > B"}],
        },
        "Links": [
            {"path": "A@/href", "url": "/next?a=1&b=2"},
            {"path": "IMG@/src", "url": "pic.png"},
        ],
    }
    assert parse_warc_record(rows[1]["record"])[1].decode() == EXPECTED_TEXT


def chunked(data):
    return b"".join(
        b"%x;x=y\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (data[:30], data[30:], b"")
    )


@pytest.mark.parametrize(
    ("payload", "http", "text"),
    [
        (
            PAGE_HTML.encode("latin-1"),
            "content-type: TEXT/HTML; charset=ISO-8859-1",
            EXPECTED_TEXT,
        ),
        (b"<meta charset='koi8-r'>\xc4\xc1", "Server: x", "да"),
        (
            PAGE_HTML.encode(),
            "Content-Type: text/html; charset=unheard-of",
            EXPECTED_TEXT,
        ),
        (
            chunked(gzip.compress(PAGE_HTML.encode())),
            "Transfer-Encoding: chunked\r\nContent-Encoding: gzip",
            EXPECTED_TEXT,
        ),
        (PAGE_HTML.encode(), "Transfer-Encoding: chunked", EXPECTED_TEXT),
        (
            b"a <b>\n c\xff",
            "Content-Type: text/plain",
            "a <b>\n c\N{REPLACEMENT CHARACTER}",
        ),
        (b"\x89PNG\r\n", "Content-Type: image/png", None),
    ],
)
def test_payloads_are_decoded(payload, http, text):
    parsed = parse_response(response(payload, http))
    assert (parsed.text, parsed.problem) == (
        text,
        "undecodable bytes" if "\ufffd" in (text or "") else None,
    )


def test_decompression_limit_is_enforced_unless_disabled():
    record = response(gzip.compress(b"a" * 10**6), "Content-Encoding: gzip")
    parsed = parse_response(record, 1000)
    assert (parsed.text, parsed.problem) == (None, "body can't be unpacked")
    assert parse_response(record, None).text == "a" * 10**6


def test_corrupt_body_returns_recoverable_text_and_reports_error():
    text = " ".join(map(str, range(30_000)))
    compressed = gzip.compress(text.encode())
    gzip_header = "Content-Encoding: gzip"
    chunked_header = "Transfer-Encoding: chunked"
    partial_text = (
        zlib.decompressobj(31)
        .decompress(compressed[: len(compressed) // 2])
        .decode()
        .strip()
    )
    for payload, header, expected_text, expected_problem in [
        (
            compressed + gzip.compress(b" end") + b"\0\0",
            gzip_header,
            f"{text} end",
            None,
        ),
        (
            compressed[: len(compressed) // 2],
            gzip_header,
            partial_text,
            "body is incomplete",
        ),
        (compressed[:-8] + bytes(8), gzip_header, text, "body is incomplete"),
        (compressed + b"garbage", gzip_header, text, "body is incomplete"),
        (b"3\r\none\r\nffff\r\n two", chunked_header, "one two", "body is incomplete"),
        (b"ffff\r\none", chunked_header, "one", "body is incomplete"),
        (b"a line\nthat was joined", chunked_header, "a line that was joined", None),
        (b"a\xffb", "X: y", "a\ufffdb", "undecodable bytes"),
        (f"\ufffd &#{'0' * 5000}65;".encode(), "X: y", "\ufffd A", None),
        (
            b" " * 5000 + "<meta charset=koi8-r>Привет".encode("koi8-r"),
            "X: y",
            "Привет",
            None,
        ),
    ]:
        parsed = parse_response(response(payload, header))
        assert (parsed.text, parsed.problem) == (expected_text, expected_problem)


def extract_text_with_stdlib(record):
    class TextExtractor(HTMLParser):
        text, is_read = "", True

        def handle_starttag(self, tag, _=None):
            self.text += "\n" * (tag in ("p", "div", "li", "br", "h1"))
            self.is_read ^= tag in ("script", "style")

        handle_endtag = handle_starttag

        def handle_data(self, data):
            self.text += data.replace("\n", " ") * self.is_read

    message = io.BytesIO(record.split(b"\r\n\r\n", 1)[1])
    http_response = HTTPResponse(SimpleNamespace(makefile=lambda _: message))
    parser = TextExtractor()
    http_response.begin()
    body = (
        gzip.decompress(http_response.read())
        if http_response.getheader("Content-Encoding")
        else http_response.read()
    )
    parser.feed(body.decode(http_response.headers.get_content_charset()))
    parser.close()
    return "\n".join(
        " ".join(line.split()) for line in parser.text.split("\n") if line.strip()
    )


def test_extracted_text_matches_stdlib_on_random_responses():
    rng = random.Random(0)
    fragments = "<p>|</p>|<div class='a>b'>|</div>|<li>|<br>|<h1>|<b>|</b>|<!-- <p> -->|<script>a<b</script>".split(
        "|"
    )
    fragments += [
        "<style>p {}</style>",
        "word",
        " ",
        "\n",
        "é",
        "&amp;",
        "&#233;",
        "&lt;p&gt;",
        "<a href=/x>",
        "</a>",
    ]
    for _ in range(300):
        charset = rng.choice(["utf-8", "latin-1", "utf-16"])
        body = "".join(rng.choices(fragments, k=40)).encode(charset)
        headers = f"Content-Type: text/html; charset={charset}"
        if rng.random() < 0.5:
            body = gzip.compress(body[:9]) + gzip.compress(body[9:])
            headers = f"{headers}\r\nContent-Encoding: gzip"
        if rng.random() < 0.5:
            chunks = [*map(bytes, batched(body, rng.randint(1, 50))), b""]
            body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
            headers += "\r\nTransfer-Encoding: chunked"
        parsed = parse_response(response(body, headers))
        assert (parsed.text, parsed.problem) == (
            extract_text_with_stdlib(response(body, headers)),
            None,
        )


@pytest.mark.parametrize(
    "start", [b"<a ", b"<!--", b"<script>", b"<a b='", b"<", b"&#" + b"9" * 5000]
)
def test_unclosed_markup_parses_in_linear_time(start):
    assert parse_response(
        response(b"kept " + start * (500_000 // len(start)))
    ).text.startswith("kept")


def test_derive_records_handles_edge_cases(spark):
    large_record = response(b"<p>word</p>" * 100_000, name="long")
    sources = [
        None,
        b"",
        b"junk",
        response(warc_type="request"),
        response(b"", name="empty"),
        large_record,
        large_record,
    ]
    sources += [
        response(name="cut")[:-9],
        response(name="changed").replace(b"One", b"Ten"),
    ]
    rows = records(run_derive_records(spark, sources))
    assert [(row["problem"], row["record"]) for row in rows[:3]] == [
        ("unreadable record", None)
    ] * 3
    assert [(row["refers_to"], row["problem"]) for row in rows[3::2]] == [
        ("<urn:test:empty>", None),
        *[("<urn:test:long>", None)] * 2,
        ("<urn:test:cut>", "cut off"),
        ("<urn:test:changed>", "block digest differs"),
    ]
    assert rows[5:7] == rows[7:9] and parse_warc_record(rows[6]["record"])[
        1
    ] == b"\n".join([b"word"] * 100_000)
    assert records(run_derive_records(spark, [])) == []


def test_round_trip_through_files(spark, tmp_path):
    nested_record = response(
        response() + b"\r\n\r\n", "Content-Type: text/plain", "nested"
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(
        nested_record + b"\r\n\r\n" + response(name="2") + b"\r\n\r\n"
    )
    gzip_members = [gzip.compress(response(name=name) + b"\r\n\r\n") for name in "34"]
    (tmp_path / "in/b.warc.gz").write_bytes(
        b"".join(gzip_members) + gzip_members[0][:20]
    )

    source_df = read_archives(spark, str(tmp_path / "in"))
    input_records = [
        row["record"] for row in records(source_df.orderBy("path", "record_no"))
    ]
    assert input_records == [
        nested_record,
        *(response(name=name) for name in "234"),
        None,
    ]

    write_derivatives(derive_records(source_df), str(tmp_path / "out"))
    output_records = [
        row["record"] for row in records(read_archives(spark, str(tmp_path / "out")))
    ]
    assert sorted(output_records) == sorted(
        row["record"] for row in records(derive_records(source_df)) if row["record"]
    )
    assert len(output_records) == 8
