"""Tests for WARC I/O and derived records. All records, including corrupt ones, are synthetic."""

import gzip
import hashlib
import json
import zlib
from pathlib import Path

import pytest

from lapsewatch.llm import http_messages
from lapsewatch.llm.derivatives import derive_response_records, derive_records
from lapsewatch.llm.warc import (
    RECORD_SCHEMA,
    digest,
    fields_to_dict,
    parse_records,
    read_warc,
    write_warc,
)
from tests.llm.support import generate_text, with_conflicting_columns

PAGE = "<title>Café</title><nav><a href='/a?x=1&amp;y=2'>Home</a></nav><p>Thé  vert</p>"


def response(body: bytes, *headers: str, number: int = 1) -> tuple[list, bytes]:
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2017-01-01T00:00:00Z",
        "WARC-Target-URI": f"https://example.org/{number}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Payload-Digest": digest(b"some other payload"),
        "Content-Length": str(len(block)),
    }
    return list(fields.items()), block


def written(fields: list, block: bytes) -> bytes:
    header = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def test_derived_records_are_linked_and_preserve_source_headers_and_digests():
    fields, block = response(
        PAGE.encode(), "Content-Type: text/html", "Vary: a", "Vary: b,", " c"
    )
    metadata, conversion = derive_response_records(fields, block)
    meta_fields = fields_to_dict(metadata.fields)
    text_fields = fields_to_dict(conversion.fields)
    assert conversion.block.decode() == "Home\nThé vert"
    assert (
        meta_fields["warc-refers-to"] == text_fields["warc-refers-to"] == "<urn:test:1>"
    )
    assert (
        meta_fields["warc-concurrent-to"]
        == text_fields["warc-record-id"]
        != meta_fields["warc-record-id"]
    )
    assert text_fields["warc-target-uri"] == "https://example.org/1"
    assert text_fields["warc-block-digest"] == digest(conversion.block)
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"

    payload = json.loads(metadata.block)
    assert payload["warc_fields"] == [list(pair) for pair in fields]
    assert payload["http_headers"][1:] == [["Vary", "a"], ["Vary", "b, c"]]
    assert (payload["title"], payload["links"]) == ("Café", ["/a?x=1&y=2"])
    assert [check["matches"] for check in payload["digests"].values()] == [True, False]


@pytest.mark.parametrize(
    ("body", "headers"),
    [
        ("<p>Thé".encode("latin-1"), ["Content-Type: text/html; charset=ISO-8859-1"]),
        (
            "<meta charset='cp1252'>Thé".encode("cp1252"),
            ["Content-Type: text/html; charset=nope"],
        ),
        ("<p>Thé".encode("utf-16"), []),
        ("Thé".encode(), ["content-type: TEXT/plain"]),
        (
            b"3\r\n<p>\r\n4;x=y\r\nTh\xc3\xa9\r\n0\r\n\r\n",
            ["Transfer-Encoding: chunked"],
        ),
        (gzip.compress("Thé".encode()), ["Content-Encoding: gzip"]),
        (zlib.compress("Thé".encode())[2:-4], ["Content-Encoding: deflate"]),
    ],
    ids=range(7),
)
def test_http_bodies_are_decompressed_and_decoded(body, headers):
    assert derive_response_records(*response(body, *headers))[1].block.decode() == "Thé"


@pytest.mark.parametrize(
    ("body", "header"),
    [
        (b"\x89PNG", "Content-Type: image/png"),
        (b"\xff\xff", "Content-Encoding: gzip"),
        (b"text", "Content-Encoding: unheard-of"),
        (gzip.compress(b"x" * 101), "Content-Encoding: gzip"),
    ],
    ids=range(4),
)
def test_unconvertible_body_yields_only_a_metadata_record(body, header, monkeypatch):
    monkeypatch.setattr(http_messages, "MAX_UNPACKED_BYTES", 100)
    (metadata,) = derive_response_records(*response(body, header))
    assert json.loads(metadata.block)["not_converted"]


def test_parser_reports_corrupt_records_and_continues():
    valid = written(*response(b"WARC/1.1\r\n\r\nnot a record"))
    content = (
        b"litter\n"
        + valid
        + b"WARC/1.1\r\nContent-Length: x\r\n\r\n"
        + valid
        + valid[:-9]
    )
    assert [record.problem for record in parse_records(content)] == [
        "bytes outside a record",
        None,
        "no valid Content-Length",
        None,
        "block cut short",
    ]
    gzip_members = gzip.compress(valid) * 2 + gzip.compress(valid)[:-30]
    problems = [record.problem for record in parse_records(gzip_members)]
    assert problems == [None, None, "damaged gzip data"]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_binary_blocks_round_trip(spark, output_dir, compression):
    records = [response(bytes(range(256)) * n, number=n) for n in range(5)]
    write_warc(
        spark.createDataFrame(records, RECORD_SCHEMA), output_dir, compression, 2
    )
    actual = read_warc(spark, output_dir).select("fields", "block", "problem").collect()
    assert sorted(actual) == sorted((*record, None) for record in records)
    files = [file.read_bytes() for file in sorted(Path(output_dir).glob("part-*"))]
    content = b"".join(map(gzip.decompress, files) if compression == "gzip" else files)
    assert content == b"".join(written(*record) for record in records)


@pytest.mark.parametrize("whole_bytes", [0, 1 << 30], ids=["streamed", "held whole"])
def test_streamed_and_in_memory_gzip_reads_return_same_records(
    spark, tmp_path, whole_bytes
):
    bodies = [
        b"",
        b"\r\r\n\r\n\r\n\r",
        bytes(range(256)) * 9000,
        written(*response(b"quoted")),
    ]
    parts = [written(*response(body, number=n)) for n, body in enumerate(bodies)]
    parts += [b"litter\n", written([("Content-Length", "0")], b""), parts[1][:-5]]
    files = {
        "by-record.warc.gz": b"".join(map(gzip.compress, parts)),
        "whole.warc.gz": gzip.compress(b"".join(parts[:-1])),
        "empty.warc.gz": gzip.compress(b""),
        "plain.warc": b"".join(parts),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    rows = read_warc(spark, str(tmp_path), whole_bytes).collect()
    assert len(rows) == 20
    for name, content in files.items():
        assert [row[1:] for row in rows if row.file.endswith(name)] == list(
            parse_records(content)
        )


def test_records_derived_from_edge_cases_round_trip(spark, output_dir):
    long_text = generate_text("long", 200_000)
    duplicate = response(f"<p>{long_text}".encode())
    bad_fields = [
        ("warc-type", "response"),
        ("WARC-Target-URI", "a\r\nForged: b"),
        ("Empty", None),
    ]
    rows = [
        duplicate,
        duplicate,
        (bad_fields, None),
        (None, b"x"),
        ([("WARC-Type", "request")], b"GET /"),
    ]
    records = with_conflicting_columns(spark.createDataFrame(rows, RECORD_SCHEMA))
    write_warc(derive_records(records), output_dir)
    actual = [
        (dict(row.fields), row.block) for row in read_warc(spark, output_dir).collect()
    ]
    texts = [
        block.decode()
        for fields, block in actual
        if fields["WARC-Type"] == "conversion"
    ]
    assert len(actual) == 6 and sorted(texts) == ["", long_text, long_text]
    assert all(
        "WARC-Refers-To" in fields and "Forged" not in fields for fields, _ in actual
    )


def test_empty_input_produces_no_records(spark, output_dir):
    write_warc(spark.createDataFrame([], RECORD_SCHEMA), output_dir)
    assert derive_records(read_warc(spark, output_dir)).isEmpty()
