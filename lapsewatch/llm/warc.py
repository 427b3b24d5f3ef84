"""Read and write WARC files (ISO 28500) as DataFrames with one row per record.

A record consists of its ordered header `fields` and its content `block`. All I/O goes through
Spark's built-in readers and writers, so any file system that Spark supports can be used.

Malformed records, such as the end of a truncated file, become rows with `problem` set, and
parsing resumes at the next record. An empty file or table yields no rows.
"""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.tasks import SLICE_BYTES, Batches, map_batches

Fields = list[tuple[str, str]]

RECORD_SCHEMA = "fields array<struct<name: string, value: string>>, block binary"
WHOLE_FILE_BYTES = 64 << 20

_BLANK_LINE = "\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_LENGTH_DIGITS = 12


class Record(NamedTuple):
    fields: Fields
    block: bytes
    problem: str | None = None


def field(name: str) -> Column:
    """Return the first value of a header field (case-insensitive), or null if it is absent."""
    matches = F.filter("fields", lambda pair: F.lower(pair["name"]) == name.lower())
    return F.get(matches, 0)["value"]


def fields_to_dict(fields: Fields) -> dict[str, str]:
    """Map each lowercased field name to its first value."""
    return {name.lower(): value for name, value in reversed(fields)}


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the `sha1:<base32>` format used by web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def read_fields(stream: BinaryIO) -> Fields:
    """Read WARC or HTTP `Name: value` header lines up to the first blank line."""
    fields: Fields = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields


def parse_records(content: bytes) -> Iterator[Record]:
    """Parse a WARC file that is uncompressed, gzipped as a whole or gzipped per record."""
    stream = io.BytesIO(content)
    return _iter_records(
        gzip.GzipFile(fileobj=stream) if content.startswith(_GZIP_MAGIC) else stream
    )


class _ReassembledStream(io.RawIOBase):
    """A byte stream that reassembles a file from chunks split on blank lines."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._pieces = chunks
        self._current = io.BytesIO(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (bytes_read := self._current.readinto(buffer)):
            if (chunk := next(self._pieces, None)) is None:
                break
            self._current = io.BytesIO(_BLANK_LINE.encode() + chunk)
        return bytes_read


def _iter_records(stream: BinaryIO) -> Iterator[Record]:
    unparsed_bytes = bytearray()
    try:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                unparsed_bytes += line
                continue
            if unparsed_bytes.strip():
                yield Record([], bytes(unparsed_bytes), "bytes outside a record")
            unparsed_bytes.clear()
            yield _read_record(stream)
    except (EOFError, OSError, zlib.error):
        yield Record([], b"", "damaged gzip data")
    if unparsed_bytes.strip():
        yield Record([], bytes(unparsed_bytes), "bytes outside a record")


def _read_record(stream: BinaryIO) -> Record:
    fields = read_fields(stream)
    content_length = fields_to_dict(fields).get("content-length", "")
    if not content_length.isdecimal() or len(content_length) > _MAX_LENGTH_DIGITS:
        return Record(fields, b"", "no valid Content-Length")
    chunks, remaining_bytes = [], int(content_length)
    while remaining_bytes and (chunk := stream.read(min(remaining_bytes, SLICE_BYTES))):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    return Record(
        fields, b"".join(chunks), "block cut short" if remaining_bytes else None
    )


def batch_records(records: Iterable[Record]) -> Iterator[dict]:
    """Group records into batches of bounded byte size and yield each as a dict of columns."""
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record.block) + 64 * len(record.fields)
        if batch_bytes >= SLICE_BYTES:
            yield dict(zip(Record._fields, zip(*batch)))
            batch, batch_bytes = [], 0
    if batch:
        yield dict(zip(Record._fields, zip(*batch)))


def read_warc(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the WARC records under `path` as rows of `file`, `fields`, `block` and `problem`.

    A `.gz` file larger than `whole_file_bytes`, typical of crawler output, is streamed and has no
    size limit. Spark decompresses it, and fails the job if the gzip data itself is corrupt. Any
    other file is loaded into memory as stored, subject to Spark's 2 GB limit.
    """
    is_large = F.col("_metadata.file_size") > whole_file_bytes
    should_stream = is_large & F.col("_metadata.file_name").endswith(".gz")
    binary_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True).filter(
        ~should_stream
    )
    text_df = spark.read.text(
        path, lineSep=_BLANK_LINE, recursiveFileLookup=True
    ).filter(should_stream)
    return _parse_files(
        binary_df, "content", lambda chunks: parse_records(next(chunks))
    ).union(
        _parse_files(
            text_df,
            "value",
            lambda chunks: _iter_records(io.BufferedReader(_ReassembledStream(chunks))),
        )
    )


def _parse_files(
    scan_df: DataFrame,
    column: str,
    parse: Callable[[Iterator[bytes]], Iterator[Record]],
) -> DataFrame:
    """Apply `parse` to each file's chunks. The scan must keep files unsplit and rows in order."""

    def parse_partition(batches: Batches) -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for file_path, file_rows in groupby(rows, key=itemgetter(0)):
            for columns in batch_records(parse(map(itemgetter(1), file_rows))):
                yield columns | {"file": [file_path] * len(columns["block"])}

    chunks_df = scan_df.select("_metadata.file_path", F.col(column).cast("binary"))
    return map_batches(
        chunks_df, parse_partition, f"file string, {RECORD_SCHEMA}, problem string"
    )


def write_warc(
    records: DataFrame,
    path: str,
    compression: str = "gzip",
    records_per_file: int = 2000,
) -> None:
    """Write `fields` and `block` as WARC 1.1 files to a new directory at `path`.

    Content-Length is computed from the block. Fields with a null value are omitted, and line breaks
    in a value are replaced with spaces to prevent header injection.
    """
    block = F.coalesce("block", F.lit(b""))
    fields = F.filter("fields", lambda pair: F.lower(pair["name"]) != "content-length")
    lines = F.transform(
        fields, lambda pair: F.concat(pair["name"], F.lit(": "), pair["value"])
    )
    lines = F.transform(lines, lambda line: F.translate(line, "\r\n", "  "))
    length_line = F.concat(
        F.lit("Content-Length: "), F.octet_length(block).cast("string")
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), lines, length_line, F.lit("\r\n"))
    # The text writer does not validate string encoding, so binary blocks are written unchanged.
    serialized = F.concat(header.cast("binary"), block).cast("string")
    writer = records.select(serialized.alias("record")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        path, compression, _BLANK_LINE
    )
