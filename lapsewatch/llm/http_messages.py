"""Parse archived HTTP responses and decode their bodies to text."""

import codecs
import io
import re
import zlib
from typing import NamedTuple

from lapsewatch.llm.warc import Fields, fields_to_dict, read_fields

# A body that decompresses to more than this is rejected, and the error is reported.
MAX_UNPACKED_BYTES = 256 << 20

_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,8})(?:[ ;][^\n]*)?\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# The HTML standard requires a page to declare its encoding within this many bytes.
_DECLARATION_BYTES = 1024


class Response(NamedTuple):
    """A parsed HTTP response. `body` has transfer encoding removed but keeps content encoding."""

    status_line: str
    headers: Fields
    body: bytes

    @classmethod
    def parse(cls, message: bytes) -> "Response":
        """Parse a raw response. Without a status line, the whole message is treated as the body."""
        if not message.startswith(b"HTTP/"):
            return cls("", [], message)
        stream = io.BytesIO(message)
        status_line = stream.readline().decode(errors="replace").strip()
        headers, body = read_fields(stream), stream.read()
        is_chunked = (
            "chunked" in fields_to_dict(headers).get("transfer-encoding", "").lower()
        )
        return cls(
            status_line, headers, _decode_chunked_body(body) if is_chunked else body
        )

    def media_type(self) -> str:
        return (
            fields_to_dict(self.headers)
            .get("content-type", "")
            .partition(";")[0]
            .strip()
            .lower()
        )

    def text(self) -> str:
        """Decompress and decode the body. Raise ValueError if it cannot be decompressed."""
        headers = fields_to_dict(self.headers)
        content = _decompress_body(
            self.body, headers.get("content-encoding", "").lower()
        )
        bom_encodings = [
            name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
        ]
        charset_source = (
            headers.get("content-type", "").encode()
            + b"\n"
            + content[:_DECLARATION_BYTES]
        )
        for encoding in [
            *bom_encodings,
            *map(bytes.decode, _CHARSET.findall(charset_source)),
        ]:
            try:
                return content.decode(encoding, errors="replace")
            except (LookupError, UnicodeError):
                continue
        return content.decode(errors="replace")


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a body that uses chunked transfer encoding.

    Some crawlers dechunk the body but keep the header; such a body is returned unchanged.
    """
    chunks, position = [], 0
    while chunk_header := _CHUNK_SIZE.match(body, position):
        size = int(chunk_header[1], 16)
        position = chunk_header.end() + size
        chunks.append(body[chunk_header.end() : position])
        if not size:
            break
    return b"".join(chunks) if chunks else body


def _decompress_body(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {encoding}")
    auto_header_wbits = zlib.MAX_WBITS | 32
    raw_deflate_wbits = -zlib.MAX_WBITS
    for wbits in (auto_header_wbits, raw_deflate_wbits):
        try:
            content = zlib.decompressobj(wbits).decompress(body, MAX_UNPACKED_BYTES + 1)
        except zlib.error:
            continue
        if len(content) > MAX_UNPACKED_BYTES:
            raise ValueError("the body unpacks to more than MAX_UNPACKED_BYTES")
        return content
    raise ValueError(f"the body is not valid {encoding}")
