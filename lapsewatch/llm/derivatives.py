"""Derive metadata and plain-text records from WARC response records.

Each response produces a `metadata` record, whose JSON block contains the response's WARC fields,
HTTP headers and digests, plus the page's title and links. A response with a text body also produces
a `conversion` record with all its visible text. Both reference the response in WARC-Refers-To and
each other in WARC-Concurrent-To. Record IDs are derived deterministically from the response, so
they are stable across reruns.

Other record types are skipped. A null or empty block converts to empty text, a missing URI is
omitted, and a response without an ID is referenced by a content-based ID. If a body cannot be
decompressed, no conversion record is emitted and the metadata records the reason. Bodies are never
truncated, responses are not deduplicated, and empty input produces no rows. Other columns are
ignored.
"""

import hashlib
import json
import uuid
from base64 import b32encode
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.http_messages import Response
from lapsewatch.llm.markup import strip_markup
from lapsewatch.llm.tasks import Batches, map_batches, slice_batches
from lapsewatch.llm.warc import (
    RECORD_SCHEMA,
    Fields,
    Record,
    digest,
    field,
    fields_to_dict,
    batch_records,
)

_HTML_TYPES = ("", "text/html", "application/xhtml+xml")
_CHECKED_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


def derive_records(records_df: DataFrame, warc_date: str | None = None) -> DataFrame:
    """Return the `fields` and `block` of the records derived from each response, for `write_warc`.

    `warc_date` sets their WARC-Date and defaults to the date of the source response.
    """

    def derive_batches(batches: Batches) -> Iterator[dict]:
        yield from batch_records(
            record
            for batch in slice_batches(batches, "block")
            for names, values, block in zip(*batch.to_pydict().values())
            for record in derive_response_records(
                list(zip(names, values)), block, warc_date
            )
        )

    non_null_fields = F.filter(
        "fields", lambda pair: pair["name"].isNotNull() & pair["value"].isNotNull()
    )
    responses_df = records_df.filter(F.lower(field("WARC-Type")) == "response").select(
        non_null_fields["name"].alias("names"),
        non_null_fields["value"].alias("values"),
        F.coalesce("block", F.lit(b"")).alias("block"),
    )
    return map_batches(responses_df, derive_batches, RECORD_SCHEMA)


def derive_response_records(
    fields: Fields, block: bytes, warc_date: str | None = None
) -> list[Record]:
    """Return a response's metadata record, plus a conversion record if the body is text."""
    source_fields = fields_to_dict(fields)
    response = Response.parse(block)
    digests = {
        "block": _verify_digest(block, source_fields.get("warc-block-digest")),
        "payload": _verify_digest(
            response.body, source_fields.get("warc-payload-digest")
        ),
    }
    text, body_metadata = _extract_text_and_metadata(response)
    metadata = {
        "warc_fields": fields,
        "http_status": response.status_line,
        "http_headers": response.headers,
        "digests": digests,
        **body_metadata,
    }
    blocks = {"metadata": ("application/json", json.dumps(metadata).encode())}
    if text is not None:
        blocks["conversion"] = (
            "text/plain; charset=utf-8",
            text.encode(errors="replace"),
        )

    source_id = source_fields.get("warc-record-id") or _record_id(
        f"{fields} {digests['block']}"
    )
    record_ids = {
        record_type: _record_id(f"{source_id} {record_type}") for record_type in blocks
    }
    concurrent_ids = {
        "metadata": record_ids.get("conversion"),
        "conversion": record_ids["metadata"],
    }

    def build_record(record_type: str, content_type: str, content: bytes) -> Record:
        record_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_ids[record_type],
            "WARC-Date": warc_date or source_fields.get("warc-date"),
            "WARC-Target-URI": source_fields.get("warc-target-uri"),
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_ids[record_type],
            "WARC-Truncated": (
                source_fields.get("warc-truncated")
                if record_type == "conversion"
                else None
            ),
            "WARC-Block-Digest": digest(content),
            "Content-Type": content_type,
            "Content-Length": str(len(content)),
        }
        return Record(
            [pair for pair in record_fields.items() if pair[1] is not None], content
        )

    return [
        build_record(record_type, *content) for record_type, content in blocks.items()
    ]


def _extract_text_and_metadata(response: Response) -> tuple[str | None, dict]:
    """Return the response's plain text (None if it cannot be converted) and body metadata."""
    media_type = response.media_type()
    if media_type not in _HTML_TYPES and not media_type.startswith("text/"):
        return None, {"not_converted": f"{media_type} is not text"}
    try:
        text = response.text()
    except ValueError as error:
        return None, {"not_converted": str(error)}
    if media_type not in _HTML_TYPES:
        return text, {}
    page = strip_markup(text, keep_furniture=True)
    lines = [line.text for line in page.lines if line.text]
    return "\n".join(lines), {"title": page.title, "links": page.links}


def _verify_digest(content: bytes, declared: str | None) -> dict:
    """Compare the declared digest with the computed one.

    `matches` is None if the declared digest is missing or uses an unsupported algorithm.
    """
    computed = digest(content)
    algorithm, _, value = (declared or "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    matches = None
    if declared == computed:
        matches = True
    elif algorithm in _CHECKED_ALGORITHMS:
        raw = hashlib.new(algorithm, content).digest()
        matches = value.rstrip("=") in (
            raw.hex(),
            b32encode(raw).decode().lower().rstrip("="),
        )
    return {"stated": declared, "computed": computed, "matches": matches}


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
