"""Derive WAT-style metadata records and WET-style plain-text records from WARC responses."""

import json
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlens.functions.columns import column
from orderlens.llm import warc
from orderlens.llm.arrays import slice_by_size
from orderlens.llm.text import BLOCK_BYTES, as_bytes
from orderlens.llm.web_pages import Page, Response, decode
from orderlens.session import repartition_if_needed

MAX_DECOMPRESSED_BYTES = 64 * 2**20

_DERIVED_SCHEMA = (
    "record_type string, record_id string, refers_to string, target_uri string, source_block_digest string, "
    f"source_payload_digest string, digests_match boolean, problem string, {warc.RECORD_SCHEMA}"
)
_MARKUP_TYPES = ("", "text/html", "application/xhtml+xml")


def build_derivatives(
    records: DataFrame,
    keep_columns: Sequence[str] = (),
    max_decompressed_bytes: int = MAX_DECOMPRESSED_BYTES,
) -> DataFrame:
    """Build a metadata record and a conversion record for each response in a DataFrame of ``header`` and ``block``.

    The metadata block is JSON containing the source's WARC and HTTP headers, its digests, and the page title and links.
    The conversion block is the page's plain text. Both records reference the source ID, copy its URI, date and digests,
    and link to each other via ``WARC-Concurrent-To``. Their IDs are derived from the source ID, so reruns and duplicate
    rows produce the same IDs.

    In addition to ``header`` and ``block``, the result has columns for the main fields and ``digests_match``, which is
    null if the source declares no verifiable digest. ``keep_columns`` are passed through unless they collide with an
    output column. Other record types and null headers are skipped, null blocks are treated as empty, and missing IDs
    and digests are computed from the content. A payload that is not text, or cannot be decompressed within the limit,
    produces only a metadata record, with the reason in ``problem``. No shuffle is required.
    """
    schema = StructType.fromDDL(_DERIVED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    passthrough = [name for name in keep_columns if name.lower() not in schema.names]
    source_df = records.select(*map(column, passthrough), "header", "block")

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["block"]).fill_null(0).to_numpy(), BLOCK_BYTES
            ):
                source_indices, derived_rows = [], []
                pairs = zip(
                    as_bytes(batch["header"][row_slice]),
                    as_bytes(batch["block"][row_slice]),
                    strict=True,
                )
                for source_index, (header, block) in enumerate(pairs, row_slice.start):
                    derived_rows += _derive_records(
                        header.decode(errors="replace"), block, max_decompressed_bytes
                    )
                    source_indices += [source_index] * (
                        len(derived_rows) - len(source_indices)
                    )
                passthrough_arrays = [
                    batch[name].take(pa.array(source_indices, pa.int64()))
                    for name in passthrough
                ]
                derived_arrays = pa.array(
                    derived_rows, pa.struct(arrow_schema)
                ).flatten()
                yield pa.record_batch(
                    passthrough_arrays + derived_arrays,
                    passthrough + arrow_schema.names,
                )

    return repartition_if_needed(source_df).mapInArrow(
        derive_partition,
        StructType(source_df.schema.fields[: len(passthrough)] + schema.fields),
    )


def _derive_records(
    header: str, block: bytes, max_decompressed_bytes: int
) -> list[tuple]:
    """Return the rows derived from a single WARC record."""
    fields = warc.parse_fields(header)
    source_headers = warc.fields_to_dict(fields)
    if source_headers.get("warc-type", "").lower() != "response":
        return []
    response = Response.parse(block)
    payload = response.payload()
    page, error = _read_page(response, payload, max_decompressed_bytes)

    source_id = source_headers.get("warc-record-id") or _record_id(
        warc.digest(header.encode() + block)
    )
    block_digest = source_headers.get("warc-block-digest") or warc.digest(block)
    payload_digest = source_headers.get("warc-payload-digest") or warc.digest(payload)
    digests_match = _digests_match(source_headers, block, payload, response.body)

    envelope = {
        "WARC-Header-Metadata": fields,
        "Payload-Metadata": {
            "Block-Digest": block_digest,
            "Payload-Digest": payload_digest,
            "Digests-Match": digests_match,
            "Payload-Length": len(payload),
            "HTTP-Response-Metadata": {
                "Status-Line": response.status_line,
                "Headers": response.fields,
            },
            "HTML-Metadata": page and {"Title": page.title, "Links": page.links},
            "Problem": error,
        },
    }
    contents = {"metadata": ("application/json", json.dumps({"Envelope": envelope}))}
    if page:
        contents["conversion"] = "text/plain; charset=utf-8", page.text

    ids = {
        record_type: _record_id(f"{source_id} {record_type}")
        for record_type in contents
    }
    rows = []
    for record_type, (content_type, text) in contents.items():
        content = text.encode()
        uri = source_headers.get("warc-target-uri")
        header_fields = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", ids[record_type]),
            ("WARC-Date", source_headers.get("warc-date")),
            ("WARC-Target-URI", uri),
            ("WARC-Refers-To", source_id),
            *(
                ("WARC-Concurrent-To", ids[other_type])
                for other_type in ids
                if other_type != record_type
            ),
            (
                "WARC-Truncated",
                (
                    source_headers.get("warc-truncated")
                    if record_type == "conversion"
                    else None
                ),
            ),
            ("Source-Block-Digest", block_digest),
            ("Source-Payload-Digest", payload_digest),
            ("Content-Type", content_type),
        ]
        metadata = (
            record_type,
            ids[record_type],
            source_id,
            uri,
            block_digest,
            payload_digest,
            digests_match,
            error,
        )
        rows.append((*metadata, warc.format_header(header_fields, content), content))
    return rows


def _read_page(
    response: Response, payload: bytes, max_decompressed_bytes: int
) -> tuple[Page | None, str | None]:
    """Parse the payload. Return ``(page, None)`` on success or ``(None, error message)`` on failure."""
    headers = warc.fields_to_dict(response.fields)
    media_type = headers.get("content-type", "").partition(";")[0].strip().lower()
    if media_type not in (*_MARKUP_TYPES, "text/plain"):
        return None, f"{media_type} is not text"
    try:
        text = decode(payload, headers, max_decompressed_bytes)
    except ValueError as error:
        return None, str(error)
    return (
        Page.parse(text) if media_type in _MARKUP_TYPES else Page(text, None, [])
    ), None


def _digests_match(
    source_headers: dict[str, str], block: bytes, payload: bytes, body: bytes
) -> bool | None:
    """Verify the declared digests. Crawlers hash payloads either before or after dechunking, so both are accepted."""
    payload_digest = source_headers.get("warc-payload-digest")
    checks = {
        warc.digest_matches(source_headers.get("warc-block-digest"), block),
        warc.digest_matches(payload_digest, payload)
        or warc.digest_matches(payload_digest, body),
    }
    return None if checks == {None} else False not in checks


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
