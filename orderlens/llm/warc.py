"""Read and write WARC files (ISO 28500) as DataFrames with one row per record: the raw ``header`` and ``block``."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from orderlens.llm.text import make_text_udf

RECORD_SCHEMA = "header string, block binary"
GZIP_PER_RECORD = "gzip_per_record"

Fields = list[tuple[str, str]]

_BATCH_BYTES = 8 * 2**20
_BLANK_LINE = b"\r\n\r\n"
_LINE_FOLD = re.compile(r"\r?\n[ \t]+")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


def parse_fields(header: str) -> Fields:
    """Parse a WARC or HTTP header into (name, value) pairs, skipping line one and preserving order and duplicates."""
    lines = (
        line.partition(":") for line in _LINE_FOLD.sub(" ", header).split("\n")[1:]
    )
    return [(name.strip(), value.strip()) for name, colon, value in lines if colon]


def fields_to_dict(fields: Fields) -> dict[str, str]:
    """Map each lowercased field name to its first value."""
    return {name.lower(): value for name, value in reversed(fields)}


def format_header(fields: Iterable[tuple[str, str | None]], block: bytes) -> str:
    """Build a WARC header from the non-empty fields, followed by the block digest and content length."""
    lines = [f"{name}: {value}" for name, value in fields if value]
    return "\r\n".join(
        [
            "WARC/1.1",
            *lines,
            f"WARC-Block-Digest: {digest(block)}",
            f"Content-Length: {len(block)}",
        ]
    )


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC files."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(expected: str | None, content: bytes) -> bool | None:
    """Verify a hex or Base32 ``algorithm:value`` digest. Return ``None`` if it is missing or unsupported."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files. A corrupt file raises an error that includes its path.

    Archives are not splittable, so a task loads the whole raw file into memory and decodes it record by record.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"], strict=True):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                try:
                    yield from _iter_record_batches(
                        gzip.open(stream)
                        if stream.peek(2)[:2] == b"\x1f\x8b"
                        else stream
                    )
                except (ValueError, EOFError, OSError, zlib.error) as error:
                    raise ValueError(
                        f"{file_path} is not a sound web archive: {error}"
                    ) from error

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(parse_archives, RECORD_SCHEMA)
    )


def write_archives(
    records: DataFrame, path: str, compression: str = GZIP_PER_RECORD
) -> None:
    """Write the records to a new directory, one archive per partition, using Spark's default text file names.

    By default each record is a separate gzip member, as the standard recommends, so readers can seek to any record.
    ``compression`` may also be ``gzip``, which compresses the whole file, or ``none``. Rows with a null header are
    dropped, and a null block is written as empty.
    """
    record = concat(
        col("header").cast("binary"), lit(_BLANK_LINE), coalesce("block", lit(b""))
    )
    line_sep = _BLANK_LINE.decode()
    if compression == GZIP_PER_RECORD:
        record = make_text_udf(_gzip_members, "binary")(record)
        compression = "none"
        line_sep = "\0"
    lines = records.filter("header IS NOT NULL").select(record.cast("string"))
    lines.write.text(path, compression=compression, lineSep=line_sep)


def _gzip_members(records: list[bytes]) -> list[bytes]:
    """Compress each record as a gzip member, omitting the trailing zero byte.

    Spark's text writer always appends a line separator, so a NUL separator restores that byte. It is the most
    significant byte of the uncompressed size. For records of 16 MiB or more it is non-zero, so an empty member is
    appended first.
    """
    members = (
        gzip.compress(record + _BLANK_LINE, compresslevel=6, mtime=0)
        for record in records
    )
    return [
        (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
        for member in members
    ]


def _iter_record_batches(stream: BinaryIO) -> Iterator[pa.RecordBatch]:
    headers, blocks, n_bytes = [], [], 0
    for header, block in _iter_records(stream):
        headers.append(header)
        blocks.append(block)
        if (n_bytes := n_bytes + len(header) + len(block)) >= _BATCH_BYTES:
            yield pa.record_batch({"header": headers, "block": blocks})
            headers, blocks, n_bytes = [], [], 0
    if headers:
        yield pa.record_batch({"header": headers, "block": blocks})


def _iter_records(stream: BinaryIO) -> Iterator[tuple[str, bytes]]:
    header_lines = []
    for line in stream:
        if line.strip(b"\r\n"):
            if not header_lines and not line.startswith(b"WARC/"):
                raise ValueError(f"a record begins with {line[:20]!r}")
            header_lines.append(line)
        elif header_lines:
            header = b"".join(header_lines).decode(errors="replace").rstrip("\r\n")
            header_lines = []
            content_length = int(
                fields_to_dict(parse_fields(header)).get("content-length", "")
            )
            if len(block := stream.read(content_length)) != content_length:
                raise ValueError("a record is cut short")
            yield header, block
    if header_lines:
        raise ValueError("a header is cut short")
