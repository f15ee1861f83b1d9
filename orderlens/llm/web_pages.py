"""Parse captured HTTP responses and extract the text, title and links from their HTML.

Every regex either stops at the next opening bracket or consumes the rest of the page, so no markup causes quadratic time.
"""

import codecs
import html
import re
import zlib
from typing import NamedTuple

import pyarrow as pa

from orderlens.llm.warc import Fields, fields_to_dict, parse_fields

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"\s*+([0-9a-fA-F]++)[^\n]*+\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
# HTML requires a page to declare its encoding within this many bytes.
_CHARSET_PRESCAN_BYTES = 1024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Encodings that browsers, and therefore page authors, treat as aliases of a superset (WHATWG Encoding Standard).
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "euc_kr": "cp949",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "shift_jis": "cp932",
}
# HTTP content encodings decompressed with Arrow, mapped to Arrow codec names.
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}

# HTML elements that start a new line.
_BLOCK_TAGS = (
    "address article aside blockquote br dd div dl dt figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main "
    "nav ol option p pre section table td th title tr ul"
)
_FLAGS = re.IGNORECASE | re.DOTALL | re.ASCII
_REST_OF_TAG = r"""[^<>=]*+(?:=\s*+(?:"[^"<]*+"|'[^'<]*+')?[^<>=]*+)*+>"""
_HIDDEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)(?=[\s/>]).*?(?:</\1\s*+>|\Z))",
    _FLAGS,
)
_TAG = re.compile(rf"<(/?[a-z][a-z0-9-]*+|[!?])({_REST_OF_TAG})", _FLAGS)
_HREF = re.compile(r"""\shref\s*+=\s*+(?:"([^"]*)|'([^']*)|([^\s>]*))""", _FLAGS)
_BREAKS = {
    f"{slash}{name}": "\n" for name in _BLOCK_TAGS.split() for slash in ("", "/")
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{20,};?")


class Response(NamedTuple):
    """An HTTP response: status line, header fields and raw body."""

    status_line: str
    fields: Fields
    body: bytes

    @classmethod
    def parse(cls, block: bytes) -> "Response":
        """Parse a record block. If it is not an HTTP response, treat the entire block as the body."""
        if not block.startswith(b"HTTP/"):
            return cls("", [], block)
        raw_header, *body = _HEADER_END.split(block, maxsplit=1)
        header = raw_header.decode("latin-1")
        return cls(
            header.partition("\n")[0].strip(), parse_fields(header), b"".join(body)
        )

    def payload(self) -> bytes:
        """Return the de-chunked body. Some crawlers de-chunk it themselves but keep the ``transfer-encoding`` header."""
        if (
            "chunked"
            not in fields_to_dict(self.fields).get("transfer-encoding", "").lower()
        ):
            return self.body
        chunks, offset = [], 0
        while size_match := _CHUNK_SIZE.match(self.body, offset):
            offset = min(size_match.end() + int(size_match[1], 16), len(self.body))
            chunks.append(self.body[size_match.end() : offset])
            if not chunks[-1]:
                break
        return b"".join(chunks) if chunks else self.body


class Page(NamedTuple):
    """A parsed page: visible text (one block per line), title, and each link's unresolved URL and anchor text."""

    text: str
    title: str | None
    links: list[dict[str, str]]

    @classmethod
    def parse(cls, markup: str) -> "Page":
        """Parse HTML, stripping scripts, styles and comments, unescaping entities and collapsing whitespace."""
        # The split yields repeating triples of text, tag name and the rest of the tag.
        tokens = _TAG.split(
            _HIDDEN.sub("", _OVERLONG_REFERENCE.sub("�", markup)).replace("\n", " ")
        )
        texts = [html.unescape(text) for text in tokens[0::3]]
        tags = [tag.lower() for tag in tokens[1::3]]
        visible_texts = [
            text + _BREAKS.get(tag, "")
            for text, tag in zip(texts, [*tags, ""], strict=True)
        ]
        lines = filter(
            None, map(_collapse_whitespace, "".join(visible_texts).split("\n"))
        )

        links = []
        anchor_indices = [i for i, tag in enumerate(tags) if tag in ("a", "/a")]
        for start, end in zip(
            anchor_indices, [*anchor_indices[1:], len(tags)], strict=False
        ):
            if href := _HREF.search(tokens[3 * start + 2]):
                url = html.unescape(href[href.lastindex]).strip()
                links.append(
                    {
                        "url": url,
                        "text": _collapse_whitespace(
                            "".join(visible_texts[start + 1 : end + 1])
                        ),
                    }
                )
        return cls(
            "\n".join(lines),
            (
                _collapse_whitespace(texts[tags.index("title") + 1])
                if "title" in tags
                else None
            ),
            links,
        )


def decode(payload: bytes, headers: dict[str, str], max_bytes: int) -> str:
    """Decompress and decode a payload, or raise ``ValueError``. Undecodable bytes are replaced with U+FFFD.

    Encoding precedence: byte order mark, ``content-type`` header, in-page declaration, then UTF-8.
    """
    content = _decompress(
        payload, headers.get("content-encoding", "").lower(), max_bytes
    )
    declared_encodings = _CHARSET.findall(headers.get("content-type", "").encode())
    declared_encodings += _CHARSET.findall(content, 0, _CHARSET_PRESCAN_BYTES)
    bom_encodings = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    for encoding in [*bom_encodings, *map(bytes.decode, declared_encodings)]:
        try:
            name = codecs.lookup(encoding).name
            return (
                content.decode(_CHARSET_SUPERSETS.get(name, name), "replace")
                .encode(errors="replace")
                .decode()
            )
        except (LookupError, UnicodeError):
            continue
    return content.decode(errors="replace")


def _decompress(payload: bytes, content_encoding: str, max_bytes: int) -> bytes:
    if content_encoding in ("", "identity"):
        return payload
    try:
        if content_encoding in ("gzip", "x-gzip", "deflate"):
            content = _inflate(payload, max_bytes + 1)
        elif content_encoding in _ARROW_CODECS:
            content = pa.CompressedInputStream(
                pa.BufferReader(payload), _ARROW_CODECS[content_encoding]
            ).read(max_bytes + 1)
        else:
            raise ValueError(f"unsupported content encoding {content_encoding}")
    except (zlib.error, OSError) as error:
        raise ValueError(f"damaged {content_encoding} content") from error
    if len(content) > max_bytes:
        raise ValueError(f"unpacks to more than {max_bytes} bytes")
    return content


def _inflate(payload: bytes, max_bytes: int) -> bytes:
    """Decompress gzip, zlib or raw deflate data, since servers send all three."""
    try:
        return zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(payload, max_bytes)
    except zlib.error:
        return zlib.decompressobj(-zlib.MAX_WBITS).decompress(payload, max_bytes)


def _collapse_whitespace(text: str) -> str:
    return " ".join(text.split())
