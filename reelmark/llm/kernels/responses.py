"""Parsing of WARC records (ISO 28500) and the HTTP responses they contain."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator

from reelmark.llm.kernels.markup import parse_page

BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
HTML_TYPES = ("text/html", "application/xhtml+xml")
DIGEST_ALGORITHMS = ("sha1", "sha256", "sha512", "md5")

# Bodies that decompress beyond this size are reported as undecodable to protect executor memory.
MAX_INFLATED_BYTES = 256 << 20


def split_archive(content: bytes) -> Iterator[bytes]:
    """Split a plain or gzipped WARC into records. A malformed header makes the rest one record."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    header_lines = []
    for line in stream:
        if line.strip():
            header_lines.append(line)
        elif header_lines:
            header = b"".join(header_lines) + line
            header_lines = []
            length = _get_content_length(_parse_headers(header)[1])
            yield header + stream.read(length) + b"\r\n\r\n"


def read_response(record: bytes | None) -> dict | None:
    """Parse a response record on a best-effort basis. Return None for other record types."""
    version, headers, remainder = _parse_headers(record or b"")
    if not version.startswith("WARC/") or _get_content_length(headers) < 0:
        return {"problem": "not a WARC record"}
    if _get_header(headers, "warc-type").lower() != "response":
        return None
    block = payload = remainder[: _get_content_length(headers)]
    response = {"warc_headers": headers}
    payload_headers = headers
    if _get_header(headers, "content-type").lower().startswith("application/http"):
        response["status_line"], payload_headers, payload = _parse_headers(block)
        response["http_headers"] = payload_headers
    response |= {
        "payload_bytes": len(payload),
        "payload_digest": _verify_or_compute_digest(
            payload, _get_header(headers, "warc-payload-digest")
        ),
        "block_digest": _verify_or_compute_digest(
            block, _get_header(headers, "warc-block-digest")
        ),
    }
    if len(block) < _get_content_length(headers):
        return response | {"problem": "truncated record"}
    try:
        return response | _parse_body(payload, payload_headers)
    except (ValueError, OverflowError, zlib.error):
        return response | {"problem": "undecodable body"}


def _parse_body(payload: bytes, headers: list[tuple[str, str]]) -> dict:
    content_type = _get_header(headers, "content-type").lower()
    if not content_type.startswith((*HTML_TYPES, "text/plain")):
        return {}
    if "chunked" in _get_header(headers, "transfer-encoding").lower():
        payload = b"".join(_iter_http_chunks(io.BytesIO(payload)))
    if _get_header(headers, "content-encoding").lower() not in ("", "identity"):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
        payload = decompressor.decompress(payload, MAX_INFLATED_BYTES)
        if not decompressor.eof:
            raise ValueError("the body is cut short or too large")
    charset_match = CHARSET_PATTERN.search(
        content_type.encode()
    ) or CHARSET_PATTERN.search(payload, 0, 1024)
    try:
        text = payload.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
        text.encode()
    except (LookupError, UnicodeError):
        text = payload.decode("utf-8", "replace")
    if not content_type.startswith(HTML_TYPES):
        return {"text": text}
    page = parse_page(text.removeprefix("\ufeff"))
    return {
        "html": (page.title, page.language, page.metas, page.links),
        "text": page.text,
    }


def _iter_http_chunks(stream: io.BytesIO) -> Iterator[bytes]:
    while size := int(stream.readline().partition(b";")[0], 16):
        yield stream.read(size)
        stream.readline()


def _parse_headers(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Split a message into its start line, ordered header fields and body."""
    header_block, *body = BLANK_LINE_PATTERN.split(message, maxsplit=1)
    start_line, *lines = re.sub(
        r"\r?\n[ \t]+", " ", header_block.decode("utf-8", "replace")
    ).split("\n")
    fields = [line.partition(":") for line in lines]
    headers = [(name.strip(), value.strip()) for name, colon, value in fields if colon]
    return start_line.strip(), headers, b"".join(body)


def _get_header(headers: list[tuple[str, str]], name: str) -> str:
    return next((value for key, value in headers if key.lower() == name), "")


def _get_content_length(headers: list[tuple[str, str]]) -> int:
    value = _get_header(headers, "content-length")
    return int(value) if re.fullmatch(r"[0-9]{1,10}", value) else -1


def _verify_or_compute_digest(
    data: bytes, declared_digest: str
) -> tuple[str, bool | None]:
    """Return the declared digest and whether it matches, or compute a SHA-1 if none is declared."""
    if not declared_digest:
        return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}", None
    algorithm, _, value = declared_digest.lower().replace("-", "").partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return declared_digest, None
    actual = hashlib.new(algorithm, data).digest()
    encodings = actual.hex(), base64.b32encode(actual).decode().lower().rstrip("=")
    return declared_digest, value.rstrip("=") in encodings
