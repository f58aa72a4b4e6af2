"""Derive metadata and plain-text records from WARC response records.

A records table holds one complete WARC record per row in the binary column ``record``. Reading,
deriving and writing take a single scan with no shuffle. New record ids are derived
deterministically from the source record, so a retried task writes identical bytes.
"""

import uuid
from collections.abc import Iterator, Mapping
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.llm.columns import let, make_struct, expand_struct
from reelmark.llm.kernels.responses import read_response, split_archive
from reelmark.llm.tasks import map_values

CRLF = "\r\n"
RECORDS_PER_BATCH = 64

# Base32 alphabets used by Spark and by RFC 4648.
SPARK_BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
RFC_BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

UNKNOWN_DATE = "1970-01-01T00:00:00Z"

HEADERS_SCHEMA = "array<struct<name: string, value: string>>"
DIGEST_SCHEMA = "struct<value: string, verified: boolean>"
RESPONSE_SCHEMA = f"""struct<
    warc_headers: {HEADERS_SCHEMA}, status_line: string, http_headers: {HEADERS_SCHEMA}, payload_bytes: long,
    payload_digest: {DIGEST_SCHEMA}, block_digest: {DIGEST_SCHEMA}, problem: string, text: string,
    html: struct<
        title: string, language: string, metas: {HEADERS_SCHEMA},
        links: array<struct<tag: string, url: string>>
    >
>"""


def derive_records(records: DataFrame) -> DataFrame:
    """Build a ``metadata`` record for each response, plus a ``conversion`` record if it has text.

    The metadata is JSON containing the source's WARC and HTTP headers in order, its digests and
    their verification status, and the page's title, language, meta tags and links. The conversion
    holds the full visible text of an HTML or plain-text body in UTF-8. Both reference the response
    in ``WARC-Refers-To`` and include its target URI, date and digests. The metadata also references
    the conversion in ``WARC-Concurrent-To``.

    Output columns: ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``,
    ``source_payload_digest``, ``source_block_digest``, ``problem`` and the new ``record``.
    Input columns other than ``record`` are ignored.

    Non-response records are dropped. A null, empty, truncated or undecodable record produces only
    metadata, which reports the ``problem``. An empty body produces an empty conversion. Duplicate
    records produce duplicate rows with the same ids, and empty input produces empty output.
    """
    parsed = records.select(
        F.explode(
            F.array(map_values(F.col("record"), read_response, RESPONSE_SCHEMA))
        ).alias("response")
    ).filter(F.col("response").isNotNull())
    response = F.col("response")
    sources = expand_struct(
        parsed,
        make_struct(
            refers_to=_get_source_header("WARC-Record-ID"),
            target_uri=_get_source_header("WARC-Target-URI"),
            date=_get_source_header("WARC-Date"),
            metadata=F.to_json(response.dropFields("text")),
        ),
    )
    source_key = F.concat_ws(
        " ", "refers_to", "target_uri", "date", response.block_digest.value
    )
    metadata_id = make_record_id(F.concat(source_key, F.lit(" metadata")))
    text_id = F.when(
        response.text.isNotNull(),
        make_record_id(F.concat(source_key, F.lit(" conversion"))),
    )
    sources = expand_struct(
        sources, make_struct(metadata_id=metadata_id, text_id=text_id)
    )

    def make_record_struct(
        warc_type: str,
        id_col: str,
        sibling_id_col: str,
        media_type: str,
        content_col: str,
    ) -> Column:
        return make_struct(
            warc_type=F.lit(warc_type),
            record_id=F.col(id_col),
            sibling_id=F.col(sibling_id_col),
            media_type=F.lit(media_type),
            block=F.col(content_col).cast("binary"),
        )

    record_structs = F.array(
        make_record_struct(
            "metadata", "metadata_id", "text_id", "application/json", "metadata"
        ),
        make_record_struct(
            "conversion", "text_id", "metadata_id", "text/plain", "response.text"
        ),
    )
    derived = sources.select(
        "refers_to",
        "target_uri",
        "date",
        response.payload_digest.value.alias("source_payload_digest"),
        response.block_digest.value.alias("source_block_digest"),
        response.problem.alias("problem"),
        F.inline(record_structs),
    )
    headers = {
        "WARC-Type": F.col("warc_type"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.coalesce("date", F.lit(UNKNOWN_DATE)),
        "WARC-Target-URI": F.col("target_uri"),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Concurrent-To": F.when(
            F.col("warc_type") == "metadata", F.col("sibling_id")
        ),
        "Source-Payload-Digest": F.col("source_payload_digest"),
        "Source-Block-Digest": F.col("source_block_digest"),
        "Content-Type": F.col("media_type"),
    }
    return derived.filter(F.col("record_id").isNotNull()).select(
        "warc_type",
        "record_id",
        "refers_to",
        "target_uri",
        "source_payload_digest",
        "source_block_digest",
        "problem",
        build_warc_record(headers, F.col("block")).alias("record"),
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files at ``path``. Each file must fit in task memory."""

    def split_into_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                for records in batched(
                    split_archive(content.as_py()), RECORDS_PER_BATCH
                ):
                    yield pa.record_batch({"record": pa.array(records, pa.binary())})

    contents = spark.read.format("binaryFile").load(path).select("content")
    return contents.mapInArrow(split_into_records, "record binary")


def write_archives(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write each partition of ``records`` as one WARC file in the new directory ``path``."""
    # Strip the trailing line feed: the text writer leaves bytes unchanged but appends one per row.
    trimmed_record = F.substring("record", 1, F.length("record") - 1).cast("string")
    records.filter(F.length("record") > 0).select(trimmed_record).write.text(
        path, compression
    )


def build_warc_record(headers: Mapping[str, Column], block: Column) -> Column:
    """Serialize a WARC record, omitting null headers and adding the block's digest and length."""
    headers = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": F.length(block),
    }
    header_lines = [
        F.concat(
            F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), f"[{CRLF}]", " ")
        )
        for name, value in headers.items()
    ]
    header_text = F.concat_ws(CRLF, F.lit("WARC/1.1"), *header_lines, F.lit(CRLF))
    return F.concat(header_text.cast("binary"), block, F.lit(2 * CRLF.encode()))


def digest(data: Column) -> Column:
    """Return the SHA-1 digest of ``data`` in the conventional WARC format, ``sha1:<base32>``."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            F.conv(F.substring(hex_digest, start, 10), 16, 32)
            for start in range(1, 40, 10)
        )
        return F.concat(*(F.lpad(group, 8, "0") for group in groups))

    encoded = F.translate(let(F.sha1(data), hex_to_base32), SPARK_BASE_32, RFC_BASE_32)
    return F.concat(F.lit("sha1:"), encoded)


def make_record_id(name: Column) -> Column:
    """Return the UUIDv5 of ``name`` in the URL namespace, formatted as a WARC record id."""

    def format_uuid(hex_digest: Column) -> Column:
        variant = F.translate(
            F.substring(hex_digest, 17, 1), "0123456789abcdef", 4 * "89ab"
        )
        return F.concat_ws(
            "-",
            F.substring(hex_digest, 1, 8),
            F.substring(hex_digest, 9, 4),
            F.concat(F.lit("5"), F.substring(hex_digest, 14, 3)),
            F.concat(variant, F.substring(hex_digest, 18, 3)),
            F.substring(hex_digest, 21, 12),
        )

    hex_digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    return F.concat(F.lit("<urn:uuid:"), let(hex_digest, format_uuid), F.lit(">"))


def _get_source_header(name: str) -> Column:
    matches = F.filter(
        "response.warc_headers", lambda header: F.lower(header["name"]) == name.lower()
    )
    return F.get(matches, 0).value
