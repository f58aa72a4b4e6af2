"""Detect and redact personal data (PII) by anchor expansion, in a single scan without a shuffle.

One Aho-Corasick pass over a text finds anchors: at-signs, URL schemes, digits and keywords like
``iban``. A parser for each kind then expands the anchor to the full span and validates the match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.llm.columns import sanitize_text, expand_struct
from reelmark.llm.kernels.anchors import build_automaton, find_spans, redact
from reelmark.llm.tasks import map_values

FINDINGS_SCHEMA = "struct<spans: array<struct<kind: string, start: int, end: int>>, redacted_text: string>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add the PII ``spans`` found in each text and the corresponding ``redacted_text``.

    A span has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point offsets.
    Spans are ordered by kind as listed below, then by start. Spans of the same kind never overlap:
    the leftmost match wins, and a match that fails validation is not retried as a shorter span.

    - ``email``; ``ip``, four octets up to 255; ``card``, 16 to 19 digits that pass the Luhn
      check; ``phone``, a plus sign and 8 to 15 digits;
    - ``local_phone`` after a keyword like ``tel:``; ``ipv6``; ``url``, if it contains credentials
      or identifies a user; ``handle``, as in ``@name``;
    - ``iban``, with valid check digits; ``account``, a number after a keyword like ``ssn``;
      ``secret``, the value assigned to a key like ``password``; ``access_key``.

    Each row is scanned independently and in full, so duplicate rows and null ids need no special
    handling, and empty input produces empty output. Null text is treated as empty and has no spans.
    """
    automaton = build_automaton()

    def detect_and_redact(text: str) -> tuple:
        spans = find_spans(text, automaton)
        # Most texts have nothing to redact, so avoid serializing them back to the JVM.
        return spans, redact(text, spans) if spans else None

    findings = expand_struct(
        docs, map_values(sanitize_text(), detect_and_redact, FINDINGS_SCHEMA)
    )
    return findings.withColumn(
        "redacted_text", F.coalesce("redacted_text", sanitize_text())
    )
