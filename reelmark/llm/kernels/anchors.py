"""Detect PII in a text: an Aho-Corasick automaton finds anchors, and parsers expand them to spans.

Each parser takes the text, the anchor's span and ``floor``, the offset up to which the text has
been consumed for its PII type. It returns the span it consumed and a validity flag, or None. No
character is consumed twice for the same type, so the run time is linear in the text length.
"""

import ipaddress
import re
import string
from collections.abc import Callable

import ahocorasick

ParseResult = tuple[int, int, bool] | None

DIGITS = frozenset(string.digits)
ALPHANUMERIC = DIGITS | frozenset(string.ascii_letters)
UPPERCASE_AND_DIGITS = DIGITS | frozenset(string.ascii_uppercase)
EMAIL_LOCAL_CHARS = ALPHANUMERIC | frozenset("._%+-")
HOST_LABEL_CHARS = ALPHANUMERIC | {"-"}
USERNAME_CHARS = ALPHANUMERIC | {"_"}
PHONE_CHARS = DIGITS | frozenset(" ().-")
IPV6_CHARS = frozenset(string.hexdigits + ":")
URL_CHARS = ALPHANUMERIC | frozenset("-._~:/?#[]@!$&'()*+,;=%")
SECRET_CHARS = ALPHANUMERIC | frozenset(string.punctuation) - frozenset("\"'`,;<>")
ASSIGNMENT_CHARS = frozenset(" \t:=#\"'")

# Matches URLs that identify a person by credentials, a profile path or a query parameter.
PERSONAL_URL_PATTERN = re.compile(
    r"^\w+://[^/?#@]+@|/(?:~|@|(?:u|users?|profiles?|people)/)\w"
    r"|[?&](?:e?mail|user(?:name|_?id)?|uid|session(?:_?id)?|token|key)=\w",
    re.IGNORECASE,
)

ASCII_LOWER = bytes(range(256)).lower()


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _extend_left(text, start, EMAIL_LOCAL_CHARS, floor)
    span_end, labels = _read_groups(text, end, HOST_LABEL_CHARS, ".")
    return (
        (span_start, span_end, True) if span_start < start and len(labels) > 1 else None
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _extend_left(text, start, DIGITS, floor)
    span_end, octets = _read_groups(text, span_start, DIGITS, ".", most=4)
    if len(octets) < 4:
        return None
    return (
        span_start,
        span_end,
        all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets),
    )


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_end, groups = _read_groups(text, start, DIGITS, " -")
    digits = "".join(groups)
    return start, span_end, 16 <= len(digits) <= 19 and _passes_luhn(digits)


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_end, n_digits = _read_phone_digits(text, start + 1)
    return start, span_end, 8 <= n_digits <= 15


def _parse_local_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _find_value_start(text, start, end)
    if span_start is None:
        return None
    span_end, n_digits = _read_phone_digits(text, span_start)
    return (span_start, span_end, 7 <= n_digits <= 15) if n_digits else None


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _extend_left(text, start, IPV6_CHARS, floor)
    span_end = _extend_right(text, end, IPV6_CHARS)
    if sum(
        map(bool, text[span_start:span_end].split(":"))
    ) < 3 or not _has_word_boundaries(text, span_start, span_end):
        return span_start, span_end, False
    try:
        ipaddress.IPv6Address(text[span_start:span_end])
    except ValueError:
        return span_start, span_end, False
    return span_start, span_end, True


def _parse_url(text: str, start: int, end: int, floor: int) -> ParseResult:
    url = text[start : _extend_right(text, end, URL_CHARS)].rstrip(".,;:!?')]")
    return start, start + len(url), bool(PERSONAL_URL_PATTERN.search(url))


def _parse_handle(text: str, start: int, end: int, floor: int) -> ParseResult:
    if start and not (text[start - 1].isspace() or text[start - 1] == "("):
        return None
    span_end, names = _read_groups(text, end, USERNAME_CHARS, ".")
    return (
        start,
        span_end,
        len(names) == 1 and 3 <= span_end - end <= 30 and text[end].isalpha(),
    )


def _parse_iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _find_value_start(text, start, end)
    if span_start is None:
        return None
    _, groups = _read_groups(text, span_start, UPPERCASE_AND_DIGITS, " ", most=9)
    while groups and not _passes_mod_97("".join(groups)):
        groups.pop()
    return span_start, span_start + len(" ".join(groups)), bool(groups)


def _parse_account(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _find_value_start(text, start, end)
    if span_start is None:
        return None
    span_end, groups = _read_groups(text, span_start, UPPERCASE_AND_DIGITS, "-")
    n_digits = sum(map(str.isdigit, "".join(groups)))
    return (
        (span_start, span_end, n_digits >= 6 and span_end - span_start <= 34)
        if n_digits
        else None
    )


def _parse_secret(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _find_value_start(text, start, end)
    if span_start is None or not {":", "="} & set(text[end:span_start]):
        return None
    value = text[span_start : _extend_right(text, span_start, SECRET_CHARS)].rstrip(
        ".)"
    )
    return span_start, span_start + len(value), len(value) >= 6 and not value.isalpha()


def _parse_access_key(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_end = _extend_right(text, start, UPPERCASE_AND_DIGITS)
    return (
        start,
        span_end,
        span_end - start == 20 and _has_word_boundaries(text, start, span_end),
    )


# The parser and lowercase anchors for each PII type, in the order the types are reported.
PII_DETECTORS: dict[
    str, tuple[Callable[[str, int, int, int], ParseResult], list[str]]
] = {
    "email": (_parse_email, ["@"]),
    "ip": (_parse_ipv4, [f"{digit}." for digit in string.digits]),
    "card": (_parse_card, list(string.digits)),
    "phone": (_parse_phone, [f"+{digit}" for digit in string.digits]),
    "local_phone": (
        _parse_local_phone,
        ["tel", "tel.", "telephone", "phone", "mobile", "fax"],
    ),
    "ipv6": (_parse_ipv6, [":"]),
    "url": (_parse_url, ["http://", "https://", "ftp://", "sftp://", "ssh://"]),
    "handle": (_parse_handle, ["@"]),
    "iban": (_parse_iban, ["iban"]),
    "account": (
        _parse_account,
        ["account", "account no.", "account number", "acct", "ssn", "passport"],
    ),
    "secret": (
        _parse_secret,
        ["password", "passwd", "secret", "token", "api_key", "apikey", "api key"],
    ),
    "access_key": (_parse_access_key, ["akia"]),
}


def build_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor to its length and candidate PII types."""
    automaton = ahocorasick.Automaton()
    for pii_type, (_, anchors) in PII_DETECTORS.items():
        for anchor in anchors:
            _, pii_types = automaton.get(anchor, (0, ()))
            automaton.add_word(anchor, (len(anchor), (*pii_types, pii_type)))
    automaton.make_automaton()
    return automaton


def find_spans(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    """Return the type, start and end of every PII span, ordered by type and then by start."""
    consumed = dict.fromkeys(PII_DETECTORS, 0)
    spans_by_type = {pii_type: [] for pii_type in PII_DETECTORS}
    # Unlike str.lower, ASCII-only lowercasing preserves character offsets.
    lowercased = text.encode().translate(ASCII_LOWER).decode()
    for pos, (length, pii_types) in automaton.iter(lowercased):
        start, end = pos + 1 - length, pos + 1
        for pii_type in pii_types:
            parse = PII_DETECTORS[pii_type][0]
            floor = consumed[pii_type]
            if start >= floor and (parsed := parse(text, start, end, floor)):
                span_start, consumed[pii_type], is_valid = parsed
                if is_valid:
                    spans_by_type[pii_type].append(
                        (pii_type, span_start, consumed[pii_type])
                    )
    return [span for spans in spans_by_type.values() for span in spans]


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Replace each span with a ``[TYPE]`` placeholder. Overlapping spans merge into the first."""
    parts, cursor = [], 0
    for pii_type, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{pii_type.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _extend_left(text: str, pos: int, allowed: frozenset[str], floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _extend_right(text: str, pos: int, allowed: frozenset[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _read_groups(
    text: str,
    start: int,
    allowed: frozenset[str],
    separators: str,
    most: int | None = None,
) -> tuple[int, list[str]]:
    """Read runs of allowed characters split by single separators; return the end offset and runs."""
    groups, end = [], start
    while len(groups) != most and (stop := _extend_right(text, start, allowed)) > start:
        groups.append(text[start:stop])
        start, end = stop + 1, stop
        if stop == len(text) or text[stop] not in separators:
            break
    return end, groups


def _read_phone_digits(text: str, start: int) -> tuple[int, int]:
    """Return the offset just past a phone number's last digit, and its digit count."""
    number = text[start : _extend_right(text, start, PHONE_CHARS)].rstrip(" ().-")
    return start + len(number), sum(map(str.isdigit, number))


def _find_value_start(text: str, start: int, end: int) -> int | None:
    """Return the offset of the value after a keyword, or None if the keyword is not a whole word."""
    return (
        _extend_right(text, end, ASSIGNMENT_CHARS)
        if _has_word_boundaries(text, start, end)
        else None
    )


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return (
        not (start and text[start - 1].isalnum()) and not text[end : end + 1].isalnum()
    )


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _passes_mod_97(iban: str) -> bool:
    if not (15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit()):
        return False
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
