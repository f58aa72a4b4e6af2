"""Extract text, links and metadata from an HTML page in a single lenient pass over its tags."""

import re
from html import unescape
from typing import NamedTuple

# Matches a comment or declaration, an element treated as raw text, or any other tag.
TOKEN_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(?P<raw>script|style|template|title)\b[^>]*+>?(?P<content>.*?)(?:</(?P=raw)\s*+>|\Z)"
    r"""|(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:="[^"]*+"|='[^']*+'|[^>])*+)>?)""",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# int() rejects strings with thousands of digits, and no valid code point needs ten or more.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{10,}+;?")

# Elements that start a new line.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br dd div dl dt figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr li main nav ol option p pre section table td th tr ul".split()
)

# Elements and class names that mark site boilerplate rather than main content.
BOILERPLATE_TAGS = frozenset({"nav", "aside", "footer"})
BOILERPLATE_CLASSES = frozenset({"ad", "ads", "advert", "banner", "menu", "sidebar"})

LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}
META_NAMES = ("name", "property", "http-equiv")


class ParsedPage(NamedTuple):
    """The visible text, links and metadata of an HTML page."""

    title: str | None
    language: str | None
    metas: list[tuple[str, str]]
    links: list[tuple[str, str]]
    text: str
    main_text: str  # excludes boilerplate


def parse_page(html: str) -> ParsedPage:
    """Parse HTML without raising. Unclosed comments, scripts and tags run to EOF, as in a browser."""
    title = language = boilerplate_tag = None
    metas = []
    links = []
    text_parts = []
    main_parts = []
    depth = cursor = 0
    for token in TOKEN_PATTERN.finditer(html):
        tag = (token["tag"] or "").lower()
        part = html[cursor : token.start()].replace("\n", " ") + "\n" * (
            tag in BLOCK_TAGS
        )
        cursor = token.end()
        text_parts.append(part)
        main_parts.append("\n" if depth else part)
        if title is None and (token["raw"] or "").lower() == "title":
            title = " ".join(_decode_entities(token["content"]).split())
        attributes = _parse_attributes(token["rest"]) if token["rest"] else {}
        if depth:
            depth += (-1 if token["slash"] else 1) * (tag == boilerplate_tag)
        elif not token["slash"] and _is_boilerplate(tag, attributes):
            boilerplate_tag, depth = tag, 1

        if url := attributes.get(LINK_ATTRIBUTES.get(tag)):
            links.append((tag, url))
        elif tag == "html":
            language = language or attributes.get("lang") or attributes.get("xml:lang")
        elif tag == "meta" and "content" in attributes:
            names = (attributes[key] for key in META_NAMES if key in attributes)
            metas.append((next(names, "").lower(), attributes["content"]))
    tail = html[cursor:].replace("\n", " ")
    language = language or dict(metas).get("content-language")
    return ParsedPage(
        title,
        language,
        metas,
        links,
        _lines([*text_parts, tail]),
        _lines([*main_parts, tail]),
    )


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    classes = attributes.get("class", "").split() if tag == "div" else ()
    return tag in BOILERPLATE_TAGS or not BOILERPLATE_CLASSES.isdisjoint(classes)


def _parse_attributes(source: str) -> dict[str, str]:
    matches = reversed(ATTRIBUTE_PATTERN.findall(source))
    return {
        name.lower(): _decode_entities("".join(values)) for name, *values in matches
    }


def _decode_entities(text: str) -> str:
    return (
        unescape(OVERLONG_CHARREF_PATTERN.sub("\ufffd", text)) if "&" in text else text
    )


def _lines(parts: list[str]) -> str:
    lines = (
        " ".join(line.split())
        for line in _decode_entities("".join(parts)).split("\n")
        if line
    )
    return "\n".join(filter(None, lines))
