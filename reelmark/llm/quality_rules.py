"""Rule-based quality filtering: remove non-prose lines, then reject documents that lose too much.

All rules are built-in row-level expressions, so the job is a single scan without a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.llm.columns import (
    let,
    pack_columns,
    make_struct,
    sanitize_text,
    unpack_columns,
    expand_struct,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

SENTENCE_END_PATTERN = r"""[.!?…।؟۔]["'’”»)\]]*+(?!\S)|[。！？]"""
NOISE_CHAR_PATTERN = r"[!?#*$%&<>~^=_{}\\]"
MENU_SEPARATORS = ("|", "•", " · ", " › ", " > ", " / ")

# Lines consisting of one of these labels are site navigation links.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "read more",
    "skip to content",
    "skip to main content",
    "log in",
    "sign in",
    "sign up",
    "contact us",
    "about us",
    "share this",
)

# Short lines that contain one of these are legal or technical notices.
NOTICE_PHRASES = (
    "all rights reserved",
    "©",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level rules."""

    max_menu_entry_chars: int = 25
    max_notice_chars: int = 200
    max_noise_percent: int = 15
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean each document line by line and flag whether it passes the quality filter.

    A line is removed by the first rule that matches it:

    - *navigation*: it is a menu label, or three or more short entries between separators;
    - *boilerplate*: it is short and contains a phrase from a legal or technical notice;
    - *punctuation*: it has no sentence-ending punctuation, or it has three or more noise
      characters like ``!#*`` that exceed ``max_noise_percent`` of its length.

    Added columns:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line)
      and ``n_repeat_words`` (words in repeated word trigrams), all computed before cleaning;
    - ``base_failed``: the text has too few words or too many repeated words;
    - ``kept``: ``base_failed`` is false and cleaning removed at most ``max_lost_percent`` of the
      characters;
    - ``n_<rule>_lines`` for each rule, ``lost_chars`` and ``clean_text``.

    Each row is evaluated independently and in full, so duplicate rows and null ids need no special
    handling, and empty input produces empty output. Null text is treated as empty: its counts are 0
    and it is not kept. Blank lines are preserved but not counted. A value exactly at a threshold
    passes.
    """
    df = expand_struct(
        pack_columns(docs, text=sanitize_text()), make_struct(text=F.col("text"))
    )
    text = F.col("text")
    df = expand_struct(
        df,
        make_struct(
            words=F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            lines=F.split(text, "\n"),
        ),
    )
    classified_lines = F.transform(
        "lines",
        lambda line: make_struct(line=line, verdict=_classify_line(line, rules)),
    )
    df = expand_struct(
        df,
        make_struct(
            n_words=_count(F.col("words")),
            word_chars=F.length(F.concat_ws("", "words")).cast("long"),
            n_repeat_words=_count_repeat_words(F.col("words")),
            judged=classified_lines,
        ),
    )

    n_words = F.col("n_words")
    n_repeats = F.col("n_repeat_words")
    non_blank_lines = _filter_lines_by_verdict("prose", *LINE_RULES)
    lost_chars = _total_length(_filter_lines_by_verdict(*LINE_RULES))
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeats > rules.max_repeat_percent * n_words
    )
    return unpack_columns(
        df,
        n_words=n_words,
        word_chars=F.col("word_chars"),
        n_symbols=F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long"),
        n_dup_lines=_count(non_blank_lines) - _count(F.array_distinct(non_blank_lines)),
        n_repeat_words=n_repeats,
        base_failed=base_failed,
        kept=~base_failed
        & (100 * lost_chars <= rules.max_lost_percent * _total_length(non_blank_lines)),
        **{
            f"n_{rule}_lines": _count(_filter_lines_by_verdict(rule))
            for rule in LINE_RULES
        },
        lost_chars=lost_chars,
        clean_text=F.concat_ws("\n", _filter_lines_by_verdict("prose", "blank")),
    )


def _classify_line(line: Column, rules: QualityRules) -> Column:
    """Return ``blank``, ``prose`` or the name of the rule that removes the line."""
    length = F.length(line).cast("long")
    is_menu = let(
        1 + sum(_occurrences(line, separator) for separator in MENU_SEPARATORS),
        lambda n_entries: (n_entries >= 3)
        & (length <= rules.max_menu_entry_chars * n_entries),
    )
    is_label = line.rlike(rf"(?iU)^\W*+(?:{'|'.join(MENU_LABELS)})\W*+$")
    is_notice = (length <= rules.max_notice_chars) & F.lower(line).rlike(
        "|".join(NOTICE_PHRASES)
    )
    is_noisy = let(
        F.regexp_count(line, F.lit(NOISE_CHAR_PATTERN)).cast("long"),
        lambda n_noise_chars: (n_noise_chars >= 3)
        & (100 * n_noise_chars > rules.max_noise_percent * length),
    )
    return (
        F.when(~line.rlike(WORD_PATTERN), "blank")
        .when(is_label | is_menu, "navigation")
        .when(is_notice, "boilerplate")
        .when(~line.rlike(SENTENCE_END_PATTERN) | is_noisy, "punctuation")
        .otherwise("prose")
    )


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent.

    Integers sort much faster than strings, so n-grams are first sorted by a 32-bit hash packed
    into a long with their start index. Only those that share a hash are then sorted by their text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return make_struct(text=F.concat_ws(" ", *get_ngram(start)), start=start)

    packed_ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), pack_hash_and_start
    )
    candidates = _filter_to_duplicates(
        packed_ngrams, lambda packed: F.shiftright(packed, 32)
    )
    starts = _filter_to_duplicates(
        F.transform(candidates, resolve_ngram), lambda ngram: ngram.text
    ).start
    positions = F.transform(
        starts, lambda start: F.array(*(start + i for i in range(REPEAT_WINDOW)))
    )
    n_covered = _count(F.array_distinct(F.flatten(positions)))
    return F.when(F.size(words) > REPEAT_WINDOW, n_covered).otherwise(0)


def _filter_to_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. Values must sort primarily by their key."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_value = F.get(sorted_values, index - 1)
            next_value = F.get(sorted_values, index + 1)
            return (key(value) == key(prev_value)) | (key(value) == key(next_value))

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), keep_duplicates)


def _occurrences(line: Column, substring: str) -> Column:
    matched_bytes = F.octet_length(line) - F.octet_length(
        F.replace(line, F.lit(substring))
    )
    return matched_bytes / len(substring.encode())


def _filter_lines_by_verdict(*verdicts: str) -> Column:
    return F.filter("judged", lambda entry: entry.verdict.isin(*verdicts)).line


def _total_length(lines: Column) -> Column:
    return F.length(F.concat_ws("", lines)).cast("long")


def _count(values: Column) -> Column:
    return F.size(values).cast("long")
