import random
import re
from collections import Counter

from reelmark.llm import queries
from reelmark.llm.quality_rules import QualityRules, evaluate_quality
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_docs_df,
    select_fields,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    get_final_plan,
    collect_tuples,
    read_table_rows,
)

STATS_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_stats(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_statistics_match_reference_on_edge_cases(spark):
    rng, alphabet = random.Random(1), ["a", "b", "#😀", " ", " ", "\n", "\t", "\xa0"]
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(alphabet, k=n))) for n in range(0, 400, 3)),
    ]
    docs = with_clashing_columns(make_docs_df(spark, rows), "KEPT", "n_words", "judged")
    result = evaluate_quality(docs).collect()
    expected = [(doc_id, *compute_expected_stats(text)) for doc_id, text in rows]
    assert_same_rows(select_fields(result, "doc_id", *STATS_COLUMNS), expected)
    assert not any(row.kept for row in result if row.base_failed)
    assert_extra_columns_preserved(result)


def test_each_rule_removes_matching_lines_and_preserves_prose(spark):
    body = [
        generate_text(120),
        "",
        "It is 3 > 2, said she. A trailing word",
        "Ah!",
        "これは文です。",
    ]
    removed_by_rule = {
        "navigation": ["Home | News | Shop.", "« Back to top", "Films > Drama > Old"],
        "boilerplate": ["© 2020 Velmor.", "This site uses cookies."],
        "punctuation": ["buy cheap lamps today", "WIN!! NOW!! HERE!!", "$$$ Go. ###"],
    }
    text = "\n".join([body[0], *sum(removed_by_rule.values(), []), *body[1:]])
    [row] = evaluate_quality(make_docs_df(spark, [(1, text)])).collect()
    assert row.clean_text == "\n".join(body) and row.kept
    assert {rule: row[f"n_{rule}_lines"] for rule in removed_by_rule} == {
        rule: len(lines) for rule, lines in removed_by_rule.items()
    }


def test_keeps_documents_within_max_lost_percent(spark):
    clean_text = generate_text(60)
    rows = [
        (extra, f"{clean_text}\n{'#' * (len(clean_text) + extra)}") for extra in (0, 1)
    ]
    docs = make_docs_df(spark, rows)
    assert dict(collect_tuples(evaluate_quality(docs), "doc_id", "kept")) == {
        0: True,
        1: False,
    }
    assert (
        evaluate_quality(docs, QualityRules(max_lost_percent=60)).filter("kept").count()
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_docs_df(spark, [])).collect() == []


def test_sample_report_matches_labels_without_python_udfs_or_shuffle(spark, data_dir):
    report = queries.quality_report(spark, data_dir)
    assert not re.search("Python|Arrow|Exchange", get_final_plan(report))
    predictions = dict(
        collect_tuples(report.filter("NOT base_failed"), "doc_id", "kept")
    )
    labels = [
        row[:2] for row in read_table_rows(data_dir, "labels") if row[0] in predictions
    ]
    assert sum(
        predictions[doc_id] == quality for doc_id, quality in labels
    ) > 0.98 * len(labels)
