import hashlib
import random
import re
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from reelmark.llm import queries
from reelmark.llm.decontamination import find_contamination
from reelmark.llm.kernels import window_set
from reelmark.sources.tables import create_small_df
from tests.llm.support import (
    LONG_TEXT,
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

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def compute_expected_contamination(docs, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize(text)
        hits = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hits.update(range(start, start + size))
                    item_ids.update(map(str, matched_ids - {None}))
        yield doc_id, len(words), len(hits), sorted(item_ids), bool(hits) and 20 * len(
            hits
        ) >= len(words)


def make_items_df(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize(
    "limit", [{}, {"max_benchmark_bytes": 600}], ids=["whole", "in parts"]
)
def test_contamination_matches_brute_force_ngram_search(spark, limit):
    rng = random.Random(2)
    items = [
        (9, generate_text(20, 7)),
        (10, generate_text(30, 7)),
        (10, "A b"),
        (3, "b a, B é"),
        (4, "cödé\xa0x"),
    ]
    items += [
        (None, "é é"),
        (5, None),
        (6, "?!"),
        (7, LONG_TEXT[-150:]),
        (3, "b a, B é"),
    ]
    rows = [(n, "".join(rng.choices(["a ", "B-", "é ", "É "], k=n))) for n in range(30)]
    rows += [
        *EDGE_CASE_ROWS,
        (7, generate_text(25, 7).upper()),
        (8, generate_text(12, 7)),
    ]
    docs = with_clashing_columns(make_docs_df(spark, rows), "n_hit", "items")
    result = find_contamination(docs, make_items_df(spark, items), **limit).collect()
    assert_same_rows(
        select_fields(result, *RESULT_COLUMNS),
        list(compute_expected_contamination(rows, items)),
    )
    assert_extra_columns_preserved(result)


def test_removes_matches_and_flags_contamination_at_five_percent(spark):
    rows = [
        (1, "Né, the Quiz-item. " + "x " * 36),
        (2, "quiz item " + "x " * 39),
        (3, "quiz"),
    ]
    result = find_contamination(
        make_docs_df(spark, rows), make_items_df(spark, [(1, "quiz item")])
    )
    expected = [(1, True, "Né, the . " + "x " * 36), (2, False, " " + "x " * 39)]
    expected.append((3, False, "quiz"))
    assert_same_rows(
        collect_tuples(result, "doc_id", "contaminated", "clean_text"), expected
    )


def test_hash_collision_is_not_a_match():
    with patch.object(window_set, "mix", np.zeros_like):
        index = window_set.NgramIndex(
            pa.array(["1", "2"]), pa.array(["a b c", "c b a"]), 3
        )
        assert index.scan(pa.array(["b a c", "c b a"])) == [
            (3, [], []),
            (3, [0, 1, 2], ["2"]),
        ]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            make_docs_df(spark, []), make_items_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    result = find_contamination(
        make_docs_df(spark, [(1, "a")]), make_items_df(spark, [])
    )
    assert collect_tuples(result, *RESULT_COLUMNS) == [(1, 1, 0, [], False)]


def test_sample_report_matches_brute_force_without_shuffle(spark, data_dir):
    docs = [row[:2] for row in read_table_rows(data_dir, "documents")]
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, ids, contaminated in compute_expected_contamination(
            docs, read_table_rows(data_dir, "benchmark")
        )
    ]
    report = queries.contamination_report(spark, data_dir)
    assert_same_rows(report, expected)
    assert any(row[-1] for row in expected) and "Exchange" not in get_final_plan(report)
