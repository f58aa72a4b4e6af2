import re
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from reelmark.llm import jaccard_join, queries
from reelmark.llm.jaccard_join import (
    LshBanding,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from reelmark.llm.kernels.minhash import compute_band_hashes
from reelmark.session import create_isolated_session
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    find_connected_components,
    make_docs_df,
    select_fields,
    generate_text,
    replace_random_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table_rows


def n_grams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_clusters(rows):
    texts = [text or "" for _, text in rows]
    ngram_sets = [n_grams(text) for text in texts]

    def is_near_duplicate(i, j):
        intersection_size = len(ngram_sets[i] & ngram_sets[j])
        union_size = len(ngram_sets[i]) + len(ngram_sets[j]) - intersection_size
        return texts[i] == texts[j] or 5 * intersection_size >= 4 * union_size > 0

    edges = [
        pair for pair in combinations(range(len(rows)), 2) if is_near_duplicate(*pair)
    ]
    roots = find_connected_components(len(rows), edges)
    degrees = Counter(node for edge in edges for node in edge)
    for index, (doc_id, _) in enumerate(rows):
        member_ids = [row[0] for row, root in zip(rows, roots) if root == roots[index]]
        yield doc_id, min(set(member_ids) - {None}, default=None), len(
            member_ids
        ), degrees[index]


def generate_near_duplicates():
    base = generate_text(200, 5)
    chain = [generate_text(150, 6)]
    for step in range(8):
        chain.append(replace_random_words(chain[-1], 2, step))
    texts = [replace_random_words(base, seed % 5, seed) for seed in range(60)]
    at_threshold = [" ".join(generate_text(60, 8).split()[:n]) for n in (43, 44, 54)]
    return list(
        enumerate([*texts, *chain, *at_threshold, "Hi, you!", "hi you", "hi"], 100)
    )


def test_tiled_clusters_and_degrees_match_brute_force(at_scale):
    spark = create_isolated_session(
        at_scale, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    )
    rows = [
        *generate_near_duplicates(),
        *EDGE_CASE_ROWS,
        (6, replace_random_words(LONG_TEXT, 100)),
    ]
    with patch.object(jaccard_join, "TEXTS_PER_CHUNK", 8):
        result = cluster_by_jaccard(
            with_clashing_columns(make_docs_df(spark, rows), "class_id")
        )
    assert_same_rows(result, list(brute_force_clusters(rows)))


def test_keeps_one_row_per_cluster(spark):
    base = generate_text(100, 9)
    rows = [
        (None, base),
        (8, base),
        (7, replace_random_words(base, 1)),
        (9, base),
        *EDGE_CASE_ROWS,
    ]
    near_duplicates = generate_near_duplicates()
    docs = with_clashing_columns(make_docs_df(spark, rows + near_duplicates))
    with patch.object(jaccard_join, "TEXTS_PER_CHUNK", 8):
        result = drop_near_duplicates(docs).collect()
    cluster_ids = {
        cluster_id for _, cluster_id, *_ in brute_force_clusters(near_duplicates)
    }
    expected = {rows[2], *EDGE_CASE_ROWS} - {(2, ""), (None, None)}
    expected |= {row for row in near_duplicates if row[0] in cluster_ids}
    assert_same_rows(select_fields(result, "doc_id", "text"), expected)
    assert_extra_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard(make_docs_df(spark, [])).collect() == []


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = LshBanding.for_recall(0.8, 0.9999, 256)
    assert banding == (31, 6)
    assert LshBanding(30, 6).recall_at(0.8) < 0.9999 <= banding.recall_at(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        LshBanding.for_recall(0.1, 0.9999, 16)


def test_band_collision_rate_matches_theoretical_probability():
    word_lists = [generate_text(104, seed).split() for seed in range(400)]
    full_hashes, truncated_hashes = (
        np.array(
            compute_band_hashes(
                pa.array([" ".join(words[:n]) for words in word_lists]), 5, 31, 6
            ).to_pylist()
        )
        for n in (104, 84)
    )
    assert (full_hashes == truncated_hashes).mean() == pytest.approx(0.8**6, abs=0.015)
    assert (full_hashes == truncated_hashes).any(axis=1).all()


def test_sample_data_matches_brute_force(spark, data_dir):
    rows = [row[:2] for row in read_table_rows(data_dir, "documents")]
    assert_same_rows(
        queries.near_duplicate_classes(spark, data_dir),
        list(brute_force_clusters(rows)),
    )
