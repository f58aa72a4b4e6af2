"""Toxicity model tests. The toxic terms are made-up words."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from reelmark.llm import queries
from reelmark.llm.kernels.recurrent import AttentiveGru
from reelmark.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity
from reelmark.sources.tables import create_small_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_extra_columns_preserved,
    make_docs_df,
    select_fields,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_tuples, read_table_rows


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(100, 500):
        words = generate_text(rng.randint(3, 120), doc_id).split()
        if doc_id % 4 == 0:
            toxic_term = rng.choice(["snarg", f"grumth{rng.choice(SYLLABLES)}"])
            words.insert(rng.randint(0, len(words)), toxic_term)
        rows.append((doc_id, " ".join(words)))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    labels += [(None, 1), (4, None), (1, 0), (100, 0), (101, 0), (999, 1)]
    docs_df = with_clashing_columns(
        make_docs_df(spark, rows + EDGE_CASE_ROWS), "toxic", "draw"
    )
    return train_toxicity(docs_df, make_labels_df(spark, labels))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentiveGru(
        *(rng.normal(size=w.shape) for w in AttentiveGru.random(3, 2, rng))
    )
    vectors = rng.normal(size=(5, 3))
    windows = rng.integers(5, size=(3, 4))
    labels = [1, 0, 1]

    def compute_loss():
        logits = network.logits(vectors, windows)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    d_network, d_vectors = network.gradients(vectors, windows, np.array(labels))
    for weight, gradient in zip(
        [vectors, *network], [d_vectors, *d_network], strict=True
    ):
        for index in np.ndindex(weight.shape):
            base_loss = compute_loss()
            weight[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_detects_toxic_terms_at_any_position_and_with_unseen_spellings(model):
    words = generate_text(70, 7).split()
    for toxic_term in ("SNARG!", "grumthqq"):
        texts = [
            " ".join([*words[:index], toxic_term, *words[index:]])
            for index in range(71)
        ]
        assert model.score(pa.array(texts)).min() > 0.3
    assert (
        model.score(
            pa.array([generate_text(200, seed) for seed in range(600, 700)])
        ).max()
        < 0.3
    )


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    rows = [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} snarg")]
    actual = score_toxicity(
        with_clashing_columns(make_docs_df(spark, rows), "score"), model
    ).collect()
    assert_same_rows(
        select_fields(actual, "doc_id", "predicted"),
        [(doc_id, int(doc_id == 9)) for doc_id, _ in rows],
    )
    for row in actual:
        assert row.score == pytest.approx(
            model.score(pa.array([row.text or ""]))[0], abs=1e-5
        )
    assert_extra_columns_preserved(actual)
    assert score_toxicity(make_docs_df(spark, []), model).collect() == []


@pytest.mark.parametrize(("labels", "share"), [([], 1 / 10), ([(1, 1)], 2 / 11)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    docs_df = make_docs_df(spark, [(1, "snarg"), (2, None)])
    model = train_toxicity(
        docs_df, make_labels_df(spark, labels), TrainingConfig(n_steps=1)
    )
    assert (
        collect_tuples(score_toxicity(docs_df, model), "score")
        == [(pytest.approx(share),)] * 2
    )


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    scores = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in scores.items()
    )
    labels = [
        (doc_id, toxic)
        for doc_id, _, toxic in read_table_rows(data_dir, "labels")
        if scores[doc_id].held_out
    ]
    clean_preds, toxic_preds = (
        [
            scores[doc_id].predicted
            for doc_id, true_label in labels
            if true_label == label
        ]
        for label in (0, 1)
    )
    assert np.mean(clean_preds) < 0.05 and np.mean(toxic_preds) > 0.6
