"""Toxicity scoring using a bidirectional GRU with attention pooling.

Each word is represented by its word embedding concatenated with the sum of its character n-gram
embeddings, which handles out-of-vocabulary spellings. The network processes 32-word windows that
overlap by 8. A document's score is the maximum over its windows, so a single insult is not diluted
by a long text and only document-level labels are needed.

Spark draws a bounded sample and selects the vocabulary, NumPy trains the network, and scoring is a
single scan with no shuffle.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.llm.columns import make_struct, sanitize_text, expand_struct
from reelmark.llm.kernels.arrays import lengths_to_offsets, segment_indices
from reelmark.llm.kernels.recurrent import AttentiveGru, sigmoid
from reelmark.llm.kernels.word_inputs import (
    WHOLE_WORD,
    TextWindows,
    scatter_add_rows,
    features_by_text,
)
from reelmark.llm.tasks import map_slices, broadcast_with_code
from reelmark.session import get_core_count
from reelmark.sources.scratch import materialize

# Larger scoring batches have a lower proportion of new words that need n-gram lookups.
SCORING_BYTES = 2 << 20

# G-test critical value, reached by 1 in 5,000 features that are independent of the label.
SIGNIFICANCE_THRESHOLD = 13.8

# Multiplier on the network's learning rate, which stops embeddings from overfitting a small sample.
EMBEDDING_LEARNING_RATE = 0.02

# Pseudocounts that smooth the estimated proportion of toxic texts.
PRIOR_CLEAN, PRIOR_TOXIC = 9, 1


class TrainingConfig(NamedTuple):
    """Sample limits, network dimensions and training schedule.

    The sample holds up to ``max_docs_per_label`` distinct texts per label, each at most
    ``max_doc_bytes`` long. The vocabulary holds up to ``max_features`` discriminative features,
    plus up to the same number of frequent words to provide context.
    """

    max_docs_per_label: int = 1_500
    max_doc_bytes: int = 16_000
    max_features: int = 1_024
    n_inputs: int = 8
    n_units: int = 8
    n_steps: int = 200
    docs_per_step: int = 32
    learning_rate: float = 0.02
    seed: int = 0


class ToxicityModel(NamedTuple):
    """A trained network with its vocabulary and embeddings."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    network: AttentiveGru

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum toxicity probability over the windows of each text."""
        windows = TextWindows.of(texts, self.vocabulary)
        logits = self.network.logits(windows.vectors(self.embeddings), windows.rows)
        return sigmoid(
            np.maximum.reduceat(logits, windows.offsets[:-1]).astype(np.float64)
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    The score depends only on the text and covers all of its windows, so duplicate rows and null
    ids are scored like any other row. Empty input produces empty output. Null or empty text is
    scored as a single window of padding.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    score = map_slices(
        sanitize_text(),
        lambda batch: broadcast_model.value.score(batch),
        "double",
        SCORING_BYTES,
    )
    return expand_struct(
        docs, make_struct(score=score, predicted=(score >= threshold).cast("int"))
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on ``labels`` (doc_id, toxic), using a sample bounded by ``config``.

    Labels with a null id or value are ignored. An id or text with conflicting labels counts as
    toxic. If either class is missing, training is skipped and every text gets the smoothed prior.
    """
    sample, label_counts = _draw_sample(docs, labels, config)
    sample_table = sample.toArrow().sort_by("draw")
    is_toxic = sample_table["toxic"].to_numpy() > 0
    features = _select_features(sample, config.max_features)
    vocabulary = features["feature"].to_numpy().view(np.uint64)

    # Whole words use the first half of the input dimensions, character n-grams the second.
    is_first_half = np.arange(config.n_inputs) < config.n_inputs // 2
    embedding_mask = (vocabulary[:, None] & 3 == WHOLE_WORD) == is_first_half
    # With few labels, gradient descent alone cannot isolate a word, so initialize by feature strength.
    embeddings = (features["strength"].to_numpy()[:, None] * embedding_mask).astype(
        np.float32
    )
    rng = np.random.default_rng(config.seed)
    network = AttentiveGru.random(config.n_inputs, config.n_units, rng)
    model = ToxicityModel(vocabulary, embeddings, network)
    if is_toxic.any() and not is_toxic.all():
        windows = TextWindows.of(sample_table["text"].combine_chunks(), vocabulary)
        _fit(model, embedding_mask, windows, is_toxic, config, rng)
    else:
        network.heads[:] = 0
    # Training batches are class-balanced, so correct the bias for the actual class prior.
    prior_odds = (label_counts.get(1, 0) + PRIOR_TOXIC) / (
        label_counts.get(0, 0) + PRIOR_CLEAN
    )
    network.offset[:] += math.log(prior_odds)
    return model


def _draw_sample(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[DataFrame, dict[int, int]]:
    """Return a materialized sample (draw, text, toxic) and the number of candidate texts per label.

    Texts are sampled by hash, so only hashes are shuffled and duplicates count once.
    """
    max_label = F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    doc_labels = (
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(max_label)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    short_texts = texts.filter(F.octet_length("text") <= config.max_doc_bytes)
    labelled = short_texts.drop("text").distinct().join(doc_labels, "doc_id")
    candidates = materialize(labelled.groupBy("draw").agg(max_label), "draws")
    clean, toxic = (
        candidates.filter(F.col("toxic") == label)
        .orderBy("draw")
        .limit(config.max_docs_per_label)
        for label in (0, 1)
    )
    sample = (
        short_texts.drop("doc_id")
        .join(F.broadcast(clean.union(toxic)), "draw")
        .distinct()
    )
    return materialize(sample, "sample"), dict(
        candidates.groupBy("toxic").count().collect()
    )


def _select_features(sample: DataFrame, max_features: int) -> pa.Table:
    """Select the best toxicity predictors, with their ``strength``, and the most frequent words.

    Each distinct word in a text is one observation, so a stem shared by several words counts for
    more than a single repeated word.
    """
    feature = F.explode(map_slices(F.col("text"), features_by_text, "array<long>"))
    partitioned = sample.repartition(get_core_count(sample.sparkSession), "draw")
    by_feature = partitioned.select("toxic", feature.alias("feature")).groupBy(
        "feature"
    )
    counts = by_feature.agg(
        F.count("*").alias("n_with"), F.sum("toxic").alias("n_toxic_with")
    )
    counts = materialize(counts, "features")
    n_with = F.col("n_with")
    n_toxic_with = F.col("n_toxic_with")
    is_word = F.col("feature").bitwiseAND(3) == WHOLE_WORD
    n_total, n_toxic = (
        counts.filter(is_word).agg(F.sum(n_with), F.sum(n_toxic_with)).fillna(0).first()
    )

    g_statistic = 2 * (
        _entropy(F.lit(n_toxic), F.lit(n_total))
        - _entropy(n_toxic_with, n_with)
        - _entropy(n_toxic - n_toxic_with, n_total - n_with)
    )
    evidence = F.when(n_toxic_with * n_total > n_with * n_toxic, g_statistic).otherwise(
        0.0
    )
    strength = (
        F.log(F.greatest(evidence / SIGNIFICANCE_THRESHOLD, F.lit(1)))
        * (n_toxic_with / n_with) ** 2
    )
    scored = counts.withColumns({"evidence": evidence, "strength": strength})
    top_features = scored.orderBy(F.desc("evidence"), "feature").limit(max_features)
    frequent_words = (
        scored.filter(is_word).orderBy(F.desc("n_with"), "feature").limit(max_features)
    )
    return top_features.union(frequent_words).distinct().toArrow().sort_by("feature")


def _entropy(n_toxic: Column, n_total: Column) -> Column:
    """Return the total label entropy of ``n_total`` observations, in nats."""
    class_counts = n_toxic, n_total - n_toxic
    return sum(
        F.when(count > 0, count * F.log(n_total / count)).otherwise(0)
        for count in class_counts
    )


def _fit(
    model: ToxicityModel,
    embedding_mask: np.ndarray,
    windows: TextWindows,
    is_toxic: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Train in place with Adam on balanced batches, using each document's highest-scoring window."""
    _, embeddings, network = model
    weights = [embeddings, *network]
    lr_scales = [EMBEDDING_LEARNING_RATE, *(1 for _ in network)]
    first_moments, second_moments = ([*map(np.zeros_like, weights)] for _ in range(2))
    class_indices = np.flatnonzero(~is_toxic), np.flatnonzero(is_toxic)
    for step in range(1, config.n_steps + 1):
        batch_docs = np.concatenate(
            [
                rng.choice(indices, config.docs_per_step // 2)
                for indices in class_indices
            ]
        )
        n_windows = np.diff(windows.offsets)[batch_docs]
        segment_ids, positions = segment_indices(n_windows)
        rows = windows.rows[windows.offsets[batch_docs[segment_ids]] + positions]
        vectors = windows.vectors(embeddings)
        top_windows = np.lexsort((-network.logits(vectors, rows), segment_ids))[
            lengths_to_offsets(n_windows)[:-1]
        ]
        d_network, d_vectors = network.gradients(
            vectors, rows[top_windows], is_toxic[batch_docs]
        )
        d_embeddings = embedding_mask * scatter_add_rows(
            d_vectors[windows.words], windows.features, len(embedding_mask)
        )

        lr_decay = min(1, 2 * (1 - (step - 1) / config.n_steps))
        step_size = (
            config.learning_rate
            * lr_decay
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weight, lr_scale, gradient, first_moment, second_moment in zip(
            weights,
            lr_scales,
            [d_embeddings, *d_network],
            first_moments,
            second_moments,
            strict=True,
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weight -= (
                step_size * lr_scale * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
