"""Language identification for web pages, combining three signals with Bayes' rule.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The text is scored with a byte trigram model. The reliability of declared languages and each host's
language distribution are estimated from the pages themselves: every page contributes its text-only
posterior as a soft vote. Votes are smoothed hierarchically: host towards domain, domain towards
domain suffix, and suffix towards the languages of its country. Each group gets a single vote in its
parent, so a large host cannot dominate its suffix. Priors are leave-one-out: they exclude the vote
of the page or group they apply to.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.llm.columns import let, make_struct, sanitize_text, expand_struct
from reelmark.llm.kernels.arrays import to_bytes_and_offsets, slice_by_bytes
from reelmark.llm.kernels.markup import parse_page
from reelmark.llm.tasks import map_slices, broadcast_with_code
from reelmark.operators.joins import lookup_join
from reelmark.sources.scratch import materialize
from reelmark.sources.tables import create_small_df

# Together these cap the size of the broadcast model at 64 MB.
BUCKET_BITS = 16
MAX_LANGUAGES = 256

N_GRAM_BYTES = 3

# Fraction of a text's trigrams that may come from any language, e.g. in names and quotations.
FOREIGN_SHARE = 0.1

# Main languages for each country-code TLD.
COUNTRY_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "be": "nl fr",
    "br": "pt",
    "ca": "en fr",
    "ch": "de fr it",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
}

# The last label of a host, or the last two as in co.uk.
DOMAIN_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*+)$"

EVIDENCE_SCHEMA = (
    "struct<declared: string, has_text: boolean, likelihood: array<double>>"
)


class LanguageModel(NamedTuple):
    """Alphabetically sorted languages with their corpus shares and trigram log-probabilities."""

    languages: list[str]
    shares: list[float]
    log_probabilities: np.ndarray

    def likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each text has letters, and its language likelihoods normalized to sum to 1."""
        text_idx, buckets = _hash_trigrams(texts)
        log_likelihoods = [
            np.bincount(text_idx, row[buckets], len(texts))
            for row in self.log_probabilities
        ]
        # Each byte appears in three trigrams, so rescale to avoid triple-counting its evidence.
        scores = np.stack(log_likelihoods, axis=1) / N_GRAM_BYTES
        scaled = np.exp(scores - scores.max(axis=1, keepdims=True))
        return np.bincount(text_idx, minlength=len(texts)) > 0, scaled / scaled.sum(
            1, keepdims=True
        )


class PriorConfig(NamedTuple):
    """Prior probabilities and their weights, expressed as pseudo-counts of votes."""

    declared_is_right: float = 0.9
    declared_weight: float = 20.0
    country_is_right: float = 0.7
    parent_weight: float = 2.0


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from the trigram counts of ``docs``, grouped by ``lang``.

    Unlabeled rows are ignored. If no row is labeled, the model contains only ``und`` (undetermined).
    """
    labeled = docs.select("lang", sanitize_text().alias("text")).filter(
        F.col("lang") != ""
    )
    doc_counts = (
        labeled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    languages, n_docs = map(list, zip(*(doc_counts or [("und", 1)])))

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) << BUCKET_BITS, np.int64)
        for batch in batches:
            language_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for batch_slice in slice_by_bytes(batch["text"]):
                text_idx, buckets = _hash_trigrams(batch["text"][batch_slice])
                np.add.at(
                    totals,
                    language_ids[batch_slice][text_idx] << BUCKET_BITS | buckets,
                    1,
                )
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    cell_counts = (
        labeled.mapInArrow(count_trigrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.full((len(languages), 1 << BUCKET_BITS), 1 / (1 << BUCKET_BITS))
    counts.ravel()[cell_counts[0].to_numpy()] += cell_counts[1].to_numpy()
    probs = counts / counts.sum(axis=1, keepdims=True)
    smoothed_probs = (1 - FOREIGN_SHARE) * probs + FOREIGN_SHARE * probs.mean(axis=0)
    # Keep trigrams unseen in every language neutral, regardless of each language's corpus size.
    log_probs = np.where((counts > 1).any(axis=0), np.log(smoothed_probs), 0).astype(
        np.float32
    )
    return LanguageModel(languages, [n / sum(n_docs) for n in n_docs], log_probs)


def identify_languages(
    pages: DataFrame, model: LanguageModel, config: PriorConfig = PriorConfig()
) -> DataFrame:
    """Predict the language of each row of ``pages`` (page_id, url, html); other columns are ignored.

    Returns ``page_id``, ``host``, the ``declared`` language, the text-only prediction
    ``text_language``, the ``language`` with the highest posterior, and that posterior as
    ``confidence``.

    All text outside the site boilerplate is scored. Missing evidence is neutral: a null or empty
    page is classified by its host and has no ``text_language``; a null or malformed URL gets an
    empty host and the model's shares as its prior; a declared language not in the model is ignored.
    Ties are broken alphabetically. Duplicate rows each vote and get the same result, null ids pass
    through, and empty input produces empty output.
    """
    evidence = materialize(_extract_evidence(pages, model), "language-evidence")
    n_languages = len(model.languages)
    votes = evidence.withColumn(
        "vote", _scale_array("likelihood", F.col("has_text").cast("double"))
    )
    declared_lookup = _declaration_likelihoods(votes, model, config)
    host_votes = votes.withColumn(
        "vote", _scale_array("vote", (F.col("host") != "").cast("double"))
    )
    root_prior = _country_prior(F.col("suffix"), model, config)
    df = _with_prior(
        host_votes, ["host", "domain", "suffix"], root_prior, n_languages, config
    )

    declared_likelihood = F.coalesce("trust", F.array_repeat(F.lit(1.0), n_languages))
    posterior = _normalize_array(
        _multiply_arrays(_multiply_arrays("likelihood", "prior"), declared_likelihood)
    )
    df = df.join(F.broadcast(declared_lookup), "declared", "left")
    df = expand_struct(df, make_struct(posterior=posterior))

    def argmax_language(probs_col: str) -> Column:
        position = F.array_position(F.col(probs_col), F.array_max(probs_col))
        return F.element_at(F.lit(model.languages), position.cast("int"))

    return df.select(
        "page_id",
        "host",
        "declared",
        F.when(F.col("has_text"), argmax_language("likelihood")).alias("text_language"),
        argmax_language("posterior").alias("language"),
        F.array_max("posterior").alias("confidence"),
    )


def _extract_evidence(pages: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = broadcast_with_code(pages.sparkSession, model)

    def parse_and_score(html_batch: pa.Array) -> list[tuple]:
        parsed = [parse_page(html) for html in html_batch.to_pylist()]
        texts = pa.array(
            [page.main_text or page.text or page.title or "" for page in parsed]
        )
        has_text, likelihoods = broadcast_model.value.likelihoods(texts)
        return list(zip([page.language for page in parsed], has_text, likelihoods))

    host_pattern = (
        r"^\s*+(?:[a-z][a-z0-9+.-]*+:)?//(?:[^/?#]*@)?(\[[^\]]*+\]|[^/?#:\s]*+)"
    )
    host = F.rtrim(
        F.regexp_extract(F.lower(sanitize_text("url")), host_pattern, 1), F.lit(".")
    )
    df = pages.select("page_id", host.alias("host"), "html")
    df = expand_struct(
        df, map_slices(sanitize_text("html"), parse_and_score, EVIDENCE_SCHEMA)
    ).drop("html")
    registered_domain = F.regexp_extract(
        "host", rf"(?<![^.])[^.]++\.{DOMAIN_SUFFIX_PATTERN}", 0
    )
    return df.withColumns(
        {
            "declared": F.nullif(
                F.regexp_extract(F.lower("declared"), "[a-z]+", 0), F.lit("")
            ),
            "domain": F.coalesce(F.nullif(registered_domain, F.lit("")), "host"),
            "suffix": F.regexp_extract("host", rf"(?<![^.]){DOMAIN_SUFFIX_PATTERN}", 0),
        }
    )


def _with_prior(
    df: DataFrame,
    levels: Sequence[str],
    root_prior: Column,
    n_languages: int,
    config: PriorConfig,
) -> DataFrame:
    """Add a leave-one-out ``prior``: the group's other votes, smoothed towards the group's prior."""
    if not levels:
        return df.withColumn("prior", root_prior)
    groups = materialize(
        df.groupBy(levels).agg(_sum_votes(n_languages)), "language-votes"
    )
    groups = groups.withColumn("vote", _normalize_array(F.col("votes")))
    groups = _with_prior(groups, levels[1:], root_prior, n_languages, config)
    lookup = materialize(groups.select(*levels, "votes", "prior"), "language-priors")
    other_votes = F.zip_with(
        "peers", "vote", lambda total, vote: F.greatest(total - vote, F.lit(0.0))
    )
    smoothed = F.zip_with(
        other_votes, "prior", lambda count, prior: count + config.parent_weight * prior
    )
    joined = lookup_join(df, lookup.withColumnRenamed("votes", "peers"), levels)
    return joined.withColumn("prior", _normalize_array(smoothed)).drop("peers")


def _declaration_likelihoods(
    votes: DataFrame, model: LanguageModel, config: PriorConfig
) -> DataFrame:
    """Estimate P(declared | language), with one row per possible ``declared`` language."""
    languages = model.languages
    is_correct = np.eye(len(languages))
    error_prob = (1 - config.declared_is_right) / max(len(languages) - 1, 1)
    counts = config.declared_weight * np.where(
        is_correct, config.declared_is_right, error_prob
    )
    declared_votes = votes.filter(F.col("declared").isin(languages))
    for declared, observed in (
        declared_votes.groupBy("declared").agg(_sum_votes(len(languages))).collect()
    ):
        counts[languages.index(declared)] += observed
    rows = list(zip(languages, (counts / counts.sum(axis=0)).tolist()))
    return create_small_df(
        votes.sparkSession, rows, "declared string, trust array<double>"
    )


def _country_prior(suffix: Column, model: LanguageModel, config: PriorConfig) -> Column:
    prior = F.lit(model.shares)
    tld = F.substring_index(suffix, ".", -1)
    for country_code, country_languages in COUNTRY_LANGUAGES.items():
        is_spoken = np.isin(model.languages, country_languages.split())
        if is_spoken.any():
            distributions = [is_spoken / is_spoken.sum(), model.shares]
            mixture = np.average(
                distributions, 0, [config.country_is_right, 1 - config.country_is_right]
            )
            prior = F.when(tld == country_code, F.lit(mixture)).otherwise(prior)
    return prior


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each trigram centered on a letter."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    data, offsets = to_bytes_and_offsets(padded)
    letter_table = bytes(
        byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
    )
    values = np.frombuffer(data.translate(letter_table), np.uint8).astype(np.uint32)
    packed = values[:-2] << 16 | values[1:-1] << 8 | values[2:]
    starts = np.flatnonzero(values[1:-1])
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return text_idx, packed[starts] * 0x9E3779B1 >> 32 - BUCKET_BITS


def _sum_votes(n_languages: int) -> Column:
    return F.array(*(F.sum(F.col("vote")[i]) for i in range(n_languages))).alias(
        "votes"
    )


def _multiply_arrays(left: Column | str, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda x, y: x * y)


def _scale_array(values: Column | str, factor: Column) -> Column:
    return F.transform(values, lambda value: value * factor)


def _normalize_array(values: Column) -> Column:
    """Normalize an array to sum to 1, leaving an all-zero array unchanged."""

    def divide_by_sum(array: Column) -> Column:
        total = F.aggregate(array, F.lit(0.0), lambda acc, x: acc + x)
        return let(
            F.zeroifnull(F.try_divide(F.lit(1.0), total)),
            lambda factor: _scale_array(array, factor),
        )

    return let(values, divide_by_sum)
