"""Find pairs of movies that share many raters, exactly and without a self-join of the ratings.

This is a sparse matrix product, computed row by row. Movies get an index, ``place``, in order of
vote count. Each rating is shuffled to its movie with the subsequent movies in its user's history as
an array payload, and the movie's task aggregates these arrays. Only partners that co-occur often
enough become rows. The most-rated movies come last, so their payloads are nearly empty. A rating
in a payload takes four bytes for its index and, if it is a multiple of 0.5, one for its value.

The cost of a history is quadratic in its length. Each movie therefore defers its raters with the
longest histories to a suffix. The suffix is smaller than the required overlap, so every true
partner is still found through the remaining raters (the prefix filter of Chaudhuri, Ganti and
Kaushik, 2006). Suffix raters are only looked up for the resulting candidate pairs.

With a minimum Jaccard overlap, a partner has to share many raters, so suffixes are drawn from all
raters, and payloads exclude movies that have too many votes to reach that overlap.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmark.kernels.partners import add_up_partners
from reelmark.operators.joins import lookup_join
from reelmark.operators.ordering import add_global_row_number
from reelmark.sources.schemas import RATING_KEY
from reelmark.sources.scratch import materialize

# Maximum number of movies per array. Longer histories go into a suffix or are split into chunks.
CHUNK_SIZE = 1_024

# A movie with more votes than this is salted and aggregated across several tasks (``n_lanes``).
VOTES_PER_SALT = 100_000

# The fraction of a movie's ``min_shared`` raters allowed in its suffix. It must stay below one.
SUFFIX_FRACTION = 0.8

# Long histories are bucketed by length on a logarithmic scale with this many levels per doubling.
LEVELS_PER_DOUBLING = 8

ENTRY_COLUMNS = ["place", "rating", "needed", "n_lanes"]
SIZE_BOUND_COLUMNS = ["n_votes", "max_partner_votes"]
PAYLOAD_COLUMNS = ["partners", "halves", "odd_marks"]
MOVIE_PAIR_KEYS = ["place", "partner"]
PAIR_SUMS_SCHEMA = (
    "place int, partner int, n_shared bigint, product double, needed bigint"
)


def find_co_rated_pairs(
    ratings: DataFrame,
    eligible_movies: DataFrame,
    chunk_size: int = CHUNK_SIZE,
    votes_per_lane: int = VOTES_PER_SALT,
    min_overlap: Fraction = Fraction(0),
) -> DataFrame:
    """Return each unordered pair of movies whose shared raters reach the ``min_shared`` of both.

    ``eligible_movies`` has ``movie_id``, ``n_votes``, a positive ``min_shared`` and any other
    columns. The result has the two movies' rows as the structs ``a`` and ``b``, the exact
    ``n_shared``, and ``product``, the dot product of their ratings over the shared raters. Pairs
    whose Jaccard overlap is below ``min_overlap`` are excluded.
    """
    indexed = add_global_row_number(eligible_movies, ["n_votes", "movie_id"], "place")
    indexed = indexed.withColumn("place", F.col("place").cast("int"))
    n_salts = F.ceil(F.col("n_votes") / votes_per_lane).alias("n_lanes")
    # Both bounds follow from partners having at least as many votes as the movie itself.
    numerator = min_overlap.numerator
    denominator = min_overlap.denominator
    n_votes = F.col("n_votes")
    threshold = F.greatest(
        "min_shared", F.ceil(n_votes * 2 * numerator / (denominator + numerator))
    ).alias("needed")
    bounds = (
        [n_votes, (n_votes * denominator / numerator).alias("max_partner_votes")]
        if numerator
        else []
    )
    movie_params = indexed.select("movie_id", "place", threshold, n_salts, *bounds)
    movie_index = movie_params.select("movie_id", "place")
    entries = lookup_join(
        ratings.select(*RATING_KEY, "rating"), movie_index, "movie_id"
    ).drop("movie_id")
    # Join per-movie columns as late as possible to keep the rating rows narrow.
    entries = materialize(entries, "known-ratings")
    movie_params = movie_params.drop("movie_id")

    lengths = entries.groupBy("user_id").agg(F.count("*").alias("n_movies"))
    length_threshold = 1 if min_overlap else chunk_size
    long_histories = materialize(
        lengths.filter(F.col("n_movies") > length_threshold), "histories"
    )
    if long_histories.isEmpty():
        sums = _add_up(
            _attach_subsequent_movies(
                lookup_join(entries, movie_params, "place"), F.lit(True)
            )
        )
    else:
        sums = _aggregate_with_prefix_filter(
            entries, movie_params, long_histories, length_threshold, chunk_size
        )
    sums = materialize(sums, "co-ratings")

    movies = indexed.select("place", F.struct(*eligible_movies.columns))
    pairs = lookup_join(sums, movies.toDF("place", "a"), "place")
    pairs = lookup_join(pairs, movies.toDF("partner", "b"), "partner", skew_of=sums)
    meets_min_shared = F.col("n_shared") >= F.greatest("a.min_shared", "b.min_shared")
    union_size = F.col("a.n_votes") + F.col("b.n_votes") - F.col("n_shared")
    meets_min_overlap = F.col("n_shared") * denominator >= union_size * numerator
    return pairs.filter(meets_min_shared & meets_min_overlap).select(
        "a", "b", "n_shared", "product"
    )


def _encode_as_arrays(entries: Column) -> dict[str, Column]:
    """Encode entries as movie indices and half-star bytes, with 0 for unencodable ``odd`` ones."""

    def to_half_stars(entry: Column) -> Column:
        doubled = entry.rating * 2
        return (
            F.when(doubled.between(1, 127) & (doubled % 1 == 0), doubled)
            .otherwise(0)
            .cast("byte")
        )

    unencodable = F.filter(entries, lambda entry: to_half_stars(entry) == 0)
    return {
        "partners": entries["place"],
        "halves": F.transform(entries, to_half_stars),
        "odd": unencodable,
    }


def _attach_subsequent_movies(entries: DataFrame, in_prefix: Column) -> DataFrame:
    """Attach subsequent movie indices and ratings to each ``in_prefix`` entry of a short history."""
    fields = [
        name
        for name in (*ENTRY_COLUMNS, *SIZE_BOUND_COLUMNS)
        if name in entries.columns
    ]
    history = F.sort_array(
        F.collect_list(F.struct(*fields, in_prefix.alias("carries")))
    )
    arrays = _encode_as_arrays(F.col("history"))
    n_within_bound = F.size("partners")
    if "max_partner_votes" in fields:
        arrays["sizes"] = F.col("history.n_votes")
        n_within_bound = F.size(
            F.filter("sizes", lambda size: size <= F.col("entry.max_partner_votes"))
        )
    start = F.col("index") + 2
    payload = [
        F.slice(name, start, "n_later").alias(name) for name in ("partners", "halves")
    ]
    subsequent_unencodable = F.filter(
        "odd", lambda other: other.place > F.col("entry.place")
    )
    payload.append(subsequent_unencodable["rating"].alias("odd_marks"))
    return (
        entries.groupBy("user_id")
        .agg(history.alias("history"))
        .withColumns(arrays)
        .select("user_id", *arrays, F.posexplode("history").alias("index", "entry"))
        .filter("entry.carries")
        .withColumn("n_later", n_within_bound - F.col("index") - 1)
        .filter(F.col("n_later") > 0)
        .select("user_id", *(f"entry.{name}" for name in ENTRY_COLUMNS), *payload)
    )


def _join_history_chunks(
    entries: DataFrame, histories: DataFrame, chunk_size: int
) -> DataFrame:
    """Join each entry of a long history to every chunk of that history."""
    n_chunks = F.ceil(F.col("n_movies") / chunk_size)
    chunks = (
        histories.groupBy(
            "user_id", F.pmod(F.xxhash64("place"), n_chunks).alias("chunk")
        )
        .agg(F.collect_list(F.struct("place", "rating")).alias("part"))
        .withColumns(_encode_as_arrays(F.col("part")))
        .withColumn("odd_marks", F.col("odd.rating"))
    )
    replicated = entries.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1))
    )
    return replicated.join(chunks, ["user_id", "chunk"])


def _add_up(carried: DataFrame) -> DataFrame:
    """Aggregate payloads into sums per movie pair, keeping pairs with enough shared raters."""
    salt = F.pmod(F.xxhash64("user_id"), F.col("n_lanes"))
    return _merge_partial_sums(
        carried.repartition("place", salt)
        .select(*ENTRY_COLUMNS, *PAYLOAD_COLUMNS)
        .sortWithinPartitions("place")
        .mapInArrow(add_up_partners, PAIR_SUMS_SCHEMA)
    )


def _aggregate_with_prefix_filter(
    entries: DataFrame,
    movie_params: DataFrame,
    long_histories: DataFrame,
    length_threshold: int,
    chunk_size: int,
) -> DataFrame:
    """Generate candidate pairs from prefix raters, then add the contributions of suffix raters."""
    level = F.floor(F.log2("n_movies") * LEVELS_PER_DOUBLING)
    long_entries = lookup_join(entries, long_histories, "user_id").withColumn(
        "level", level
    )
    long_entries = materialize(long_entries, "long-history-ratings")
    cutoffs = movie_params.join(
        _compute_suffix_cutoffs(long_entries, movie_params), "place", "left"
    )
    cutoffs = cutoffs.withColumn("needed", F.col("needed") - F.zeroifnull("n_reserved"))
    cutoffs = materialize(cutoffs.drop("n_reserved"), "reserves")

    def join_cutoffs(rows: DataFrame) -> DataFrame:
        return lookup_join(rows, cutoffs, "place", skew_of=entries)

    with_cutoffs = join_cutoffs(long_entries)
    in_suffix = F.coalesce(F.col("level") >= F.col("from_level"), F.lit(False))
    fits_one_chunk = F.col("n_movies") <= chunk_size
    unchunked_entries = with_cutoffs.filter(fits_one_chunk)
    # Single-movie histories produce no pairs and can be skipped.
    if length_threshold > 1:
        short_entries = join_cutoffs(
            lookup_join(entries, long_histories, "user_id", "anti")
        )
        unchunked_entries = short_entries.unionByName(
            unchunked_entries, allowMissingColumns=True
        )
    unchunked = _attach_subsequent_movies(unchunked_entries, ~in_suffix)
    prefix_entries = with_cutoffs.filter(~fits_one_chunk & ~in_suffix)
    chunked = _join_history_chunks(
        prefix_entries, long_entries.filter(~fits_one_chunk), chunk_size
    )
    candidates = materialize(
        _add_up(unchunked.union(chunked.select(unchunked.columns))), "met-partners"
    )

    suffix_entries = with_cutoffs.filter(in_suffix).select("user_id", "place", "rating")
    partner_ratings = long_entries.select(
        "user_id", F.col("place").alias("partner"), F.col("rating").alias("mark")
    )
    suffix_matches = (
        lookup_join(
            suffix_entries,
            candidates.select(MOVIE_PAIR_KEYS),
            "place",
            skew_of=long_entries,
        )
        .join(partner_ratings, ["user_id", "partner"])
        .select(*MOVIE_PAIR_KEYS, F.lit(1), F.col("rating") * F.col("mark"))
    )
    return _merge_partial_sums(
        candidates.union(suffix_matches).withColumn("needed", F.lit(1))
    )


def _compute_suffix_cutoffs(
    long_entries: DataFrame, movie_params: DataFrame
) -> DataFrame:
    """Compute the level at which each movie's suffix starts and the number of raters in it.

    Cutting at a level boundary needs only a small histogram per movie, not a sort of its raters.
    """
    running_count = F.sum("count").over(
        Window.partitionBy("place").orderBy(F.desc("level"))
    )
    return (
        long_entries.groupBy("place", "level")
        .count()
        .join(movie_params.select("place", "needed"), "place")
        .withColumn("from_top", running_count)
        .filter(F.col("from_top") <= SUFFIX_FRACTION * F.col("needed"))
        .groupBy("place")
        .agg(F.min("level").alias("from_level"), F.max("from_top").alias("n_reserved"))
    )


def _merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_shared", "product")]
    totals = partial_sums.groupBy(MOVIE_PAIR_KEYS).agg(
        *sums, F.min("needed").alias("needed")
    )
    return totals.filter(F.col("n_shared") >= F.col("needed")).drop("needed")
