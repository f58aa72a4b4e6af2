"""Clean raw ratings and account for every row that is removed.

The order of the stages matters. An incomplete row never supersedes another, while a user-movie pair
whose latest rating is out of range is dropped even if an older rating was valid.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmark.functions.dates import is_valid_epoch, utc_date
from reelmark.functions.votes import (
    in_range,
    is_complete,
    latest_first,
    vote_precedence,
)
from reelmark.operators.joins import HotKeys, estimate_task_count
from reelmark.operators.ordering import add_window_columns, top_n_per_group
from reelmark.operators.sifting import prefilter_by_keys
from reelmark.rules import DEFAULT_RULES, Rules
from reelmark.session import get_shuffle_partitions
from reelmark.sources.schemas import RATING_KEY, RATING_COLUMNS
from reelmark.sources.scratch import materialize

STAGES = ("raw", "complete", "deduplicated", "in_range")


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Drop rows without a user, a movie or a rating, and select the four rating columns."""
    return raw.filter(is_complete()).select(RATING_COLUMNS)


def latest_per_pair(rows: DataFrame) -> DataFrame:
    """Return the row with the highest `vote_precedence` for each user and movie.

    Each task deduplicates its own rows before the shuffle.
    """
    return top_n_per_group(rows, RATING_KEY, latest_first(), 1, "place").drop("place")


def repartition_by_pair(raw: DataFrame) -> DataFrame:
    """Repartition by user and movie to suit the input size, without affecting the result of `clean`.

    Hot pairs are deduplicated first to avoid skewed partitions.
    """
    rows = drop_incomplete(raw)
    n_tasks = estimate_task_count(raw)
    if not n_tasks or n_tasks <= get_shuffle_partitions(raw.sparkSession):
        return raw
    hot_keys = HotKeys.find(rows, RATING_KEY, n_tasks)
    if hot_keys.salts:
        rows = rows.filter(~hot_keys.is_hot()).union(
            latest_per_pair(rows.filter(hot_keys.is_hot()))
        )
    return rows.repartition(n_tasks, *RATING_KEY)


def add_date_columns(ratings: DataFrame) -> DataFrame:
    """Add the UTC ``rating_date`` and ``rating_year`` derived from ``ts``."""
    with_date = ratings.withColumn("rating_date", utc_date(F.col("ts")))
    return with_date.withColumn("rating_year", F.year("rating_date"))


def to_silver(deduplicated: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter deduplicated rows to the valid rating range and convert them to the silver schema."""
    return add_date_columns(deduplicated.filter(in_range(rules)).select(RATING_COLUMNS))


def clean(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop incomplete rows, deduplicate by user and movie, then enforce the rating range."""
    return to_silver(latest_per_pair(drop_incomplete(raw)), rules)


def deduplicate_with_counts(raw: DataFrame) -> DataFrame:
    """Return each pair's latest complete rating (null if none) with ``n_raw`` and ``n_complete``.

    This lets a single pass feed both `to_silver` and `rows_left`.
    """
    pairs = raw.groupBy(RATING_KEY).agg(
        F.max(F.when(is_complete(), vote_precedence())).alias("winner"),
        F.count("*").alias("n_raw"),
        F.count_if(is_complete()).alias("n_complete"),
    )
    return pairs.select(
        *RATING_KEY, "winner.rating", "winner.ts", "n_raw", "n_complete"
    )


def rows_left(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Build aggregates over `deduplicate_with_counts` that count rows after each of the `STAGES`."""
    counts = [
        F.sum("n_raw"),
        F.sum("n_complete"),
        F.count("rating"),
        F.count_if(in_range(rules)),
    ]
    return [
        F.zeroifnull(count).alias(stage)
        for stage, count in zip(STAGES, counts, strict=True)
    ]


def count_rows_by_stage(
    pair_counts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows kept and dropped per stage, from the output of `deduplicate_with_counts`."""
    stages = [
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.col(stage).alias("n_rows"),
            (F.col(STAGES[max(stage_no - 1, 0)]) - F.col(stage)).alias("n_dropped"),
        )
        for stage_no, stage in enumerate(STAGES)
    ]
    return pair_counts.agg(*rows_left(rules)).select(F.inline(F.array(*stages)))


def get_rejected_rows(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return every row that `clean` removes, including duplicates, with the ``reason``.

    To handle skew, hot pairs are ranked within each salt first, and only the latest row of each
    salt is ranked again across the whole pair.
    """

    def flag_duplicates(rows: DataFrame, keys: list[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(keys).orderBy(latest_first())
        )
        return rows.select(*RATING_COLUMNS, (row_number > 1).alias("has_lost"))

    complete = drop_incomplete(raw)
    is_duplicate = F.col("has_lost")
    reason = F.when(is_duplicate, "duplicate").when(~in_range(rules), "out_of_range")
    hot_keys = HotKeys.find(complete, RATING_KEY)
    first_pass = flag_duplicates(hot_keys.scatter(complete), hot_keys.salted_keys)
    candidates = materialize(
        first_pass.filter(reason.isNotNull() | hot_keys.is_hot()), "suspect-rows"
    )
    flagged = candidates.filter(is_duplicate).union(
        flag_duplicates(candidates.filter(~is_duplicate), RATING_KEY)
    )
    rejected = flagged.select(*RATING_COLUMNS, reason.alias("reason")).dropna(
        subset="reason"
    )
    return rejected.union(
        raw.filter(~is_complete()).select(*RATING_COLUMNS, F.lit("incomplete"))
    )


def summarize_revisions(raw: DataFrame) -> DataFrame:
    """Return the change count and the first and last rating of pairs with several complete rows.

    A regular pair is sorted in a single task. Hot pairs are distributed by `add_window_columns`.
    """

    def aggregate_by_pair(transitions: DataFrame) -> DataFrame:
        pairs = transitions.groupBy(RATING_KEY).agg(
            F.sum("count").alias("n_rows"),
            F.count_if(F.col("next") != F.col("rating")).alias("n_changes"),
            F.min(vote_precedence())["rating"].alias("first_rating"),
            F.max(vote_precedence())["rating"].alias("last_rating"),
        )
        return pairs.filter(F.col("n_rows") > 1)

    complete = drop_incomplete(raw)
    order_by = ["ts", "rating"]
    hot_keys = HotKeys.find(complete, RATING_KEY)
    next_rating = F.lead("rating").over(
        Window.partitionBy(RATING_KEY).orderBy(order_by)
    )
    transitions = complete.filter(~hot_keys.is_hot()).withColumns(
        {"count": F.lit(1), "next": next_rating}
    )
    if not hot_keys.salts:
        return aggregate_by_pair(transitions)
    versions = complete.filter(hot_keys.is_hot()).groupBy(RATING_COLUMNS).count()
    hot_transitions = add_window_columns(
        versions, RATING_KEY, order_by, following={"next": F.col("rating")}
    )
    return aggregate_by_pair(transitions).union(aggregate_by_pair(hot_transitions))


def clean_before_and_after(
    raw: DataFrame, batch: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Clean ``raw`` with and without ``batch`` in one shuffle, flagging rows by ``with_batch``."""
    existing = drop_incomplete(raw).withColumn("is_old", F.lit(True))
    combined = existing.unionByName(drop_incomplete(batch), allowMissingColumns=True)
    pairs = combined.groupBy(RATING_KEY).agg(
        F.max(F.when(F.col("is_old"), vote_precedence()))["rating"].alias("before"),
        F.max(vote_precedence())["rating"].alias("after"),
    )
    versions = F.stack(F.lit(2), F.lit(False), "before", F.lit(True), "after")
    return pairs.select(*RATING_KEY, versions.alias("with_batch", "rating")).filter(
        in_range(rules)
    )


def get_rows_to_upsert(
    stored: DataFrame, batch: DataFrame, **stored_aggs: Column
) -> DataFrame:
    """Return the rows of a raw ``batch`` that supersede all ``stored`` rows for their pair.

    ``old_rating`` and ``old_ts`` describe the replaced row, and ``stored_aggs`` are aggregates over
    all of the pair's stored rows. All of these are null for a new pair. A row that is already
    stored does not supersede itself, so replaying a batch returns no rows.
    """
    incoming = latest_per_pair(drop_incomplete(batch))
    if stored.isEmpty():
        candidates = stored.limit(0)
    else:
        incoming = materialize(incoming, "incoming")
        candidates = prefilter_by_keys(stored, incoming.select(RATING_KEY))
    extra_aggs = (expr.alias(name) for name, expr in stored_aggs.items())
    existing = candidates.groupBy(RATING_KEY).agg(
        F.max(vote_precedence()).alias("old"), *extra_aggs
    )
    return (
        incoming.join(existing, RATING_KEY, "left")
        .filter(F.col("old").isNull() | (vote_precedence() > F.col("old")))
        .withColumns({"old_rating": F.col("old.rating"), "old_ts": F.col("old.ts")})
        .drop("old")
    )


def summarize(rows: DataFrame, stage: str) -> DataFrame:
    """Profile raw or clean ratings in one row: counts, distinct ids, date range and rating range."""
    ts = F.when(is_valid_epoch(F.col("ts")), F.col("ts"))
    rating = F.when(~F.isnan("rating"), F.col("rating"))
    return rows.agg(
        F.lit(stage).alias("stage"),
        F.count("*").alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.count_if(F.col("ts").isNull()).alias("n_undated"),
        utc_date(F.min(ts)).alias("first_date"),
        utc_date(F.max(ts)).alias("last_date"),
        F.min(rating).alias("min_rating"),
        F.max(rating).alias("max_rating"),
    )
