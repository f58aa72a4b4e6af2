"""The genre charts as of the end of each day.

Totals are computed incrementally. Arrivals become daily deltas to each movie's totals, and a
running sum turns these into cumulative totals. A window partition holds at most one row per day,
however often a movie is rated or edited.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmark.functions.dates import SECONDS_PER_DAY, time_bucket
from reelmark.functions.votes import in_range, is_complete, vote_precedence
from reelmark.operators import rankings
from reelmark.operators.cleaning import clean, drop_incomplete
from reelmark.operators.sifting import rows_with_keys
from reelmark.rules import DEFAULT_RULES, Rules
from reelmark.sources.schemas import RATING_KEY
from reelmark.sources.scratch import materialize

# Sentinel day for the history and the initial catalog, earlier than any timestamp.
BASELINE_DAY = -(2**62)


def build_daily_charts(
    history: DataFrame,
    feed: DataFrame,
    movies: DataFrame,
    changes: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the top movies per genre for each UTC ``chart_date`` with an arrival or catalog edit.

    Each chart covers the raw ``history`` plus all arrivals and edits up to the end of that date.
    """
    arrivals = feed.withColumn("day", _to_epoch_day("arrived_at"))
    edits = changes.withColumn("day", _to_epoch_day("changed_at"))
    active_days = arrivals.select("day").union(edits.select("day")).dropna().distinct()
    days = F.lit(np.array([day for (day,) in active_days.collect()], np.int64))

    baseline = rankings.compute_movie_totals(clean(history, rules)).withColumn(
        "day", F.lit(BASELINE_DAY)
    )
    deltas = baseline.unionByName(_compute_daily_deltas(history, arrivals, rules))
    movie_window = Window.partitionBy("movie_id").orderBy("day")
    periods = deltas.join(
        _get_daily_catalog_entries(movies, edits), ["movie_id", "day"], "full"
    ).select(
        "movie_id",
        "day",
        F.lead("day", default=-BASELINE_DAY).over(movie_window).alias("until"),
        F.last("entry", ignorenulls=True).over(movie_window).alias("entry"),
        F.sum("n_votes").over(movie_window).alias("n_votes"),
        F.sum("rating_sum").over(movie_window).alias("rating_sum"),
    )
    days_in_period = F.filter(
        days, lambda day: (day >= F.col("day")) & (day < F.col("until"))
    )
    daily_means = (
        rankings.compute_eligible_means(
            periods.filter(~F.col("entry.is_deleted")), rules
        )
        .select(
            "*",
            "entry.title",
            "entry.genres",
            F.explode(days_in_period).alias("chart_day"),
        )
        .withColumn("chart_date", F.date_from_unix_date(F.col("chart_day").cast("int")))
    )
    return rankings.top_per_genre(daily_means, rules, by=["chart_date"])


def _compute_daily_deltas(
    history: DataFrame, arrivals: DataFrame, rules: Rules
) -> DataFrame:
    """Compute the daily change in each movie's totals, net of replaced or withdrawn votes."""
    latest_vote = F.max(vote_precedence()).alias("vote")
    complete = arrivals.filter(is_complete() & F.col("day").isNotNull())
    daily_votes = materialize(
        complete.groupBy(*RATING_KEY, "day").agg(latest_vote), "daily-votes"
    )
    matching_history = rows_with_keys(
        drop_incomplete(history), daily_votes.select(RATING_KEY)
    )
    baseline_votes = (
        matching_history.groupBy(RATING_KEY)
        .agg(latest_vote)
        .withColumn("day", F.lit(BASELINE_DAY))
    )

    pair_window = Window.partitionBy(RATING_KEY).orderBy("day")
    return (
        daily_votes.unionByName(baseline_votes)
        .withColumn("rating", F.max("vote").over(pair_window)["rating"])
        .withColumn("new", F.when(in_range(rules), F.col("rating")))
        .withColumn("old", F.lag("new").over(pair_window))
        .filter(F.col("day") > BASELINE_DAY)
        .groupBy("movie_id", "day")
        .agg(
            (F.count("new") - F.count("old")).alias("n_votes"),
            F.sum(F.zeroifnull("new") - F.zeroifnull("old")).alias("rating_sum"),
        )
    )


def _get_daily_catalog_entries(movies: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each movie's initial catalog ``entry`` and its latest one for each day with an edit."""
    entry = F.struct("title", "genres", "is_deleted")
    baseline = movies.withColumns(
        {"day": F.lit(BASELINE_DAY), "is_deleted": F.lit(False)}
    )
    latest = F.max_by(entry, F.struct("changed_at", "change_id"))
    daily_entries = (
        edits.dropna(subset="day").groupBy("movie_id", "day").agg(latest.alias("entry"))
    )
    return daily_entries.union(baseline.select("movie_id", "day", entry))


def _to_epoch_day(timestamp_col: str) -> Column:
    return time_bucket(F.unix_micros(timestamp_col), SECONDS_PER_DAY * 10**6)
