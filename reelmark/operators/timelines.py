"""Time series aggregations of ratings.

Ratings are aggregated by day or month before any window function runs, so a window's size is
bounded by the date range rather than by the movie's popularity.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmark.functions.dates import SECONDS_PER_HOUR, start_of_year, utc_date
from reelmark.functions.votes import mean_rating
from reelmark.operators.rankings import compute_movie_totals
from reelmark.rules import DEFAULT_RULES, Rules


def compute_running_averages(
    ratings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute cumulative votes and mean per movie and month, flagging when it has enough votes."""
    dated_ratings = ratings.filter(F.col("rating_date").isNotNull())
    with_month = dated_ratings.withColumn(
        "rating_month", F.trunc("rating_date", "month")
    )
    running_window = Window.partitionBy("movie_id").orderBy("rating_month")
    total_votes = F.sum("n_votes").over(running_window)
    reaches_threshold = (total_votes >= rules.min_votes) & (
        total_votes - F.col("n_votes") < rules.min_votes
    )
    return compute_movie_totals(with_month, "rating_month").select(
        "movie_id",
        "rating_month",
        "n_votes",
        total_votes.alias("total_votes"),
        (F.sum("rating_sum").over(running_window) / total_votes).alias("running_avg"),
        reaches_threshold.alias("reaches_threshold"),
    )


def detect_bursts(
    ratings: DataFrame, min_votes: int = 20, factor: int = 10, prior_days: int = 30
) -> DataFrame:
    """Find days when a movie's votes reach ``min_votes`` and ``factor`` times its trailing mean."""
    daily_totals = compute_movie_totals(
        ratings.filter(F.col("rating_date").isNotNull()), "rating_date"
    )
    date_window = Window.partitionBy("movie_id").orderBy(F.unix_date("rating_date"))
    prior_votes = F.sum("n_votes").over(date_window.rangeBetween(-prior_days, -1))
    n_votes = F.col("n_votes")
    return daily_totals.select(
        "movie_id",
        "rating_date",
        "n_votes",
        mean_rating().alias("avg_rating"),
        F.coalesce(prior_votes, F.lit(0)).alias("prior_votes"),
    ).filter(
        (n_votes >= min_votes) & (n_votes * prior_days >= factor * F.col("prior_votes"))
    )


def summarize_lateness(
    feed: DataFrame, late_after_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Count late, future-dated, undated and earlier-year feed rows per arrival date."""
    event_ts = F.col("ts")
    arrival_ts = F.unix_seconds("arrived_at")
    arrivals = feed.withColumn("arrival_date", utc_date(arrival_ts))
    return arrivals.groupBy("arrival_date").agg(
        F.count("*").alias("n_rows"),
        F.count_if(event_ts.isNull()).alias("n_undated"),
        F.count_if(event_ts < arrival_ts - late_after_seconds).alias("n_late"),
        F.count_if(event_ts > arrival_ts).alias("n_ahead"),
        F.count_if(event_ts < start_of_year(F.col("arrival_date"))).alias(
            "n_earlier_year"
        ),
        F.max(F.try_subtract(arrival_ts, event_ts)).alias("max_delay_seconds"),
    )
