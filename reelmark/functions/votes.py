"""Expressions over rating rows and their aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmark.rules import DEFAULT_RULES, Rules


def is_complete() -> Column:
    """Check that a row has a user, a movie and a non-NaN rating. ``ts`` may be null."""
    return (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("rating").isNotNull()
        & ~F.isnan("rating")
    )


def in_range(rules: Rules = DEFAULT_RULES, column: str = "rating") -> Column:
    """Check that a rating is within the valid range, inclusive."""
    return F.col(column).between(rules.min_rating, rules.max_rating)


def clip_to_range(value: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Clip ``value`` to the valid rating range."""
    return F.least(F.greatest(value, F.lit(rules.min_rating)), F.lit(rules.max_rating))


def vote_precedence() -> Column:
    """Return the sort key for deduplicating ratings per user and movie. The highest is kept.

    Structs compare field by field with nulls lowest, so the latest rating takes precedence over
    those with earlier or null timestamps. Ties are broken by the higher rating.
    """
    return F.struct("ts", "rating")


def latest_first() -> list[Column]:
    """Return the sort order that puts the row with the highest `vote_precedence` first."""
    return [F.desc_nulls_last("ts"), F.desc("rating")]


def mean_rating(total: str = "rating_sum", count: str = "n_votes") -> Column:
    """Compute the mean from a sum and a count, or null if the count is zero."""
    return F.try_divide(total, count)


def round_mean(mean: Column) -> Column:
    """Round a mean half up to two decimals.

    Rounding to twelve decimals first removes floating-point summation error, which would
    otherwise make the result depend on row order when the mean is exactly at a rounding midpoint.
    """
    return F.round(F.round(mean, 12), 2)


def rmse(prediction: Column) -> Column:
    """Compute the aggregate root mean squared error of ``prediction`` against ``rating``."""
    return F.sqrt(F.avg((F.col("rating") - prediction) ** 2))


def ranking_order() -> list[Column]:
    """Return the total order for all movie rankings: highest average, most votes, lowest id."""
    return [F.desc("avg_rating"), F.desc("n_votes"), F.asc("movie_id")]
