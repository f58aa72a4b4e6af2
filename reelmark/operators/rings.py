"""Detect voting rings: groups of accounts that coordinate to raise or lower movie ratings.

Detection avoids pairwise account comparisons. It finds surges of same-direction votes per movie,
keeps the accounts whose activity is concentrated in surges, and links surges that share an account.

A detected ring needs review and is not proof of abuse. First-time raters who give a new release
similar ratings are indistinguishable from a ring and are reported as one.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmark.functions.dates import SECONDS_PER_HOUR, time_bucket
from reelmark.functions.votes import mean_rating, round_mean
from reelmark.operators.components import assign_groups
from reelmark.operators.joins import lookup_join
from reelmark.operators.rankings import compute_movie_totals
from reelmark.rules import DEFAULT_RULES, Rules
from reelmark.sources.schemas import RATING_COLUMNS
from reelmark.sources.scratch import materialize

SURGE_KEYS = ["movie_id", "direction", "first_slot"]


@dataclass(frozen=True)
class RingCriteria:
    """Thresholds for detecting vote surges and voting rings.

    Attributes:
        slot_seconds: Width of the time slots in which votes are counted.
        surge_reach: Slots on either side of the current slot in the surge window.
        usual_reach: Slots on either side used for the movie's baseline rate in that direction.
        min_factor: Minimum ratio of a surge's vote rate to the baseline rate.
        min_lean: Minimum distance of a surge's mean from the scale midpoint, where 1 is either end.
        min_accounts: Minimum number of suspicious accounts in a surge.
        min_share: Flag an account if at least this fraction of its ratings falls in surges.
        min_surges: Flag an account that is in at least this many surges, whatever else it rates.
    """

    slot_seconds: int = 6 * SECONDS_PER_HOUR
    surge_reach: int = 2
    usual_reach: int = 120
    min_factor: float = 8.0
    min_lean: float = 0.5
    min_accounts: int = 10
    min_share: float = 0.5
    min_surges: int = 3


def find_rings(
    ratings: DataFrame,
    criteria: RingCriteria = RingCriteria(),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per vote cast by a ring during a surge.

    ``ring_id`` is the ring's smallest user id, ``ring_size`` is its number of accounts, and
    ``direction`` says whether the vote pushes the movie's rating ``up`` or ``down``.
    """
    votes = materialize(_find_surge_votes(ratings, criteria, rules), "surge-votes")
    votes = lookup_join(
        votes, _find_suspicious_users(votes, ratings, criteria), "user_id", "semi"
    )
    surges = votes.groupBy(SURGE_KEYS).agg(
        F.count("*").alias("size"), F.min("user_id").alias("leader")
    )
    surges = materialize(
        surges.filter(F.col("size") >= criteria.min_accounts), "surges"
    )
    votes = materialize(lookup_join(votes, surges, SURGE_KEYS), "ring-votes")

    rings = assign_groups(
        votes.select("user_id").distinct(), votes.select("user_id", "leader")
    )
    rings = materialize(rings.toDF("user_id", "ring_id", "ring_size"), "rings")
    ring_votes = lookup_join(votes, rings, "user_id")
    return ring_votes.select("ring_id", "ring_size", *RATING_COLUMNS, "direction")


def compute_ring_impact(
    ratings: DataFrame, ring_votes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the mean rating with and without ring votes for each movie from `find_rings`.

    ``needs_rings`` flags movies that meet the vote threshold only because of ring votes.
    """
    ring_totals = compute_movie_totals(ring_votes).toDF(
        "movie_id", "n_ring_votes", "ring_sum"
    )
    n_organic = F.col("n_votes") - F.col("n_ring_votes")
    organic_mean = F.try_divide(F.col("rating_sum") - F.col("ring_sum"), n_organic)
    needs_rings = (F.col("n_votes") >= rules.min_votes) & (n_organic < rules.min_votes)
    return ring_totals.join(compute_movie_totals(ratings), "movie_id").select(
        "movie_id",
        "n_votes",
        "n_ring_votes",
        round_mean(mean_rating()).alias("avg_rating"),
        round_mean(organic_mean).alias("avg_without_rings"),
        needs_rings.alias("needs_rings"),
    )


def _find_surge_votes(
    ratings: DataFrame, criteria: RingCriteria, rules: Rules
) -> DataFrame:
    """Return ratings that fall in a surge of the same direction, with its ``first_slot``."""
    midpoint = (rules.min_rating + rules.max_rating) / 2
    # Unset clocks report 0 or -1, which would give unrelated votes the same timestamp.
    votes = ratings.filter(F.col("ts") > 0).select(
        *RATING_COLUMNS,
        F.when(F.col("rating") > midpoint, "up").otherwise("down").alias("direction"),
        time_bucket(F.col("ts"), criteria.slot_seconds).alias("slot"),
    )
    slot_window = Window.partitionBy("movie_id", "direction").orderBy("slot")
    surge_window = slot_window.rangeBetween(-criteria.surge_reach, criteria.surge_reach)
    baseline_window = slot_window.rangeBetween(
        -criteria.usual_reach, criteria.usual_reach
    )
    n_surge_slots = 2 * criteria.surge_reach + 1
    n_baseline_slots = 2 * (criteria.usual_reach - criteria.surge_reach)

    n_observed = F.sum("n_votes").over(surge_window)
    n_expected = (
        (F.sum("n_votes").over(baseline_window) - n_observed)
        * n_surge_slots
        / n_baseline_slots
    )
    deviation = F.abs(F.sum("rating_sum").over(surge_window) / n_observed - midpoint)
    is_surge = (
        (n_observed >= criteria.min_accounts)
        & (n_observed >= criteria.min_factor * n_expected)
        & (deviation >= criteria.min_lean * (rules.max_rating - midpoint))
    )
    continues_surge = (
        F.col("slot") - F.lag("slot").over(slot_window) <= criteria.surge_reach
    )
    start_slot = F.when(~F.coalesce(continues_surge, F.lit(False)), F.col("slot"))
    surge_slots = (
        compute_movie_totals(votes, "direction", "slot")
        .withColumn("is_surge", is_surge)
        .filter("is_surge")
        .withColumn("first_slot", F.max(start_slot).over(slot_window))
        .select(*SURGE_KEYS, "slot")
    )
    return lookup_join(
        votes,
        materialize(surge_slots, "surge-slots"),
        ["movie_id", "direction", "slot"],
    )


def _find_suspicious_users(
    surge_votes: DataFrame, ratings: DataFrame, criteria: RingCriteria
) -> DataFrame:
    """Return users whose fraction or count of surge votes meets the threshold in ``criteria``."""
    surge_counts = surge_votes.groupBy("user_id").agg(F.count("*").alias("n_surges"))
    user_ratings = lookup_join(ratings.select("user_id"), surge_counts, "user_id")
    meets_min_share = F.col("n_surges") >= criteria.min_share * F.col("count")
    meets_min_surges = F.col("n_surges") >= criteria.min_surges
    suspicious_users = (
        user_ratings.groupBy("user_id", "n_surges")
        .count()
        .filter(meets_min_share | meets_min_surges)
    )
    return materialize(suspicious_users.select("user_id"), "suspects")
