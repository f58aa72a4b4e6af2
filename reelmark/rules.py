"""Business rules shared by all jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Thresholds for validating ratings and ranking movies.

    Attributes:
        min_rating: Lowest valid rating, inclusive.
        max_rating: Highest valid rating, inclusive.
        min_votes: Minimum number of ratings for a movie's average to be considered reliable.
        top_n: Number of top movies to keep per genre, year or decade.
    """

    min_rating: float = 0.5
    max_rating: float = 5.0
    min_votes: int = 50
    top_n: int = 3

    def __post_init__(self) -> None:
        if not self.min_rating <= self.max_rating:
            raise ValueError(
                f"the rating range {self.min_rating} to {self.max_rating} is empty"
            )
        if self.min_votes < 1 or self.top_n < 1:
            raise ValueError("min_votes and top_n must be at least 1")


DEFAULT_RULES = Rules()
