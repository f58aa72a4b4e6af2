"""Publish the three gold rankings from clean ratings and the catalog."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelmark.functions.votes import ranking_order
from reelmark.operators import integrity, rankings
from reelmark.rules import DEFAULT_RULES, Rules
from reelmark.session import cached, run_concurrently
from reelmark.sources.files import read_table
from reelmark.sources.sorted_table import write_sorted

logger = logging.getLogger(__name__)

# Maximum number of orphan movie ids to log; the stored report has all of them.
ORPHAN_IDS_IN_LOG = 20


class OrphanRatingsError(RuntimeError):
    """Raised in strict mode when ratings reference movies missing from the catalog."""


@dataclass(frozen=True)
class GoldTables:
    """The published tables as read back from storage, plus the report on excluded orphans."""

    top_rated: DataFrame
    with_genres: DataFrame
    top_per_genre: DataFrame
    orphan_movies: DataFrame
    n_orphans: int


def publish_gold(
    ratings: DataFrame,
    movies: DataFrame,
    path: str,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
    n_files: int = 1,
) -> GoldTables:
    """Overwrite ``top_rated``, ``with_genres`` and ``top_per_genre`` under ``path``.

    Ratings are scanned once; the integrity check and all rankings reuse the per-movie totals.
    Orphan ratings are reported and excluded; with ``strict``, they fail the run before publishing.
    Each table is written as one sorted file, or as ``n_files`` sorted, range-partitioned files.
    """
    with cached(rankings.compute_movie_totals(ratings)) as totals:
        orphan_movies, n_orphans = _report_orphans(
            totals, movies, f"{path}/_reports/orphan_movies"
        )
        if strict and n_orphans:
            raise OrphanRatingsError(
                f"{n_orphans} ratings have no movie in the catalog"
            )
        top_rated = rankings.top_rated(totals, movies, rules)
        with cached(
            rankings.with_genres(rankings.compute_eligible_means(totals, rules), movies)
        ) as rated_movies:
            order_by = ranking_order()
            published = run_concurrently(
                ratings.sparkSession,
                lambda: write_sorted(top_rated, f"{path}/top_rated", order_by, n_files),
                lambda: write_sorted(
                    rated_movies, f"{path}/with_genres", [*order_by, "title"], n_files
                ),
                lambda: publish_chart(
                    rated_movies, f"{path}/top_per_genre", rules, n_files
                ),
            )
    return GoldTables(*published, orphan_movies, n_orphans)


def publish_chart(
    rated_movies: DataFrame, path: str, rules: Rules = DEFAULT_RULES, n_files: int = 1
) -> DataFrame:
    """Overwrite ``path`` with the top movies per genre and return the table as read back."""
    ranked = rankings.top_per_genre(rated_movies, rules)
    return write_sorted(ranked, path, ["genre", "genre_rank"], n_files)


def _report_orphans(
    totals: DataFrame, movies: DataFrame, path: str
) -> tuple[DataFrame, int]:
    orphans = integrity.orphan_movies(totals, movies).hint("rebalance")
    observation = Observation()
    observed = orphans.observe(
        observation, F.zeroifnull(F.sum("n_orphans")).alias("n_orphans")
    )
    observed.write.mode("overwrite").parquet(path)
    report = read_table(totals.sparkSession, orphans.schema, path)
    n_orphans = observation.get["n_orphans"]
    if n_orphans:
        top_orphans = report.orderBy(F.desc("n_orphans"), "movie_id").take(
            ORPHAN_IDS_IN_LOG
        )
        movie_ids = [row.movie_id for row in top_orphans]
        logger.warning(
            "%d orphan ratings, most of movies %s; all ids: %s",
            n_orphans,
            movie_ids,
            path,
        )
    else:
        logger.info("0 orphan ratings")
    return report, n_orphans
