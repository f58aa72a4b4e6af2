"""Movie catalog operators: latest changes, version history and duplicate title detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.functions.catalog import normalize_name
from reelmark.operators.joins import lookup_join
from reelmark.operators.ordering import add_window_columns
from reelmark.sources.schemas import MOVIE_COLUMNS
from reelmark.sources.scratch import materialize

CHANGE_COLUMNS = ["change_id", *MOVIE_COLUMNS, "is_deleted", "changed_at"]


def catalog_to_changes(movies: DataFrame) -> DataFrame:
    """Convert catalog rows to change records with null timestamps, which sort before real changes."""
    return movies.select(
        F.lit(None).cast("long").alias("change_id"),
        *MOVIE_COLUMNS,
        F.lit(False).alias("is_deleted"),
        F.lit(None).cast("timestamp").alias("changed_at"),
    )


def get_latest_changes(changes: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest change per movie and ``group_cols``, breaking ties by highest ``change_id``."""
    latest = F.max_by(F.struct(*CHANGE_COLUMNS), F.struct("changed_at", "change_id"))
    return (
        changes.groupBy("movie_id", *group_cols)
        .agg(latest.alias("change"))
        .select("change.*")
    )


def build_version_history(movies: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every version of each catalog entry with its validity period (SCD Type 2)."""
    change_log = catalog_to_changes(movies).unionByName(
        get_latest_changes(changes, "changed_at")
    )
    versions = add_window_columns(
        change_log,
        ["movie_id"],
        ["changed_at"],
        running={"version_no": (~F.col("is_deleted")).cast("int")},
        following={"valid_to": F.col("changed_at")},
    )
    return versions.filter(~F.col("is_deleted")).select(
        "movie_id",
        F.col("version_no").cast("int"),
        "title",
        "genres",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def get_listing_changes(movies: DataFrame, changes: DataFrame) -> DataFrame:
    """Return movies that the changes add to the catalog (``recovered``) or delete (``orphaned``)."""
    existing_movies = movies.select("movie_id", F.lit(True).alias("was_listed"))
    return (
        get_latest_changes(changes)
        .join(existing_movies, "movie_id", "left")
        .filter(F.col("is_deleted") == F.col("was_listed").isNotNull())
        .withColumn(
            "status", F.when(F.col("is_deleted"), "orphaned").otherwise("recovered")
        )
        .select("movie_id", "status")
    )


def find_duplicate_titles(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Return entries with duplicate titles, ignoring case, padding and Unicode composition.

    ``main_movie_id`` is the entry with the most votes in each group, with ties broken by lowest id.
    """
    normalized = movies.select(
        "movie_id", "title", normalize_name("title").alias("name")
    ).filter("name <> ''")
    entries = normalized.join(totals.select("movie_id", "n_votes"), "movie_id", "left")
    entries = materialize(entries.fillna(0, ["n_votes"]), "titles")
    duplicates = entries.groupBy("name").agg(
        F.min_by("movie_id", F.struct(-F.col("n_votes"), "movie_id")).alias(
            "main_movie_id"
        ),
        F.count("*").alias("n_entries"),
        F.sum("n_votes").alias("combined_votes"),
    )
    duplicates = materialize(duplicates.filter(F.col("n_entries") > 1), "twin-titles")
    return lookup_join(entries, duplicates, "name").drop("name")
