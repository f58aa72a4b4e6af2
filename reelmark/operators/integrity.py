"""Format checks for input files and referential integrity checks between ratings and catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.operators.joins import lookup_join
from reelmark.sources.csv_files import CsvLayout, is_header, is_record
from reelmark.sources.schemas import MOVIE_COLUMNS, RATING_COLUMNS


def find_orphans(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the raw or clean ratings whose movie is missing from the catalog."""
    return lookup_join(ratings, movies, "movie_id", "anti").select(ratings.columns)


def filter_to_catalog(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the raw or clean ratings whose movie is in the catalog."""
    return lookup_join(ratings, movies, "movie_id", "semi").select(ratings.columns)


def orphan_movies(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rated movie ids missing from the catalog, with their orphaned rating counts."""
    missing = totals.join(movies.select("movie_id"), "movie_id", "anti")
    return missing.select("movie_id", F.col("n_votes").alias("n_orphans"))


def build_integrity_report(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Build a one-row report on referential integrity between ratings and the catalog."""
    entry_counts = movies.groupBy("movie_id").agg(F.count("*").alias("n_entries"))
    is_orphan = F.col("n_entries").isNull()
    counts = totals.join(entry_counts, "movie_id", "full").agg(
        F.sum("n_votes").alias("n_ratings"),
        F.sum(F.when(is_orphan, F.col("n_votes"))).alias("n_orphans"),
        F.count_if(is_orphan).alias("n_orphan_movies"),
        F.sum("n_entries").alias("n_movies"),
        F.sum(F.when(F.col("n_votes").isNull(), F.col("n_entries"))).alias(
            "n_unrated_movies"
        ),
    )
    return counts.fillna(0).withColumn("is_consistent", F.col("n_orphans") == 0)


def compare_year_checksums(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare two sets of clean ratings by year, returning row counts and whether they differ.

    Each side is reduced to a count and a 64-bit checksum per year, so no rating is shuffled.
    """

    def compute_checksums(ratings: DataFrame, side: str) -> DataFrame:
        checksum = F.bit_xor(F.xxhash64(*RATING_COLUMNS)).alias("checksum")
        return ratings.groupBy("rating_year").agg(
            F.count("*").alias(f"n_{side}"), checksum
        )

    checksums = compute_checksums(stored, "stored").unionByName(
        compute_checksums(expected, "expected"), allowMissingColumns=True
    )
    n_stored, n_expected = (
        F.zeroifnull(F.sum(name)) for name in ("n_stored", "n_expected")
    )
    return checksums.groupBy("rating_year").agg(
        n_stored.alias("n_stored"),
        n_expected.alias("n_expected"),
        ((n_stored != n_expected) | (F.bit_xor("checksum") != 0)).alias("is_stale"),
    )


def find_key_violations(movies: DataFrame) -> DataFrame:
    """Find duplicate or null catalog ids, with their counts of rows and distinct versions."""
    versions = movies.groupBy(MOVIE_COLUMNS).agg(F.count("*").alias("n_copies"))
    key_counts = versions.groupBy("movie_id").agg(
        F.sum("n_copies").alias("n_rows"), F.count("*").alias("n_versions")
    )
    return key_counts.filter((F.col("n_rows") > 1) | F.col("movie_id").isNull())


def audit_files(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Validate each CSV file's header and count its records, blank lines and malformed lines."""
    line = F.col("raw_line")
    audit = lines.groupBy("file_name").agg(
        F.bool_or(is_header() & (line == layout.header)).alias("header_ok"),
        F.count_if(~is_header() & ~is_record()).alias("n_blank"),
        F.count_if(is_record()).alias("n_records"),
        F.count_if(is_record() & layout.is_malformed(line)).alias("n_malformed"),
    )
    return audit.select(F.lit(layout.kind).alias("file_kind"), "*")
