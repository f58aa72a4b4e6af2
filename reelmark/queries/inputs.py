"""Shared input datasets for queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmark.operators import rankings
from reelmark.operators.cleaning import clean, repartition_by_pair
from reelmark.operators.genres import explode_ratings_by_genre
from reelmark.sources.csv_files import CsvLayout
from reelmark.sources.schemas import RATING_KEY
from reelmark.sources.scratch import materialize_and_release, new_folder
from reelmark.sources.tables import RawTables
from reelmark.sources.year_table import YearTable, repartition_by_year

USER_MOVIE_RATING_COLUMNS = (*RATING_KEY, "rating")


def materialize_clean_ratings(
    tables: RawTables, columns: Sequence[str] = USER_MOVIE_RATING_COLUMNS
) -> DataFrame:
    """Materialize ``columns`` of the clean ratings for a query that scans them several times."""
    return materialize_and_release(
        clean(tables.ratings).select(*columns), "clean-ratings"
    )


def load_genre_ratings(
    tables: RawTables, columns: Sequence[str] = USER_MOVIE_RATING_COLUMNS
) -> DataFrame:
    """Return ``columns`` of the clean ratings, exploded to one row per rating and genre."""
    ratings = clean(repartition_by_pair(tables.ratings)).select(*columns)
    return explode_ratings_by_genre(ratings, tables.movies, skew_of=tables.ratings)


def create_silver_table(spark: SparkSession) -> YearTable:
    """Return a handle to a silver table in a new scratch directory."""
    return YearTable(spark, new_folder(spark, "silver"))


def materialize_silver(tables: RawTables) -> YearTable:
    """Write the clean ratings to a new silver table partitioned by year."""
    silver = create_silver_table(tables.spark)
    silver.overwrite(repartition_by_year(clean(tables.ratings)))
    return silver


def compute_clean_totals(raw: DataFrame) -> DataFrame:
    """Return the count and sum of each movie's clean ratings."""
    return rankings.compute_movie_totals(clean(raw))


def compute_catalog_means(raw: DataFrame, movies: DataFrame) -> DataFrame:
    """Return catalog rows and rounded means for movies whose clean votes meet the threshold."""
    return rankings.with_genres(
        rankings.compute_eligible_means(compute_clean_totals(raw)), movies
    )


def restore_csv_files(lines: DataFrame, layout: CsvLayout) -> str:
    """Restore a table of archived lines to CSV files in a new directory and return its path."""
    output_dir = new_folder(lines.sparkSession, f"{layout.kind}-csv")
    layout.restore(lines, output_dir)
    return output_dir
