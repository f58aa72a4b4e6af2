"""Readers for the raw Parquet tables, and helpers for creating small or empty DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmark.sources import files, schemas


@dataclass(frozen=True)
class RawTables:
    """A folder that holds each raw table as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def ratings(self) -> DataFrame:
        """The rating history, one row per submitted rating."""
        return self._read("ratings", schemas.RATINGS)

    @property
    def movies(self) -> DataFrame:
        """The catalog as of the end of the rating history, one row per movie."""
        return self._read("movies", schemas.MOVIES)

    @property
    def rating_feed(self) -> DataFrame:
        """Ratings received since the end of the history, one row per delivery."""
        return self._read("rating_feed", schemas.RATING_FEED)

    @property
    def ratings_with_feed(self) -> DataFrame:
        """The union of the rating history and the rating feed."""
        return self.ratings.unionByName(self.rating_feed.select(schemas.RATING_COLUMNS))

    @property
    def movie_changes(self) -> DataFrame:
        """Catalog changes made since the end of the history."""
        return self._read("movie_changes", schemas.MOVIE_CHANGES)

    @property
    def rating_lines(self) -> DataFrame:
        """Archived rating CSV files, one row per line."""
        return self._read("rating_lines", schemas.CSV_LINES)

    @property
    def movie_lines(self) -> DataFrame:
        """Archived catalog CSV files, one row per line."""
        return self._read("movie_lines", schemas.CSV_LINES)

    def _read(self, name: str, schema: str) -> DataFrame:
        return files.read_table(self.spark, schema, f"{self.folder}/{name}.parquet")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a report, that can be read without a Python worker."""
    if not rows:
        return create_empty_df(spark, schema)
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: list(values)
        for name, values in zip(struct_type.names, zip(*rows), strict=True)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
