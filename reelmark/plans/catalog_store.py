"""Persistent storage for the movie catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.operators.catalog import (
    CHANGE_COLUMNS,
    catalog_to_changes,
    get_latest_changes,
)
from reelmark.sources import schemas
from reelmark.sources.batch_tables import Snapshot


class CatalogStore:
    """A movie catalog that merges changes idempotently, regardless of arrival order.

    The latest change for each movie is retained, including tombstones, so that stale changes
    arriving late can be detected and ignored.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._entries = Snapshot(spark, path, schemas.MOVIE_CHANGES)

    def load(self, movies: DataFrame) -> None:
        """Overwrite the catalog with ``movies``, which are treated as older than any change."""
        self._entries.update(lambda _: catalog_to_changes(movies))

    def merge(self, changes: DataFrame) -> None:
        """Apply inserts, updates and deletes."""
        incoming = changes.select(CHANGE_COLUMNS)
        self._entries.update(
            lambda existing: get_latest_changes(existing.unionByName(incoming))
        )

    def read(self) -> DataFrame:
        """Return the current catalog, excluding deleted movies."""
        return (
            self._entries.read()
            .filter(~F.col("is_deleted"))
            .select(schemas.MOVIE_COLUMNS)
        )
