"""Streaming ingestion jobs that validate, deduplicate and upsert ratings into the silver layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.functions.dates import utc_date
from reelmark.functions.votes import in_range, is_complete
from reelmark.operators import integrity
from reelmark.operators.cleaning import drop_incomplete
from reelmark.operators.joins import lookup_join
from reelmark.plans.silver import merge_into_silver
from reelmark.rules import DEFAULT_RULES, Rules
from reelmark.session import cached, run_concurrently
from reelmark.sources import schemas
from reelmark.sources.batch_tables import BatchLog, CompactingLog, hash_segment
from reelmark.sources.scratch import materialize
from reelmark.sources.year_table import YearTable
from reelmark.streaming.job import StreamJob, deduplicate_stream, filter_valid_ratings


class SilverUpsert(StreamJob):
    """Upserts a stream of raw ratings into a silver table, by default ``<folder>/silver``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        silver_path: str | None = None,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder, rules)
        self.silver = YearTable(spark, silver_path or f"{folder}/silver")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_into_silver(batch_df, self.silver, self.rules)

    def result(self) -> DataFrame:
        return self.silver.read()


class EventDeduplicator(StreamJob):
    """Deduplicates complete rating events and appends them to ``<folder>/events``."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder, rules)
        self._events = BatchLog(spark, f"{folder}/events", schemas.RATINGS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(drop_incomplete(stream_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._events.write(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._events.read()


class QualityRouter(StreamJob):
    """Routes valid rows to ``accepted`` and invalid rows to ``quarantine`` with a reason."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        movies: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder, rules)
        self._listed = movies.select(
            "movie_id", F.lit(True).alias("is_listed")
        ).distinct()
        self.accepted = BatchLog(spark, f"{folder}/accepted", schemas.RATING_FEED)
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine", f"{schemas.RATING_FEED}, route string"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        rejection_reason = (
            F.when(~is_complete(), "incomplete")
            .when(~in_range(self.rules), "out_of_range")
            .when(F.col("is_listed").isNull(), "orphan")
        )
        joined_df = lookup_join(batch_df, self._listed, "movie_id", "left")
        with cached(
            joined_df.select(*batch_df.columns, rejection_reason.alias("route"))
        ) as routed_df:
            is_valid = F.col("route").isNull()
            self.accepted.write(batch_id, routed_df.filter(is_valid).drop("route"))
            self.quarantine.write(batch_id, routed_df.filter(~is_valid))

    def result(self) -> DataFrame:
        """Return stored row counts by UTC arrival date and route."""
        accepted_df = self.accepted.read().withColumn("route", F.lit("accepted"))
        arrival_date = utc_date(F.unix_seconds("arrived_at")).alias("arrival_date")
        routed_df = accepted_df.unionByName(self.quarantine.read())
        return routed_df.groupBy(arrival_date, "route").agg(
            F.count("*").alias("n_rows")
        )


class OrphanRatingBuffer(StreamJob):
    """Buffers orphan ratings until their movie appears in the catalog change feed.

    Start the job with the rating feed and the change feed. Events are buffered in a table because
    a stream-stream join would keep the state for all of a movie's events in a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        movies: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder, rules)
        self._movies = movies
        movie_segment = hash_segment("movie_id")
        self._events = CompactingLog(
            spark, f"{folder}/orphan_events", schemas.RATINGS, movie_segment
        )
        self._arrivals = CompactingLog(
            spark, f"{folder}/new_movies", "movie_id bigint", movie_segment
        )
        self.released = BatchLog(spark, f"{folder}/released", schemas.RATINGS)

    def prepare(self, ratings_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Union both feeds into one stream, where movie arrivals have a null ``user_id``."""
        arrivals_df = changes_df.filter(~F.col("is_deleted")).select("movie_id")
        return filter_valid_ratings(ratings_df, self.rules).unionByName(
            arrivals_df, allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        unmatched_df = materialize(
            integrity.find_orphans(batch_df, self._movies).distinct(), "unknown"
        )
        is_rating = F.col("user_id").isNotNull()
        self._events.fold(before=batch_id)
        self._arrivals.fold(before=batch_id)
        prior_events_df = self._events.read(batch_id, near=unmatched_df)
        prior_movies_df = self._arrivals.read(batch_id, near=unmatched_df)
        arrivals_df = unmatched_df.filter(~is_rating).select("movie_id")
        new_events_df, new_movies_df = run_concurrently(
            self.spark,
            lambda: self._events.write(
                batch_id, unmatched_df.filter(is_rating).subtract(prior_events_df)
            ),
            lambda: self._arrivals.write(
                batch_id, arrivals_df.subtract(prior_movies_df)
            ),
        )

        new_matched_df = integrity.filter_to_catalog(
            new_events_df, prior_movies_df.union(new_movies_df)
        )
        prior_matched_df = integrity.filter_to_catalog(prior_events_df, new_movies_df)
        self.released.write(batch_id, new_matched_df.union(prior_matched_df))

    def waiting(self) -> DataFrame:
        """Return the buffered events whose movie has not arrived yet."""
        return integrity.find_orphans(self._events.read(), self._arrivals.read())

    def result(self) -> DataFrame:
        """Return all orphan events with a ``status`` of ``released`` or ``waiting``."""
        released_df = self.released.read().withColumn("status", F.lit("released"))
        return released_df.union(self.waiting().withColumn("status", F.lit("waiting")))
