"""Rating activity aggregated by event time. Redelivered rows are deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from reelmark.functions.catalog import genre_set
from reelmark.functions.dates import time_bucket
from reelmark.functions.votes import mean_rating
from reelmark.operators.cleaning import add_date_columns
from reelmark.operators.joins import lookup_join
from reelmark.rules import DEFAULT_RULES, Rules
from reelmark.sources.batch_tables import CompactingLog, Snapshot, hash_segment
from reelmark.sources.scratch import materialize
from reelmark.streaming.job import StreamJob, deduplicate_stream, filter_valid_ratings

GENRE_DAILY_TOTALS_SCHEMA = (
    "rating_date date, genre string, n_events bigint, rating_sum double"
)
SESSION_SCHEMA = "user_id bigint, first_ts bigint, last_ts bigint, n_events bigint, rating_sum double"


class GenreActivity(StreamJob):
    """Maintains the rating count and mean rating per UTC day and genre."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        movies: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder, rules)
        self._movies = movies.select("movie_id", "genres")
        self._days = Snapshot(spark, f"{folder}/genre_days", GENRE_DAILY_TOTALS_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        events_df = add_date_columns(_get_timestamped_events(stream_df, self.rules))
        return events_df.filter(F.col("rating_date").isNotNull())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        movie_daily_totals_df = batch_df.groupBy("movie_id", "rating_date").agg(
            F.count("*").alias("n_events"), F.sum("rating").alias("rating_sum")
        )
        increments_df = (
            materialize(movie_daily_totals_df, "movie-days")
            .join(self._movies, "movie_id")
            .withColumn("genre", F.explode(genre_set()))
        )

        def merge_totals(totals_df: DataFrame) -> DataFrame:
            combined_df = totals_df.union(increments_df.select(totals_df.columns))
            return combined_df.groupBy("rating_date", "genre").agg(*_sum_aggregations())

        self._days.update(merge_totals, version=batch_id)

    def result(self) -> DataFrame:
        return _with_avg_rating(self._days.read())


class RatingSessions(StreamJob):
    """Sessionizes each user's events. A session ends after more than ``gap_seconds`` of inactivity.

    Spark's session windows need a watermark and sort all of a user's events in one task. This job
    pre-aggregates events into gap-sized time buckets instead. Events in one bucket always share
    a session, so a user has at most one row per bucket regardless of rating volume.

    Sessions only grow or merge. Each batch logs the sessions it changed, and a logged session is
    superseded if and only if a larger session of the same user contains it. Compaction drops
    superseded sessions, so a user's row count is bounded by the time range, not the event count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = 1_800,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder, rules)
        self._gap_seconds = gap_seconds
        user_segment = hash_segment("user_id")
        self._log = CompactingLog(
            spark,
            f"{folder}/sessions",
            SESSION_SCHEMA,
            user_segment,
            _get_current_sessions,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _get_timestamped_events(stream_df, self.rules)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        bucket = time_bucket(F.col("ts"), self._gap_seconds + 1).alias("slot")
        buckets_df = batch_df.groupBy("user_id", bucket).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("n_events"),
            F.sum("rating").alias("rating_sum"),
        )
        new_df = materialize(buckets_df.drop("slot"), "slots")
        self._log.fold(before=batch_id)
        old_df = _get_current_sessions(
            lookup_join(
                self._log.read(batch_id, near=new_df), new_df, "user_id", "semi"
            )
        )
        intervals_df = old_df.withColumn("is_new", F.lit(False)).union(
            new_df.withColumn("is_new", F.lit(True))
        )
        self._log.write(
            batch_id, self._merge(intervals_df).filter("is_new").drop("is_new")
        )

    def result(self) -> DataFrame:
        return _with_avg_rating(_get_current_sessions(self._log.read()))

    def _merge(self, intervals_df: DataFrame) -> DataFrame:
        is_within_gap = (
            F.try_subtract(F.col("first_ts"), _max_previous_end_ts())
            <= self._gap_seconds
        )
        return (
            intervals_df.withColumn("opens", F.when(is_within_gap, 0).otherwise(1))
            .withColumn("session_no", F.sum("opens").over(_user_interval_window()))
            .groupBy("user_id", "session_no")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                *_sum_aggregations(),
                F.bool_or("is_new").alias("is_new"),
            )
            .drop("session_no")
        )


def _get_timestamped_events(stream_df: DataFrame, rules: Rules) -> DataFrame:
    """Return the valid ratings that have a timestamp, with redeliveries removed."""
    return deduplicate_stream(
        filter_valid_ratings(stream_df, rules).filter(F.col("ts").isNotNull())
    )


def _user_interval_window() -> WindowSpec:
    """Return a per-user window ordered by interval start, then by descending event count."""
    return Window.partitionBy("user_id").orderBy("first_ts", F.desc("n_events"))


def _max_previous_end_ts() -> Column:
    return F.max("last_ts").over(
        _user_interval_window().rowsBetween(Window.unboundedPreceding, -1)
    )


def _get_current_sessions(logged: DataFrame) -> DataFrame:
    """Return the logged sessions that are not contained in another session of the same user."""
    previous_end_ts = F.col("reach")
    sessions_df = logged.withColumn("reach", _max_previous_end_ts())
    return sessions_df.filter(
        previous_end_ts.isNull() | (previous_end_ts < F.col("first_ts"))
    ).drop("reach")


def _sum_aggregations() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_events", "rating_sum")]


def _with_avg_rating(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumn("avg_rating", mean_rating(count="n_events")).drop(
        "rating_sum"
    )
