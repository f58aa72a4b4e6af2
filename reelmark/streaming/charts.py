"""Streaming jobs that maintain the per-genre and trending movie charts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmark.functions.dates import utc_date
from reelmark.operators import rankings
from reelmark.operators.joins import lookup_join
from reelmark.operators.ordering import top_n_per_group
from reelmark.operators.sifting import rows_with_keys
from reelmark.plans.gold import publish_chart
from reelmark.plans.vote_ledger import VoteLedger
from reelmark.rules import DEFAULT_RULES, Rules
from reelmark.sources.batch_tables import CompactingLog, Snapshot, hash_segment
from reelmark.sources.files import read_table
from reelmark.sources.schemas import RATING_KEY
from reelmark.streaming.job import StreamJob, filter_valid_ratings

GENRE_CHART_SCHEMA = "genre string, genre_rank int, movie_id bigint, title string, avg_rating double, n_votes bigint"
RATING_DAYS_SCHEMA = "user_id bigint, movie_id bigint, day date"
RATER_INCREMENTS_SCHEMA = (
    "movie_id bigint, first_window int, last_window int, n_raters bigint"
)
TRENDS_SCHEMA = "window_start date, trend_rank int, movie_id bigint, n_raters bigint"

DAYS_PER_SEGMENT = 32


class GenreChart(StreamJob):
    """Overwrites ``<folder>/top_per_genre`` after each batch with the top-rated movies so far."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        movies: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder, rules)
        self._movies = movies
        self._ledger = VoteLedger(spark, f"{folder}/ledger", rules)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._ledger.apply(batch_df, batch_id)
        means_df = rankings.compute_eligible_means(self._ledger.totals(), self.rules)
        enriched_df = rankings.with_genres(means_df, self._movies)
        publish_chart(enriched_df, f"{self.folder}/top_per_genre", self.rules)

    def result(self) -> DataFrame:
        return read_table(
            self.spark, GENRE_CHART_SCHEMA, f"{self.folder}/top_per_genre"
        )


class TrendingChart(StreamJob):
    """Tracks the movies with the most distinct raters in windows that slide by one UTC day.

    Storing each rater once per window would multiply the state size by the window length.
    Instead, the job logs the days on which a user rated a movie. A new day increments the movie's
    rater count over a contiguous range of windows: those not covered by another day of the same
    (user, movie) pair. Identical ranges are aggregated before they are exploded into windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_days: int = 7,
        size: int = 10,
        min_raters: int = 5,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder, rules)
        self._window_days = window_days
        self._size = size
        self._min_raters = min_raters
        date_segment = F.floor(F.unix_date("day") / max(DAYS_PER_SEGMENT, window_days))
        self._days = CompactingLog(
            spark, f"{folder}/rating_days", RATING_DAYS_SCHEMA, date_segment
        )
        movie_segment = hash_segment("movie_id")
        self._gains = CompactingLog(
            spark,
            f"{folder}/gains",
            RATER_INCREMENTS_SCHEMA,
            movie_segment,
            _sum_by_window_range,
        )
        self._chart = Snapshot(spark, f"{folder}/chart", TRENDS_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        day = utc_date(F.col("ts")).alias("day")
        return (
            filter_valid_ratings(stream_df, self.rules)
            .select(*RATING_KEY, day)
            .dropna()
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.fold(before=batch_id)
        self._gains.fold(before=batch_id)
        new_days_df = self._days.write(batch_id, batch_df.distinct())
        # Only days less than one window length from a new day can share a window with it.
        lookup_days = F.array(
            *(F.date_add("day", step * self._window_days) for step in (-1, 0, 1))
        )
        nearby_days_df = self._days.read(
            batch_id, near=new_days_df.select(F.explode(lookup_days).alias("day"))
        )
        old_days_df = rows_with_keys(nearby_days_df, new_days_df.select(RATING_KEY))
        increments_df = self._gains.write(
            batch_id, self._gained_windows(old_days_df, new_days_df)
        )
        updated_movies_df = increments_df.select("movie_id").distinct()
        updated_counts_df = (
            lookup_join(
                self._gains.read(near=increments_df),
                updated_movies_df,
                "movie_id",
                "semi",
            )
            .withColumn(
                "window_start", F.explode(F.sequence("first_window", "last_window"))
            )
            .groupBy("window_start", "movie_id")
            .agg(F.sum("n_raters").alias("n_raters"))
            .filter(F.col("n_raters") >= self._min_raters)
            .withColumn("window_start", F.date_from_unix_date("window_start"))
        )

        # Counts never decrease, so the previous chart plus the updated counts cover the new top N.
        def merge_chart(chart_df: DataFrame) -> DataFrame:
            grouped = updated_counts_df.union(
                chart_df.select(updated_counts_df.columns)
            ).groupBy("window_start", "movie_id")
            counts_df = grouped.agg(F.max("n_raters").alias("n_raters"))
            sort_cols = [F.desc("n_raters"), F.asc("movie_id")]
            return top_n_per_group(
                counts_df, ["window_start"], sort_cols, self._size, "trend_rank"
            )

        self._chart.update(merge_chart)

    def result(self) -> DataFrame:
        return self._chart.read()

    def _gained_windows(
        self, old_days_df: DataFrame, new_days_df: DataFrame
    ) -> DataFrame:
        day = F.unix_date("day")
        user_movie_window = Window.partitionBy(RATING_KEY)
        previous_day = F.lag(day).over(user_movie_window.orderBy("day"))
        next_old_day = F.min(F.when(F.col("is_old"), day)).over(
            user_movie_window.orderBy(F.desc("day"))
        )
        return (
            old_days_df.withColumn("is_old", F.lit(True))
            .union(new_days_df.withColumn("is_old", F.lit(False)))
            .select(
                "movie_id",
                F.greatest(day - self._window_days + 1, previous_day + 1).alias(
                    "first_window"
                ),
                F.least(day, next_old_day - self._window_days).alias("last_window"),
            )
            .filter(F.col("first_window") <= F.col("last_window"))
            .groupBy("movie_id", "first_window", "last_window")
            .agg(F.count("*").alias("n_raters"))
        )


def _sum_by_window_range(gains: DataFrame) -> DataFrame:
    grouped = gains.groupBy("movie_id", "first_window", "last_window")
    return grouped.agg(F.sum("n_raters").alias("n_raters"))
