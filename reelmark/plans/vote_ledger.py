"""Update movie totals incrementally from rating batches, without reaggregating the history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.functions.votes import ranking_order, in_range
from reelmark.operators import rankings
from reelmark.operators.cleaning import latest_per_pair, get_rows_to_upsert
from reelmark.rules import DEFAULT_RULES, Rules
from reelmark.sources import files, schemas
from reelmark.sources.batch_tables import CompactingLog, Snapshot, hash_segment
from reelmark.sources.scratch import scratch_scope
from reelmark.sources.sorted_table import write_sorted

VOTE_LOG_SCHEMA = f"{schemas.RATINGS}, old_rating double, old_ts bigint"


class VoteLedger:
    """State for incremental rankings: a log of upserted votes and the totals per movie.

    Each batch looks up its user-movie pairs, logs the rows that are new or supersede stored votes,
    and applies the resulting deltas to the totals.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.rules = rules
        self._receipts = f"{path}/counted"
        segment = hash_segment("user_id")
        self._votes = CompactingLog(
            spark, f"{path}/votes", VOTE_LOG_SCHEMA, segment, latest_per_pair
        )
        self._totals = Snapshot(spark, f"{path}/totals", schemas.MOVIE_TOTALS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch of raw ratings. Idempotent per ``batch_id``; new ids must increase."""
        # An interrupted run may have logged the last batch without updating the totals.
        for logged_id in self._votes.recent_batches()[-1:]:
            if not self._totals.has_reached(logged_id):
                self._count(self._votes.read_batches([logged_id]), logged_id)
        if files.exists(self.spark, f"{self._receipts}/{batch_id}"):
            return
        if self._totals.has_reached(batch_id):
            raise ValueError(
                f"batch {batch_id} is new but not above batch {self._totals.version}"
            )
        self._votes.fold(before=batch_id)
        with scratch_scope(self.spark):
            upserts = self._votes.write(
                batch_id, get_rows_to_upsert(self._votes.read(near=batch), batch)
            )
        self._count(upserts, batch_id)

    def totals(self) -> DataFrame:
        """Return ``n_votes`` and ``rating_sum`` over each movie's clean ratings."""
        return self._totals.read()

    def _count(self, upserts: DataFrame, batch_id: int) -> None:
        deltas = upserts.select(
            "movie_id",
            self._difference(F.lit(1), F.lit(1)).cast("long").alias("n_votes"),
            self._difference(F.col("rating"), F.col("old_rating")).alias("rating_sum"),
        )

        def apply_deltas(totals: DataFrame) -> DataFrame:
            sums = [F.sum(name).alias(name) for name in ("n_votes", "rating_sum")]
            updated = totals.unionByName(deltas).groupBy("movie_id").agg(*sums)
            return updated.filter(F.col("n_votes") > 0)

        files.write_note(self.spark, f"{self._receipts}/{batch_id}")
        self._totals.update(apply_deltas, version=batch_id)

    def _difference(self, new: Column, old: Column) -> Column:
        increment = F.when(in_range(self.rules), new).otherwise(0)
        return increment - F.when(in_range(self.rules, "old_rating"), old).otherwise(0)


def refresh_top_rated(
    ledger: VoteLedger, batch: DataFrame, batch_id: int, movies: DataFrame, path: str
) -> DataFrame:
    """Apply a batch, overwrite the top-rated table at ``path`` and return the stored table."""
    ledger.apply(batch, batch_id)
    top_rated = rankings.top_rated(ledger.totals(), movies, ledger.rules)
    return write_sorted(top_rated, path, ranking_order())
