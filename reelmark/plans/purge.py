"""Purge users from silver and gold, and report the effect on vote counts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.functions.votes import round_mean
from reelmark.operators.joins import lookup_join
from reelmark.plans.gold import publish_gold
from reelmark.plans.silver import add_partition_columns
from reelmark.rules import DEFAULT_RULES, Rules
from reelmark.sources import files
from reelmark.sources.scratch import materialize
from reelmark.sources.year_table import YEAR_COLUMN, YearTable, repartition_by_year


def find_dormant_users(
    history: DataFrame, feed: DataFrame, since: datetime
) -> DataFrame:
    """Return users absent from ``feed`` whose last raw rating in ``history`` predates ``since``.

    Users with only null or non-positive timestamps cannot be dated and are never dormant.
    """
    last_seen = (
        history.dropna(subset="user_id").groupBy("user_id").agg(F.max("ts").alias("ts"))
    )
    inactive = last_seen.filter(
        (F.col("ts") > 0) & (F.col("ts") < int(since.timestamp()))
    )
    return inactive.select("user_id").join(
        feed.select("user_id").distinct(), "user_id", "anti"
    )


def purge_users(
    users: DataFrame,
    silver: YearTable,
    movies: DataFrame,
    gold_path: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rewrite ``silver`` without ``users``, republish gold, and return a before/after report.

    The report has a row for each silver year and top-rated movie present before the purge.
    Silver is fully overwritten, because its withheld and retired files also contain ratings. The
    retained rows are staged first, so the next call can complete an interrupted purge.
    """
    spark = silver.spark
    _restore_from_staging(silver, rules)
    before = materialize(_collect_table_stats(silver, gold_path), "before-purge")
    existing = silver.read_with_files().drop("file")
    retained = lookup_join(
        existing, materialize(users, "erased-users"), "user_id", "anti"
    )
    retained.write.mode("overwrite").parquet(_staging_path(silver, "rows"))
    files.write_note(spark, _staging_path(silver, "pending"), "rows")
    _restore_from_staging(silver, rules)
    publish_gold(silver.read(), movies, gold_path, rules)

    after = _collect_table_stats(silver, gold_path).toDF(
        "key", "votes_after", "avg_after"
    )
    report = before.join(after, "key", "left").select(
        "key.*",
        F.col("n_votes").alias("votes_before"),
        F.zeroifnull("votes_after").alias("votes_after"),
        "avg_after",
    )
    return materialize(report, "purge-report")


def _restore_from_staging(silver: YearTable, rules: Rules) -> None:
    """Overwrite ``silver`` with the staged rows, if they are fully written and still pending."""
    spark = silver.spark
    marker_path = _staging_path(silver, "pending")
    if files.read_marker(spark, marker_path):
        retained = spark.read.parquet(files.literally(_staging_path(silver, "rows")))
        silver.overwrite(repartition_by_year(add_partition_columns(retained, rules)))
        files.write_note(spark, marker_path)
    silver.recover()


def _collect_table_stats(silver: YearTable, gold_path: str) -> DataFrame:
    """Return the vote count and mean per silver year and top-rated movie, identified by ``key``."""
    mean = round_mean(F.avg("rating")).alias("avg_rating")
    year_stats = (
        silver.read().groupBy(YEAR_COLUMN).agg(F.count("*").alias("n_votes"), mean)
    )
    top_rated = silver.spark.read.parquet(files.literally(f"{gold_path}/top_rated"))
    stats = year_stats.withColumn("layer", F.lit("silver")).unionByName(
        top_rated.withColumn("layer", F.lit("gold")), allowMissingColumns=True
    )
    return stats.select(
        F.struct("layer", YEAR_COLUMN, "movie_id").alias("key"), "n_votes", "avg_rating"
    )


def _staging_path(silver: YearTable, name: str) -> str:
    return f"{silver.path.rstrip('/')}_purge/{name}"
