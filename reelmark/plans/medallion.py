"""End-to-end batch pipeline: raw ratings to silver, and silver to gold."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from reelmark.plans.gold import GoldTables, publish_gold
from reelmark.plans.silver import LoadReport, load_silver
from reelmark.rules import DEFAULT_RULES, Rules
from reelmark.session import cached
from reelmark.sources import files
from reelmark.sources.csv_files import MOVIES_CSV, RATINGS_CSV
from reelmark.sources.year_table import YearTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MedallionResult:
    """Result of a pipeline run. ``load`` is None if an earlier attempt already loaded silver."""

    load: LoadReport | None
    gold: GoldTables


@dataclass(frozen=True)
class MedallionPipeline:
    """A single pipeline run. Every output is fully overwritten, so reruns leave no stale data.

    If a scheduler passes the same ``run_id`` to each attempt, a retry skips the expensive silver
    stage when an earlier attempt completed it. Without a ``run_id``, silver is always rebuilt.
    """

    silver: YearTable
    gold_path: str
    rules: Rules = DEFAULT_RULES
    run_id: str | None = None
    strict: bool = False
    gold_files: int = 1

    def run(self, raw: DataFrame, movies: DataFrame) -> MedallionResult:
        """Run the silver and gold stages."""
        return MedallionResult(self.build_silver(raw), self.build_gold(movies))

    def build_silver(self, raw: DataFrame) -> LoadReport | None:
        """Clean ``raw`` and load it into the silver table, unless this run already has."""
        spark = self.silver.spark
        marker_path = self.silver.state_path("loaded_by")
        signature = json.dumps({"run_id": self.run_id, **asdict(self.rules)})
        if (
            self.run_id is not None
            and files.read_marker(spark, marker_path) == signature
        ):
            logger.info("run %s has already loaded %s", self.run_id, self.silver.path)
            return None
        files.write_note(spark, marker_path)
        report = load_silver(raw, self.silver, self.rules)
        files.write_note(spark, marker_path, signature)
        return report

    def build_gold(self, movies: DataFrame) -> GoldTables:
        """Publish the rankings from the stored silver table."""
        self.silver.recover()
        return publish_gold(
            self.silver.read(),
            movies,
            self.gold_path,
            self.rules,
            self.strict,
            self.gold_files,
        )


def run_from_csv(
    spark: SparkSession,
    ratings_csv: str,
    movies_csv: str,
    silver_path: str,
    gold_path: str,
    rules: Rules = DEFAULT_RULES,
    run_id: str | None = None,
    strict: bool = False,
    gold_files: int = 1,
) -> MedallionResult:
    """Run the full pipeline on rating and catalog CSV files or directories.

    A ``strict`` run fails on an invalid file header and on ratings of unknown movies.
    """
    job = MedallionPipeline(
        YearTable(spark, silver_path), gold_path, rules, run_id, strict, gold_files
    )
    raw = RATINGS_CSV.read(spark, ratings_csv, check_header=strict)
    with cached(MOVIES_CSV.read(spark, movies_csv, check_header=strict)) as movies:
        return job.run(raw, movies)
