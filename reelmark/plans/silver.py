"""Full loads, incremental merges and backfills for the silver table of clean ratings."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelmark.functions.dates import utc_year
from reelmark.functions.votes import in_range
from reelmark.operators.cleaning import (
    drop_incomplete,
    latest_per_pair,
    get_rows_to_upsert,
    rows_left,
    deduplicate_with_counts,
    add_date_columns,
)
from reelmark.operators.sifting import rows_without_keys
from reelmark.rules import DEFAULT_RULES, Rules
from reelmark.session import run_concurrently
from reelmark.sources import files
from reelmark.sources.schemas import RATING_KEY, RATING_COLUMNS
from reelmark.sources.scratch import materialize, scratch_scope
from reelmark.sources.year_table import (
    WITHHELD,
    YEAR_COLUMN,
    YearTable,
    get_file_names,
    repartition_by_year,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row counts after each cleaning stage, and per year as read back from the table."""

    rows_left: dict[str, int]
    rows_per_year: dict[int | None, int]

    @property
    def rows_dropped(self) -> dict[str, int]:
        """The number of rows dropped by each cleaning stage."""
        counts = self.rows_left
        return {"raw": 0} | {
            stage: counts[prev] - counts[stage] for prev, stage in pairwise(counts)
        }


def load_silver(
    raw: DataFrame, table: YearTable, rules: Rules = DEFAULT_RULES
) -> LoadReport:
    """Overwrite ``table`` with the cleaned rows of ``raw`` and verify the row count.

    Cleaning, counting and writing run as one job with a single scan of ``raw``. The counts are
    observed in the final stage, where Spark applies each task's metrics once even if it is retried.
    """
    observation = Observation()
    observed = repartition_by_year(
        add_partition_columns(deduplicate_with_counts(raw), rules)
    ).observe(observation, *rows_left(rules))
    table.overwrite(
        observed.filter(F.col("rating").isNotNull()).drop("n_raw", "n_complete")
    )
    counts = observation.get
    report = LoadReport(counts, dict(table.year_counts().collect()))
    for stage, n_dropped in report.rows_dropped.items():
        logger.info(
            "stage %s: %d rows left, %d dropped", stage, counts[stage], n_dropped
        )
    for year in sorted(report.rows_per_year, key=lambda year: year or 0):
        logger.info("year %s: %d rows", year, report.rows_per_year[year])
    n_stored = sum(report.rows_per_year.values())
    if n_stored != counts["in_range"]:
        raise RuntimeError(
            f"{table.path} holds {n_stored} rows instead of {counts['in_range']}"
        )
    return report


def merge_into_silver(
    batch: DataFrame, table: YearTable, rules: Rules = DEFAULT_RULES
) -> set[int | None]:
    """Upsert raw ratings into ``table``, with the same result as a rebuild from all input so far.

    New rows go to new files, and only files that contain a superseded row are rewritten. Returns
    the years that gain or lose a row. The merge is idempotent, even when a batch is retried after
    an interruption.
    """
    spark = table.spark
    if not files.exists(spark, table.path):
        return set(load_silver(batch, table, rules).rows_per_year)
    table.recover()
    with scratch_scope(spark):
        upserts = get_rows_to_upsert(
            table.read_with_files(), batch, old_files=F.collect_set("file")
        )
        changes = materialize(upserts, "changes")
        if changes.isEmpty():
            return set()
        years, replaced_files = run_concurrently(
            spark,
            lambda: _get_affected_years(changes, rules),
            lambda: get_file_names(
                changes.select(F.explode("old_files").alias("file"))
            ),
        )
        updated_keys = changes.filter(F.col("old_rating").isNotNull()).select(
            RATING_KEY
        )
        # Materialize the keys so Spark sees their small size and avoids shuffling the data files.
        updated_keys = materialize(updated_keys, "displaced")
        retained = add_partition_columns(
            rows_without_keys(table.read_files(replaced_files), updated_keys), rules
        )
        incoming = repartition_by_year(
            add_partition_columns(changes.select(RATING_COLUMNS), rules)
        )
        table.commit(table.stage(retained.unionByName(incoming)), replaced_files)
    logger.info(
        "merged a batch into %s and rewrote %d files", table.path, len(replaced_files)
    )
    return years


def backfill_year(
    raw: DataFrame, table: YearTable, year: int, rules: Rules = DEFAULT_RULES
) -> None:
    """Overwrite one year partition of ``table`` with the rows a full load of ``raw`` would give it.

    The year's withheld rows are replaced in the same commit. Rows from earlier years cannot
    supersede a row from ``year``, so the scan skips them.
    """
    table.recover()
    year_start_ts = int(datetime(year, 1, 1, tzinfo=UTC).timestamp())
    in_year = utc_year(F.col("ts")).eqNullSafe(year)
    latest = latest_per_pair(drop_incomplete(raw).filter(F.col("ts") >= year_start_ts))
    withheld_files = get_file_names(table.read_withheld().filter(in_year))
    rows = latest.filter(in_year).unionByName(
        table.read_files(withheld_files).filter(~in_year)
    )
    staged = table.stage(repartition_by_year(add_partition_columns(rows, rules)))
    table.commit(staged, [*table.files_of([year]), *withheld_files])


def add_partition_columns(ratings: DataFrame, rules: Rules) -> DataFrame:
    """Add the date columns and route out-of-range ratings to the withheld partition.

    Later merges need the withheld rows to detect that an older valid rating has been superseded.
    """
    partition = F.when(in_range(rules), F.col(YEAR_COLUMN).cast("string")).otherwise(
        WITHHELD
    )
    return add_date_columns(ratings).withColumn(YEAR_COLUMN, partition)


def _get_affected_years(changes: DataFrame, rules: Rules) -> set[int | None]:
    new_years = changes.filter(in_range(rules)).select(utc_year(F.col("ts")))
    old_years = changes.filter(in_range(rules, "old_rating")).select(
        utc_year(F.col("old_ts"))
    )
    return {year for (year,) in new_years.union(old_years).distinct().collect()}
