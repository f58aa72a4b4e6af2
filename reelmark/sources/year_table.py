"""A Parquet table of cleaned ratings, partitioned by year."""

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.sources import files, schemas
from reelmark.sources.tables import create_empty_df

YEAR_COLUMN = "rating_year"

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Rows with this sentinel as their year are moved to the state folder, hidden from table readers.
WITHHELD = "withheld"
WITHHELD_FOLDER = f"_state/{WITHHELD}"

Years = Collection[int | None]


def in_years(years: Years) -> Column:
    """Return a partition filter for ``years``, where None matches undated ratings."""
    matches_year = F.col(YEAR_COLUMN).isin([year for year in years if year is not None])
    return matches_year | F.col(YEAR_COLUMN).isNull() if None in years else matches_year


def repartition_by_year(df: DataFrame) -> DataFrame:
    """Rebalance by year for writing: a small year goes to one task, a large one to several."""
    return df.hint("rebalance", YEAR_COLUMN)


def get_file_names(df: DataFrame) -> list[str]:
    """Collect the distinct file names from rows returned by `YearTable.read_with_files`."""
    return [unquote(name) for (name,) in df.select("file").distinct().collect()]


@dataclass(frozen=True)
class YearTable:
    """Ratings partitioned by ``rating_year``. Concurrent writers are not supported.

    Changes are written to a staging folder and committed by moving files, so no row is written
    twice. File names are paths relative to the table root.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read the table. Filters on the year use partition pruning."""
        return files.read_table(self.spark, schemas.SILVER, self.path)

    def read_period(self, first_year: int, last_year: int) -> DataFrame:
        """Read the rows from ``first_year`` to ``last_year``, inclusive."""
        return self.read().filter(F.col(YEAR_COLUMN).between(first_year, last_year))

    def read_with_files(self) -> DataFrame:
        """Read the rating columns and source ``file`` of all rows, including withheld ones."""
        year = F.coalesce(F.col(YEAR_COLUMN).cast("string"), F.lit(NULL_PARTITION))
        file_name = F.concat(
            F.lit(f"{YEAR_COLUMN}="), year, F.lit("/"), "_metadata.file_name"
        ).alias("file")
        return (
            self.read()
            .select(*schemas.RATING_COLUMNS, file_name)
            .union(self.read_withheld())
        )

    def read_withheld(self) -> DataFrame:
        """Read the rating columns and source ``file`` of the withheld rows."""
        if not files.exists(self.spark, f"{self.path}/{WITHHELD_FOLDER}"):
            return create_empty_df(self.spark, f"{schemas.RATINGS}, file string")
        file_name = F.concat(F.lit(f"{WITHHELD_FOLDER}/"), "_metadata.file_name")
        return self.read_files([WITHHELD_FOLDER]).withColumn("file", file_name)

    def read_files(self, file_names: Collection[str]) -> DataFrame:
        """Read the rating columns from the given files."""
        if not file_names:
            return create_empty_df(self.spark, schemas.RATINGS)
        paths = (f"{self.path}/{name}" for name in file_names)
        return files.read_table(self.spark, schemas.RATINGS, *paths)

    def files_of(self, years: Years) -> list[str]:
        """List the data files in the partitions for ``years``."""
        partition_values = (NULL_PARTITION if year is None else year for year in years)
        return [name for value in partition_values for name in self._files_in(value)]

    def year_counts(self) -> DataFrame:
        """Count the table's rows per year."""
        return self.read().groupBy(YEAR_COLUMN).agg(F.count("*").alias("n_rows"))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table, dropping year partitions that are absent from ``df``.

        Each task writes one file per year it holds, so apply `repartition_by_year` first.
        """
        self._write(df)
        self.recover()

    def stage(self, df: DataFrame) -> "YearTable":
        """Write ``df``, which may derive from this table, to a staging table for `commit`."""
        staging_table = YearTable(
            self.spark, self.state_path(f"staged/{uuid.uuid4().hex}")
        )
        staging_table._write(df)
        return staging_table

    def commit(
        self, staging_table: "YearTable", replaced_files: Collection[str]
    ) -> None:
        """Move ``replaced_files`` to ``_state/retired`` and the staged files into the table.

        Other files are untouched. The moves are first recorded in a manifest, so `recover` can
        complete an interrupted commit.
        """
        staging_folder = staging_table.path.removeprefix(f"{self.path}/")
        moves = {name: f"_state/retired/{name}" for name in replaced_files}
        moves |= {
            f"{staging_folder}/{name}": _get_storage_path(name)
            for name in staging_table._files_in("*")
        }
        files.write_note(
            self.spark, self.state_path("pending"), f"{json.dumps(moves)}\n"
        )
        self.recover()

    def recover(self) -> None:
        """Complete an interrupted `commit` or `overwrite`. Call this before deriving new rows."""
        manifest = files.read_marker(self.spark, self.state_path("pending"))
        # A manifest with no trailing newline was only partly written, so none of its files has moved.
        moves = json.loads(manifest) if manifest.endswith("\n") else {}
        moves |= {name: _get_storage_path(name) for name in self._files_in(WITHHELD)}
        files.move_within(self.spark, self.path, moves)
        if manifest:
            files.write_note(self.spark, self.state_path("pending"))

    def state_path(self, name: str) -> str:
        """Return a path for internal state, which Parquet readers skip and `overwrite` clears."""
        return f"{self.path}/_state/{name}"

    def _write(self, df: DataFrame) -> None:
        writer = df.write.options(partitionOverwriteMode="static", maxRecordsPerFile=0)
        writer.mode("overwrite").partitionBy(YEAR_COLUMN).parquet(self.path)

    def _files_in(self, year: int | str) -> list[str]:
        paths = files.glob_paths(self.spark, self.path, f"{YEAR_COLUMN}={year}/[^_.]*")
        return ["/".join(path.split("/")[-2:]) for path in paths]


def _get_storage_path(file_name: str) -> str:
    return file_name.replace(f"{YEAR_COLUMN}={WITHHELD}", WITHHELD_FOLDER)
