"""Readers for incoming ratings and catalog CSV files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmark.functions.positions import get_row_offset
from reelmark.kernels.headers import skip_headers
from reelmark.session import create_isolated_session, rebind_to_session
from reelmark.sources import schemas
from reelmark.sources.scratch import materialize

# CSV dialect of all input files: quotes are escaped by doubling and backslashes are literal.
# maxColumns is raised because a single line that exceeds it would fail the whole read.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "maxColumns": "1000000",
    "mode": "PERMISSIVE",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a lines table of ``file_name``, ``line_no`` and ``raw_line``.

    A large file is split into multiple blocks. Lines are numbered within each block, then offset
    by the line count of the preceding blocks.
    """
    block_key = ["file_name", "block_start"]
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("raw_line"),
    )
    lines_df = materialize(lines_df, "lines")
    last_line_no = F.sum(F.count("*")).over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets_df = lines_df.groupBy(block_key).agg(
        (last_line_no - F.max("row_id")).alias("shift")
    )
    joined_df = lines_df.join(materialize(offsets_df, "blocks"), block_key)
    line_no = (F.col("row_id") + F.col("shift")).alias("line_no")
    return joined_df.select("file_name", line_no, "raw_line")


def is_header() -> Column:
    """Return a predicate that matches each file's first line in a lines table."""
    return F.col("line_no") == 1


def is_record() -> Column:
    """Return a predicate that matches data lines: not the header, empty or only spaces."""
    return ~is_header() & (F.trim("raw_line") != "")


@dataclass(frozen=True)
class CsvLayout:
    """The expected header and schema of one kind of CSV input.

    The first line of a file is always treated as the header, and fields map by position. Every
    other line yields a row unless it is empty or only spaces. Empty, missing and unparsable fields
    become null and extra ones are ignored, so a malformed line never fails a load.

    Spark's CSV source drops lines of tabs or control characters, and treats the first record as the
    header if the first line is blank, so files are read as text and parsed with ``from_csv``.
    """

    kind: str
    header: str
    schema: str

    def read(
        self, spark: SparkSession, path: str, check_header: bool = False
    ) -> DataFrame:
        """Read a CSV file or a folder of CSV files.

        With ``check_header``, the read fails if a file's header does not match the expected one.
        """
        # Set the file open cost to the partition size so that no two files share a partition.
        max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
        session = create_isolated_session(
            spark, {"spark.sql.files.openCostInBytes": max_partition_bytes}
        )
        session.conf.unset("spark.sql.files.maxPartitionNum")
        is_block_start = get_row_offset(F.monotonically_increasing_id()) == 0
        is_file_start = is_block_start & (F.col("_metadata.file_block_start") == 0)
        lines_df = session.read.text(path).select(
            "value", is_file_start.alias("opens_file")
        )
        should_skip = F.col("opens_file")
        if check_header:
            should_skip = F.when(
                should_skip, self._check_header(F.col("value"))
            ).otherwise(False)
        return self._parse(rebind_to_session(spark, lines_df).filter(~should_skip))

    def read_stream(
        self, spark: SparkSession, folder: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream CSV files as they land in a folder."""
        reader = spark.readStream
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        in_first_block = F.col("_metadata.file_block_start") == 0
        file_hash = F.when(in_first_block, F.xxhash64("_metadata.file_path")).alias(
            "file"
        )
        # Streaming DataFrames do not support row-numbering expressions.
        lines_df = (
            reader.text(folder)
            .select("value", file_hash)
            .mapInArrow(skip_headers, "value string")
        )
        return self._parse(lines_df)

    def is_malformed(self, line: Column) -> Column:
        """Return a predicate for lines where `read` would find missing, extra or unparsable fields."""
        options = {**CSV_OPTIONS, "columnNameOfCorruptRecord": "rejected_line"}
        parsed = F.from_csv(line, f"{self.schema}, rejected_line string", options)
        return parsed["rejected_line"].isNotNull()

    def restore(self, lines_df: DataFrame, folder: str) -> None:
        """Append an archived lines table to ``folder`` as CSV files.

        Each task writes a header followed by its partition's lines, unchanged. There is no
        shuffle, and a very large input is restored as multiple files.
        """
        is_file_start = get_row_offset(F.monotonically_increasing_id()) == 0
        text = F.concat_ws("\n", F.when(is_file_start, self.header), "raw_line")
        writer = lines_df.filter(~is_header()).select(text).write
        writer.mode("append").option("maxRecordsPerFile", 0).text(folder)

    def _parse(self, lines_df: DataFrame) -> DataFrame:
        # Wrap from_csv in a generator so each line is parsed once, however many filters use it.
        fields = F.inline(F.array(F.from_csv("value", self.schema, CSV_OPTIONS)))
        return lines_df.filter(F.trim("value") != "").select(fields)

    def _check_header(self, line: Column) -> Column:
        """Return an expression that is true for the expected header and raises otherwise."""
        matches_header = (
            F.lower(F.replace(line, F.lit(CSV_OPTIONS["quote"]))) == self.header.lower()
        )
        message = F.concat(
            F.lit(f"CSV header does not conform to {self.header}: "), line
        )
        return F.assert_true(matches_header, message).isNull()


RATINGS_CSV = CsvLayout("ratings", "userId,movieId,rating,timestamp", schemas.RATINGS)
MOVIES_CSV = CsvLayout("movies", "movieId,title,genres", schemas.MOVIES)
LAYOUTS = {layout.kind: layout for layout in (RATINGS_CSV, MOVIES_CSV)}
