"""Readers for the raw text tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelmark.sources import files


@dataclass(frozen=True)
class TextTables:
    """Tables stored as ``<folder>/<name>.parquet``. Each property lists its required columns."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Documents (doc_id, text, lang, source, n_chars)."""
        return self._read("documents")

    @property
    def texts(self) -> DataFrame:
        """Document texts (doc_id, text)."""
        return self.documents.select("doc_id", "text")

    @property
    def labels(self) -> DataFrame:
        """Labels (doc_id, toxic) for a subset of the documents; toxic is 0 or 1."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items (item_id, text) that must be excluded from the training data."""
        return self._read("benchmark")

    @property
    def pages(self) -> DataFrame:
        """Web pages (page_id, url, html)."""
        return self._read("pages")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(files.literally(f"{self.folder}/{name}.parquet"))
