"""Five-stage pipeline that converts raw documents to token ids.

Each stage takes the session, the previous stage's output, and the raw table directory. All stages
except the last preserve the input columns and keep ``n_chars`` in sync with the text.

The first stage drops null and empty texts. Null ids and duplicate rows pass through until the
third, which keeps one row per duplicate cluster. Empty input produces empty output, and extra
columns keep their values even if an operator uses a column of the same name.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.llm.bpe import Vocabulary, decode_ids, encode_texts
from reelmark.llm.decontamination import find_contamination
from reelmark.llm.jaccard_join import drop_near_duplicates
from reelmark.llm.line_dedup import dedup_lines
from reelmark.llm.quality_rules import WORD_PATTERN, evaluate_quality
from reelmark.llm.tables import TextTables
from reelmark.sources.scratch import materialize_and_clean_up


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules."""
    evaluated_df = evaluate_quality(_pack_documents(docs))
    return _unpack_with_text(evaluated_df.filter("kept"), F.col("clean_text"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and drop documents that lose all their words as a result."""
    deduped_df = dedup_lines(_pack_documents(docs))
    should_keep = (F.col("n_removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    return _unpack_with_text(deduped_df.filter(should_keep), F.col("text"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove any benchmark passages from the rest."""
    scanned_df = find_contamination(
        _pack_documents(docs), TextTables(spark, sf_dir).benchmark
    )
    text = F.when(F.col("n_hit") > 0, F.col("clean_text")).otherwise(F.col("text"))
    return _unpack_with_text(scanned_df.filter(~F.col("contaminated")), text)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and decoded ``text``."""
    vocabulary = Vocabulary.read()
    return decode_ids(encode_texts(docs, vocabulary), vocabulary).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.col("decoded").cast("string").alias("text"),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result to shared storage."""
    docs = TextTables(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = materialize_and_clean_up(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, plus a ``row`` struct of all columns with the text blanked."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unpack_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Restore the packed columns with the new text, updating ``n_chars`` if present."""
    row = F.col("row").withField("text", text)
    if "n_chars" in packed_df.schema["row"].dataType.names:
        row = row.withField("n_chars", F.length(text).cast("long"))
    return packed_df.select(row.alias("row")).select("row.*")
