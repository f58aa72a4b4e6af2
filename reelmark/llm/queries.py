"""Queries that run each operator with default parameters on a folder of ``<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.llm.bpe import Vocabulary, decode_ids, encode_texts
from reelmark.llm.columns import let
from reelmark.llm.decontamination import find_contamination
from reelmark.llm.jaccard_join import cluster_by_jaccard
from reelmark.llm.language_id import identify_languages, train_language_model
from reelmark.llm.line_dedup import dedup_lines
from reelmark.llm.personal_data import find_personal_data
from reelmark.llm.quality_rules import evaluate_quality
from reelmark.llm.sharding import write_shards
from reelmark.llm.tables import TextTables
from reelmark.llm.toxicity import score_toxicity, train_toxicity
from reelmark.sources.scratch import new_folder

COUNTED_KINDS = ("email", "ip", "card", "phone")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return cluster_by_jaccard(TextTables(spark, folder).texts)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word statistics, removed line counts, cleaned text and quality flags."""
    return evaluate_quality(TextTables(spark, folder).texts).drop("text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    tables = TextTables(spark, folder)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_toxicity(tables.texts, tables.labels.filter(~is_held_out))
    scored = score_toxicity(tables.texts, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = Vocabulary.read()
    encoded = encode_texts(TextTables(spark, folder).texts, vocabulary)
    # Serializing the ids with to_json is twice as fast as casting them to strings.
    ids_json = F.to_json("ids").cast("binary")
    ids_csv = let(
        ids_json,
        lambda json_bytes: F.substring(json_bytes, 2, F.length(json_bytes) - 2),
    )
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four main kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.concat_ws(",", entries)

    return find_personal_data(TextTables(spark, folder).texts).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as shards and read each document's shard back from the output files."""
    sharded = write_shards(
        TextTables(spark, folder).documents, new_folder(spark, "shards")
    )
    return sharded.select("doc_id", "n_bytes", "shard", "shard_bytes")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(TextTables(spark, folder).texts)


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each web page's language using a model trained on the documents."""
    tables = TextTables(spark, folder)
    return identify_languages(tables.pages, train_language_model(tables.documents))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    tables = TextTables(spark, folder)
    return find_contamination(tables.texts, tables.benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )
