"""Byte-level BPE that encodes each distinct word in the corpus only once.

1. Blocks of documents are split into words and dictionary-encoded: each block stores its distinct
   words and a dictionary index (slot) per position. Even the most frequent word therefore takes
   only one row per block.
2. The words are exploded with their slots and shuffled. BPE merges run once per distinct word,
   and the resulting tokens are joined back to its slots.
3. Each block reassembles the tokens in position order. Blocks are stored in a bucketed table so
   that the positions, which make up most of the data, are never shuffled.

Decoding joins the ids to a lookup table of token bytes.
"""

import base64
import os
from array import array
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.llm.columns import sanitize_text
from reelmark.llm.kernels.byte_pairs import build_char_class_table, merge_word
from reelmark.llm.kernels.word_blocks import (
    bundle,
    split_into_blocks,
    join_strips,
    reassemble_documents,
)
from reelmark.llm.tasks import map_batches, map_values, broadcast_with_code
from reelmark.session import get_shuffle_partitions
from reelmark.sources.scratch import materialize_bucketed
from reelmark.sources.tables import create_small_df

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Limit the vocabulary size because it is broadcast. The largest public ones are 4 MB.
MAX_RANK_FILE_BYTES = 32 << 20

BLOCK_BYTES = 32 << 20

# Decoding explodes ids in segments of this size, since a row costs far more than a lookup.
IDS_PER_SEGMENT = 8

RUN_SCHEMA = "struct<doc_ids: array<long>, n_words: array<long>, slots: binary>"
BLOCKS_SCHEMA = f"words array<binary>, runs array<{RUN_SCHEMA}>"
BUNDLES_SCHEMA = "block long, index binary, tokens binary"
ENCODED_SCHEMA = "doc_id long, ids array<int>"
DECODED_SCHEMA = f"{ENCODED_SCHEMA}, decoded binary"


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to merge rank, which is also the token id."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )

    @classmethod
    def read(cls, path: str | None = None) -> Self:
        """Read a driver-local file with one base64-encoded token and its rank per line.

        Defaults to the multilingual vocabulary in ``TOKENIZER_DIR``.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        if os.path.getsize(path) > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @property
    def id_type(self) -> str:
        """The ``array`` typecode of the smallest unsigned type that fits every token id."""
        return "H" if max(self.ranks.values()) < 1 << 16 else "I"

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table from token ``id`` to its bytes (``piece``)."""
        return create_small_df(spark, list(self.ranks.items()), "piece binary, id int")


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize the full text of each input row, returning its ``doc_id`` and token ``ids``.

    No special tokens are used, and the leftmost pair merges first on ties. Null or empty text
    produces no token ids. Duplicate rows and rows with a null ``doc_id`` are encoded normally, and
    a text larger than the block size gets its own block. Empty input produces empty output, and
    other columns are not read.
    """
    spark = docs.sparkSession
    id_type = vocabulary.id_type
    char_classes = broadcast_with_code(spark, build_char_class_table())
    ranks = broadcast_with_code(spark, vocabulary.ranks)
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    blocks = map_batches(
        texts,
        lambda batches: split_into_blocks(batches, char_classes.value, block_bytes),
        BLOCKS_SCHEMA,
    )
    blocks = blocks.withColumn("block", F.monotonically_increasing_id())
    blocks = materialize_bucketed(blocks, "word-blocks", "block")

    def encode_word(word: bytes) -> bytes:
        return array(id_type, merge_word(word, ranks.value)).tobytes()

    word_slots = blocks.select("block", F.posexplode("words").alias("slot", "word"))
    # BPE merging is CPU-heavy relative to its input size, so partitions must not be coalesced.
    words = (
        word_slots.select("word")
        .repartition(get_shuffle_partitions(spark), "word")
        .distinct()
    )
    encoded = words.withColumn(
        "tokens", map_values(F.col("word"), encode_word, "binary")
    )
    encoded = materialize_bucketed(encoded, "encoded-words", "word")

    slot_tokens = word_slots.join(encoded.hint("merge"), "word").select(
        "block", "slot", "tokens"
    )
    bundles = map_batches(
        slot_tokens.sortWithinPartitions("block", "slot"), bundle, BUNDLES_SCHEMA
    )
    bundles_by_block = bundles.groupBy("block").agg(
        F.collect_list(F.struct("index", "tokens")).alias("bundles")
    )
    joined = blocks.drop("words").join(bundles_by_block.hint("merge"), "block", "left")
    return map_batches(
        joined, lambda batches: reassemble_documents(batches, id_type), ENCODED_SCHEMA
    )


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each input row, returning its ``doc_id``, token ``ids`` and ``decoded`` bytes.

    A null array is treated as empty and decodes to empty bytes. ``decoded`` is null if any token id
    is null or out of vocabulary. Other columns are not read, and no shuffle is required.
    """
    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array())
    sequences = encoded.select(F.col("doc_id").cast("long"), ids.alias("ids"))
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("ids"), F.lit(1)), F.lit(IDS_PER_SEGMENT)
    )
    segments = sequences.select("*", F.posexplode(starts).alias("position", "start"))

    vocab_df = F.broadcast(vocabulary.table(encoded.sparkSession))
    pieces = []
    for offset in range(IDS_PER_SEGMENT):
        index = F.col("start") + offset
        join_condition = F.try_element_at("ids", index) == F.col(f"id_{offset}")
        segments = segments.join(
            vocab_df.toDF(f"piece_{offset}", f"id_{offset}"), join_condition, "left"
        )
        pieces.append(
            F.when(index > F.size("ids"), b"").otherwise(F.col(f"piece_{offset}"))
        )
    token_ids = F.slice("ids", "start", IDS_PER_SEGMENT).alias("ids")
    segments = segments.select(
        "doc_id", "position", token_ids, F.concat(*pieces).alias("decoded")
    )
    return map_batches(segments, join_strips, DECODED_SCHEMA)
