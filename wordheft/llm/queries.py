"""Queries that run each operator on the full tables of a data directory with production settings.

Where a result can be expressed in SQL, a DuckDB reference query for the tests is defined alongside.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from wordheft.llm.byte_bpe import Vocabulary, encode_texts
from wordheft.llm.exact_dedup import mark_exact_duplicates
from wordheft.llm.labels import is_held_out
from wordheft.llm.neighbours import find_nearest_neighbours
from wordheft.llm.packing import pack_documents
from wordheft.llm.quality import fit_quality, score_quality
from wordheft.llm.sharding import plan_shards
from wordheft.llm.simhash import group_by_simhash
from wordheft.llm.tables import read_all_columns
from wordheft.llm.token_files import read_token_files, write_token_files
from wordheft.llm.tokenizer import Tokenizer, resolve_vocabulary_path
from wordheft.llm.toxicity import fit_toxicity, score_toxicity
from wordheft.sources.scratch import create_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def load_training_tokenizer(vocab_dir: str | None = None) -> Tokenizer:
    """Load the byte-level tokenizer used to encode training data."""
    return Tokenizer.from_file(resolve_vocabulary_path(TOKENIZER_FILE, vocab_dir))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding those held out for evaluation."""
    return read_all_columns(spark, data_dir, "labels").where(~is_held_out())


def token_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as bit-packed token ids and return each with a checksum of the stored ids."""
    path = output or create_scratch_folder(spark, "tokens")
    write_token_files(
        read_all_columns(spark, data_dir, "documents"), path, load_training_tokenizer()
    )
    stored = read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return each piece's position."""
    docs = read_all_columns(spark, data_dir, "documents")
    return with_checksums(pack_documents(docs, load_training_tokenizer())).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, a checksum of the token ids, to packed pieces."""
    piece_columns = ["doc_id", "piece", "start", "length"]
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(*piece_columns, checksum, "sequence_id", "offset", "ids")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return mark_exact_duplicates(read_all_columns(spark, data_dir, "documents"))


EXACT_COPIES_SQL = r"""
WITH digests AS (
    SELECT doc_id,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM digests WINDOW copies AS (PARTITION BY text_sha256)
"""


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by SimHash of 3-word shingles, within Hamming distance 2."""
    return group_by_simhash(read_all_columns(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot.

    The sharding strategy (``law``) balances shards by bytes. Adding a shard would move every
    boundary, so ``grown_shard``, which is only defined for key-based sharding, is null.
    """
    plan = plan_shards(read_all_columns(spark, data_dir, "documents"), shards)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return plan.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_all_columns(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    docs = read_all_columns(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_all_columns(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def bpe_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's multilingual BPE ids and their decoded bytes."""
    vocabulary = Vocabulary.from_file(resolve_vocabulary_path(RANKS_FILE))
    docs = read_all_columns(spark, data_dir, "documents")
    return encode_texts(docs, vocabulary, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
