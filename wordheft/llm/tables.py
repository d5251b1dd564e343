"""Readers for training corpus tables, and column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from wordheft.sources.filesystem import escape_glob


def read_all_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish and order rows with the same ``doc_id``."""
    return xxhash64(text_or_empty())


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a 64-bit integer and ``text`` as a non-null string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
