"""Partition text once into task-sized partitions, then count and score words within each one.

Exploded word rows are many times larger than their source text, so they are never shuffled.
Instead, the statistics for each word are sent once to each partition that needs them. The partition
count scales with the measured text size, so the data a task sorts or hashes stays bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import IntegralType, StringType

from wordheft.functions.profiles import PLAIN, Profile
from wordheft.operators.counting import (
    LINE_DOC_KEYS,
    count_words,
    explode_distinct_words,
    compute_doc_frequencies,
    join_num_docs,
)
from wordheft.settings import rows_per_task

PARTITION_ID_COL = "_pile"

# Estimated bytes of text per word-count row, and the minimum row count that justifies a task.
BYTES_PER_ROW, _LEAST_ROWS = 8, 20_000
_CHUNK_BYTES = 256 * 1024


@dataclass(frozen=True)
class PartitionedFrame:
    """A DataFrame split into ``count`` partitions according to :data:`PARTITION_ID_COL`."""

    frame: DataFrame
    count: int

    @classmethod
    def numbered(
        cls, df: DataFrame, num_partitions: int, partition_key: Column
    ) -> PartitionedFrame:
        """Partition rows by ``partition_key`` modulo ``num_partitions``."""
        assigned_df = df.withColumn(
            PARTITION_ID_COL, _partition_id_expr(partition_key, num_partitions)
        )
        return cls(
            assigned_df.repartitionById(num_partitions, PARTITION_ID_COL),
            num_partitions,
        )

    @classmethod
    def of_documents(
        cls, docs: DataFrame, text_bytes: int | None = None
    ) -> PartitionedFrame:
        """Partition documents with their full ``text`` in one row. Pass ``text_bytes`` if known.

        All integral and string columns are hashed into the partition ID. This prevents Spark from
        pruning any of them, so the branches of a plan reuse one shuffle.
        """
        num_partitions = estimate_partition_count(
            docs.sparkSession,
            measure_text_bytes(docs) if text_bytes is None else text_bytes,
        )
        key_types = (IntegralType, StringType)
        key_cols = (
            docs[f"`{field.name}`"]
            for field in docs.schema
            if isinstance(field.dataType, key_types)
        )
        partition_id = _partition_id_expr(xxhash64(*key_cols), num_partitions)
        return cls(
            docs.repartitionById(num_partitions, partition_id).withColumn(
                PARTITION_ID_COL, partition_id
            ),
            num_partitions,
        )

    def dealt(self, df: DataFrame) -> DataFrame:
        """Co-partition ``df`` with this frame using its existing partition ID column."""
        return df.repartitionById(self.count, PARTITION_ID_COL)

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        is_unique: bool = True,
    ) -> DataFrame:
        """Null-safe join of two co-partitioned DataFrames (see :meth:`dealt`), without a shuffle.

        Uses a shuffle hash join if ``is_unique``, meaning that the join key is unique within each
        partition of ``right``, and a sort-merge join otherwise.
        """
        key_aliases = {key: f"_other_{key}" for key in (*on, PARTITION_ID_COL)}
        conditions = [
            *(f"`{key}` <=> `{key_aliases[key]}`" for key in on),
            f"{PARTITION_ID_COL} = {key_aliases[PARTITION_ID_COL]}",
        ]
        aliased_right = right.withColumnsRenamed(key_aliases).hint(
            "shuffle_hash" if is_unique else "merge"
        )
        return left.join(aliased_right, expr(" AND ".join(conditions)), how).drop(
            *key_aliases.values()
        )

    def holders(self, profile: Profile = PLAIN, by: Sequence[str] = ()) -> DataFrame:
        """Compute each ``word``'s ``doc_freq`` per partition, treating every row as a document."""
        doc_words = explode_distinct_words(
            self.frame.select(PARTITION_ID_COL, *by, "text"), profile
        )
        return compute_doc_frequencies(doc_words, [PARTITION_ID_COL, *by])

    def rarities(
        self,
        partial_doc_freqs: DataFrame,
        corpus_sizes: DataFrame,
        profile: Profile = PLAIN,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Sum :meth:`holders` and send each partition its words' ``doc_freq``, ``num_docs``, ``icf``.

        Skew is bounded because even the most frequent word has only one row per partition.
        """
        word_keys = ["word", *by]
        grouped = partial_doc_freqs.repartition(self.count, *word_keys).groupBy(
            PARTITION_ID_COL, *word_keys
        )
        total_doc_freq = F.sum(F.sum("doc_freq")).over(Window.partitionBy(*word_keys))
        vocabulary = self.dealt(
            join_num_docs(
                grouped.agg(total_doc_freq.alias("doc_freq")), corpus_sizes, by
            )
        )
        return vocabulary.withColumn("icf", profile.icf())

    def look_up(
        self, table: DataFrame, profile: Profile = PLAIN, by: Sequence[str] = ()
    ) -> DataFrame:
        """Replicate each row of ``table`` to the partitions that contain its ``word``."""
        word_keys = ["word", *by]
        partition_words = self.holders(profile, by).drop("doc_freq")
        word_hash = xxhash64(*word_keys)
        requests = PartitionedFrame.numbered(
            partition_words.withColumnRenamed(PARTITION_ID_COL, "_asker"),
            self.count,
            word_hash,
        )
        lookup = PartitionedFrame.numbered(table, self.count, word_hash)
        matched_df = self.join(lookup.frame, requests.frame, word_keys)
        return self.dealt(
            matched_df.drop(PARTITION_ID_COL).withColumnRenamed(
                "_asker", PARTITION_ID_COL
            )
        )

    def weigh(
        self, vocabulary: DataFrame, profile: Profile = PLAIN, by: Sequence[str] = ()
    ) -> DataFrame:
        """Count words per document, join a co-partitioned vocabulary, and add ``tf`` and ``score``.

        Out-of-vocabulary words are dropped.
        """
        matched_df = self.join(
            count_words(self.frame, profile), vocabulary, [*by, "word"]
        )
        return matched_df.withColumn("tf", profile.tf()).withColumn(
            "score", col("tf") * col("icf")
        )


def measure_text_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes, counting one newline per row."""
    return df.agg(F.sum(octet_length("text") + 1)).first()[0] or 0


def estimate_partition_count(spark: SparkSession, text_bytes: int) -> int:
    """Estimate the number of partitions needed for ``text_bytes`` bytes of text."""
    estimated_rows = text_bytes / BYTES_PER_ROW
    target_partitions = max(
        estimated_rows / rows_per_task(spark), spark.sparkContext.defaultParallelism
    )
    return math.ceil(min(target_partitions, max(estimated_rows / _LEAST_ROWS, 2)))


def partition_lines(
    lines: DataFrame | PartitionedFrame, doc_keys: Sequence[str] = LINE_DOC_KEYS
) -> PartitionedFrame:
    """Partition lines by document and chunk (``stretch``), unless they are already partitioned."""
    if isinstance(lines, PartitionedFrame):
        return lines
    chunk_id = expr(f"byte_offset DIV {_CHUNK_BYTES}").alias("stretch")
    chunked_df = lines.select(*doc_keys, chunk_id, "byte_offset", "text")
    num_partitions = estimate_partition_count(
        lines.sparkSession, measure_text_bytes(lines)
    )
    return PartitionedFrame.numbered(
        chunked_df, num_partitions, xxhash64(*doc_keys, "stretch")
    )


def document_window(df: DataFrame) -> WindowSpec:
    """Return a window over ``doc_id`` that avoids a shuffle if ``df`` is partitioned by partition ID."""
    return Window.partitionBy("doc_id", *({PARTITION_ID_COL} & set(df.columns)))


@contextmanager
def held(table: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a table, preserving its partitioning. Snapshot derived results before exiting."""
    try:
        table.persist().select().write.format("noop").mode("append").save()
        yield table
    finally:
        table.unpersist()


def _partition_id_expr(partition_key: Column, num_partitions: int) -> Column:
    """Build a non-nullable partition ID, so joins add no null filter that would recompute it."""
    return coalesce(pmod(partition_key, lit(num_partitions)).cast("int"), lit(0))
