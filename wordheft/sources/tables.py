"""Readers for the named Parquet tables in a data directory, and writers for output tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, regexp_replace, when

from wordheft.sources.filesystem import Location, escape_glob

# The read schema of each input table, limited to the columns that jobs use.
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string",
    "corpus_docs": (
        "doc_id bigint, corpus string, file_name string, text string, modified_at timestamp"
    ),
    "corpus_lines": (
        "corpus string, file_name string, byte_offset bigint, text string, read_at timestamp"
    ),
    "doc_changes": (
        "change_id bigint, doc_id bigint, change_kind string, corpus string, text string, "
        "changed_at timestamp"
    ),
    "doc_topics": "doc_id bigint, topic string",
    "stored_runs": "run_id bigint, corpus string, num_docs bigint, baseline_run_id bigint",
    "stage_lines": "line_id bigint, run_id bigint, layout string, text string",
    "vocab_shards": "shard_id bigint, num_docs bigint",
    "shard_words": "shard_id bigint, word string, doc_freq bigint",
    "posting_lists": "segment_id bigint, word string, doc_ids array<bigint>",
    "saved_searches": "search_id bigint, text string",
}

STREAM_OPTIONS = {
    # By default Spark silently skips files a week older than the newest, which drops backfills.
    "maxFileAge": "36500d",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}

# Spark writes both null and "" to the default partition, so "" gets its own sentinel value.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_EMPTY_FOLDER = "__EMPTY__"
_RESERVED_FOLDERS = rf"\A({_NULL_FOLDER}|{_EMPTY_FOLDER})"

_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        escape_glob(f"{data_dir}/{table_name}.parquet")
    )


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read ``columns`` and ``text`` from a table, partitioned to tokenize on all cores."""
    return repartition_small_input(
        read_table(spark, data_dir, table_name).select(*columns, "text")
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a file stream, with micro-batches sized for the cluster."""
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    reader = spark.readStream.options(maxBytesPerTrigger=batch_bytes, **STREAM_OPTIONS)
    reader = reader.schema(SCHEMAS[table_name])
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{table_name}.parquet}}")


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores.

    Otherwise the number of files or row groups would limit tokenization parallelism. An input
    with more partitions than cores is returned unchanged, so large data is never shuffled.
    Partitioning by ``doc_id``, if present, also benefits later per-document steps.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores, *({"doc_id"} & set(df.columns)))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back.

    Each value of ``partition_by`` gets its own partition directory. Rebalancing coalesces small
    partitions into few files and splits large ones across many tasks.
    """
    encoded_cols = encode_partition_values(df, partition_by)
    output_df = (
        df.withColumns(encoded_cols).hint("rebalance", *partition_by)
        if encoded_cols
        else df
    )
    overwrite_output(output_df, path, "parquet", partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
    decoded_cols = {
        name: decode_partition_value(col(name))
        for name in _get_string_columns(df, partition_by)
    }
    return stored_df.withColumns(decoded_cols).select(*df.columns)


def write_report(issues_df: DataFrame, path: str, description: str) -> int:
    """Overwrite the report at ``path`` and return its row count, logging a warning if non-zero."""
    observation = Observation()
    overwrite_output(
        issues_df.observe(observation, count("*").alias("rows")), path, "parquet"
    )
    if row_count := observation.get["rows"]:
        _log.warning("%d %s; see %s", row_count, description, path)
    return row_count


def overwrite_output(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options,
) -> None:
    """Write to a new directory, or overwrite this library's earlier output, complete or partial.

    Raises ``FileExistsError`` if the directory contains anything else.
    """
    Location(df.sparkSession, path).claim_for_output()
    writer = df.write.format(file_format).partitionBy(*partition_by).options(**options)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").save(path)


def encode_partition_values(
    df: DataFrame, partition_by: Sequence[str]
) -> dict[str, Column]:
    """Encode partition columns so that every distinct value gets its own directory.

    The empty string becomes ``__EMPTY__``. A string that starts with that sentinel, or with the
    one for null, is escaped by inserting an underscore after the sentinel.
    """
    encoded_cols = {name: col(name) for name in partition_by}
    for name in _get_string_columns(df, partition_by):
        value = col(name)
        escaped = regexp_replace(name, _RESERVED_FOLDERS, "$1_")
        special_cases = when(value == "", _EMPTY_FOLDER).when(
            value.startswith("__"), escaped
        )
        encoded_cols[name] = special_cases.otherwise(value).alias(name)
    return encoded_cols


def decode_partition_value(encoded: Column) -> Column:
    """Decode a value from :func:`encode_partition_values` to the original string or null."""
    unescaped = regexp_replace(encoded, f"{_RESERVED_FOLDERS}_", "$1")
    special_cases = when(encoded == _EMPTY_FOLDER, "").when(
        encoded != _NULL_FOLDER, unescaped
    )
    return when(encoded.startswith("__"), special_cases).otherwise(encoded)


def _get_string_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [name for name, dtype in df.dtypes if name in columns and dtype == "string"]
