"""Split a corpus into contiguous shards of nearly equal byte size.

Documents are range-partitioned by ``doc_id``. The partition totals give each partition's starting
byte offset, and a running sum within the partition gives each document's global offset. Shards are
then split at the document boundaries nearest to evenly spaced targets, so no shard deviates from
its target size by more than the size of the largest document.

A document's size is its UTF-8 bytes plus one for a separator, so a null or empty text has size 1.
Rows with a null ``doc_id`` sort first, rows with the same id are ordered by size and checksum, and
duplicate rows each get their own slot. A document larger than the target shard size can leave a
shard empty. Empty input produces no rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    crc32,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
)

from wordheft.llm.tables import text_or_empty
from wordheft.settings import shuffle_partitions
from wordheft.sources.scratch import parquet_snapshot
from wordheft.sources.tables import overwrite_output

_SORT_COLUMNS = ("doc_id", "size", "text_crc32")


def plan_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row.

    ``slot`` is the position within the shard; both are zero-based. The texts are read once and
    never shuffled, and other columns are ignored. Only one row per range partition and one per
    shard are broadcast.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    num_partitions = shuffle_partitions(docs.sparkSession)
    row_key = monotonically_increasing_id().alias("row_key")
    sizes = parquet_snapshot(
        docs.select(*_sort_key_columns(), row_key), total=F.sum("size")
    )
    partitioned = sizes.frame.repartitionByRange(
        num_partitions, *_SORT_COLUMNS, "row_key"
    )
    with_range = parquet_snapshot(
        partitioned.select(*_SORT_COLUMNS, spark_partition_id().alias("range"))
    ).frame
    sizes.release()

    range_totals = with_range.groupBy("range").agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    range_window = Window.orderBy("range")
    range_offsets = range_totals.select(
        "range",
        (F.sum("bytes").over(range_window) - col("bytes")).alias("first_byte"),
        (F.sum("rows").over(range_window) - col("rows")).alias("first_row"),
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = with_range.repartitionById(num_partitions, "range").join(
        broadcast(range_offsets), "range"
    )
    end_byte = col("first_byte") + F.sum("size").over(running_window)
    assigned = with_offsets.select(
        *_SORT_COLUMNS,
        _shard_for_midpoint(end_byte, sizes.totals["total"] or 1, num_shards).alias(
            "shard"
        ),
        (col("first_row") + row_number().over(running_window)).alias("place"),
    )
    shard_starts = assigned.groupBy("shard").agg(F.min("place").alias("first_place"))
    slot = (col("place") - col("first_place")).alias("slot")
    return assigned.join(broadcast(shard_starts), "shard").select(
        *_SORT_COLUMNS, "shard", slot
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write the documents as Parquet partitioned by ``shard``, sorted within each file.

    The plan provides the first key of each shard, so the texts are shuffled once and multiple
    tasks can write the same shard. Duplicate rows share a key and therefore a shard. An existing
    ``shard`` column is replaced.
    """
    key = struct(*_SORT_COLUMNS)
    first_keys = (
        plan_shards(docs, num_shards).groupBy("shard").agg(F.min(key).alias("key"))
    )
    boundaries = first_keys.agg(collect_list(struct("key", "shard"))).scalar()
    rows = docs.select(
        struct("*").alias("row"), *_sort_key_columns()
    ).repartitionByRange(*_SORT_COLUMNS)
    lower_bounds = F.filter(col("cuts"), lambda boundary: boundary["key"] <= key)
    sharded = rows.withColumn("cuts", boundaries).withColumn(
        "shard", array_max(lower_bounds["shard"])
    )
    ordered = sharded.drop("cuts").sortWithinPartitions("shard", *_SORT_COLUMNS)
    output = ordered.select(col("row").withField("shard", col("shard")).alias("row"))
    overwrite_output(output.select("row.*"), path, "parquet", ["shard"])


def _sort_key_columns() -> list[Column]:
    size = octet_length(text_or_empty()).cast("long") + 1
    checksum = crc32(text_or_empty().cast("binary"))
    return [col("doc_id"), size.alias("size"), checksum.alias("text_crc32")]


def _shard_for_midpoint(end_byte: Column, total_bytes: int, num_shards: int) -> Column:
    """Return the shard whose byte range contains a document's midpoint, using exact arithmetic."""
    doubled_midpoint = (2 * end_byte - col("size")).cast("decimal(20, 0)")
    return call_function(
        "div", doubled_midpoint * num_shards, lit(2 * total_bytes)
    ).cast("int")
