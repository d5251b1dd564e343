"""Read and write a corpus as bit-packed token id files in the ``bit_packing`` format.

Each task attempt writes its own file under ``tokens/``. Spark commits the file names of successful
attempts to the Parquet table ``manifest/``, and readers only open files listed there, so an
executor failure cannot drop or duplicate a document.
"""

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wordheft.llm.bit_packing import BLOCK_IDS, TokenFile, TokenFileWriter
from wordheft.llm.ragged import MAX_BATCH_VALUES, Ragged
from wordheft.llm.tables import select_id_and_text, text_hash
from wordheft.llm.tokenizer import Tokenizer
from wordheft.sources.filesystem import Location, escape_glob, open_filesystem
from wordheft.workers import ship_package

_MANIFEST_SCHEMA = "part int, file_name string, n_docs long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    end_id: int = 0,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Write the token ids of each ``text``, followed by ``end_id``, in ascending ``doc_id`` order.

    The texts are shuffled once, into range partitions that each become one file. ``path`` must be
    new or empty, on a filesystem that Arrow can open from every executor.

    A null or empty text is stored as just ``end_id``, and a long text spans multiple blocks. Rows
    with a null ``doc_id`` sort first. Rows with the same id are all written, ordered by text hash.
    Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    target = Location(spark, path)
    if target.exists() and target.count_entries():
        raise FileExistsError(f"{path} is not empty")
    ship_package(spark)
    root = target.qualified()
    bit_width = max(tokenizer.largest_id, end_id, 1).bit_length()
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"{partition_id:07d}-{uuid.uuid4().hex}.bin"
        fs, tokens_dir = open_filesystem(f"{root}/tokens")
        fs.create_dir(tokens_dir)
        with fs.open_output_stream(f"{tokens_dir}/{file_name}") as stream:
            writer = TokenFileWriter(stream, bit_width, block_ids)
            for batch in chain([first_batch], batches):
                for row_slice, texts in Ragged.from_binary(batch["text"]).slabs():
                    token_ids = broadcast_tokenizer.value.encode(texts).terminated(
                        end_id
                    )
                    writer.append(batch["doc_id"][row_slice], token_ids)
            writer.finish()
        entry = [
            pa.array([partition_id], pa.int32()),
            [file_name],
            [writer.n_docs],
            [writer.n_tokens],
        ]
        yield pa.record_batch(entry, ["part", "file_name", "n_docs", "n_tokens"])

    sort_keys = [col("doc_id"), text_hash()]
    partitioned = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    partitioned.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{path}/manifest"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file, with ``start`` as the number of tokens in all preceding files."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        escape_glob(f"{path}/manifest")
    )
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("part"))
    return manifest.withColumn("start", cumulative_tokens - col("n_tokens"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of tokens in all preceding documents. ``ids`` holds little-endian
    unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    ship_package(spark)
    root = Location(spark, path).qualified()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, tokens_dir = open_filesystem(f"{root}/tokens")
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{tokens_dir}/{entry['file_name']}") as source:
                yield from _documents(TokenFile(source), entry["start"])

    manifest = read_manifest(spark, path)
    partitioned = manifest.repartition(max(manifest.count(), 1))
    return partitioned.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def _documents(token_file: TokenFile, file_start: int) -> Iterator[pa.RecordBatch]:
    _, batch_starts = np.unique(
        token_file.bounds[:-1] // MAX_BATCH_VALUES, return_index=True
    )
    for start, stop in pairwise([*batch_starts, len(token_file.doc_ids)]):
        offsets = token_file.bounds[start : stop + 1]
        token_ids = Ragged(
            token_file.ids(offsets[0], offsets[-1]), offsets - offsets[0]
        )
        yield pa.record_batch(
            {
                "doc_id": token_file.doc_ids[start:stop],
                "start": file_start + offsets[:-1],
                "n_tokens": token_ids.lengths(),
                "ids": token_ids.to_binary().cast(pa.binary()),
            }
        )
