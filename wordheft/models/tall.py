"""Tall-and-skinny matrices, stored as one short, fixed-length array per ``doc_id``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_gram_matrix(matrix: DataFrame, width: int) -> np.ndarray:
    """Return the ``width`` by ``width`` Gram matrix of the columns of ``matrix.row``."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = batch["row"].flatten().to_numpy().reshape(-1, width)
            total += rows.T @ rows
        upper_indices = np.ravel_multi_index(np.triu_indices(width), total.shape)
        yield pa.record_batch(
            {"cell": upper_indices, "value": total.ravel()[upper_indices]}
        )

    partials = matrix.select("row").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    cells = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    flat_gram = np.zeros(width * width)
    flat_gram[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    upper_triangle = flat_gram.reshape(width, width)
    return upper_triangle + np.triu(upper_triangle, 1).T


def multiply_by_local_matrix(matrix: DataFrame, factor: np.ndarray) -> DataFrame:
    """Right-multiply every ``row`` by a small local matrix."""
    width, new_width = factor.shape

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["row"].flatten().to_numpy().reshape(-1, width) @ factor
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * new_width
            product = pa.ListArray.from_arrays(offsets, rows.ravel())
            yield pa.record_batch({"doc_id": batch["doc_id"], "row": product})

    return matrix.select("doc_id", "row").mapInArrow(
        multiply, "doc_id bigint, row array<double>"
    )
