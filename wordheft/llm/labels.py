"""Select a bounded sample of labeled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, crc32, lit, xxhash64

from wordheft.operators.joins import union_by_name
from wordheft.sources.scratch import snapshot


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic 25% evaluation holdout; false for null."""
    hash_bucket = crc32(col("doc_id").cast("string").cast("binary")) % 4
    return hash_bucket.eqNullSafe(2)


def sample_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, per_class: int
) -> DataFrame:
    """Sample up to ``per_class`` rows of ``doc_id``, ``label`` and ``weight`` per class (0 and 1).

    Labels of documents present in ``docs`` are sampled by a hash of ``doc_id``. ``weight`` is the
    number of labels that a sampled row represents. Nulls, non-binary labels and documents with
    conflicting labels are excluded, and duplicate labels count once.
    """
    labels_df = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    combined_df = union_by_name(
        labels_df.where("label IN (0, 1)"),
        docs.select("doc_id", lit(True).alias("here")),
    )
    is_valid = (bool_or("here") & (F.min("label") == F.max("label"))).alias("is_usable")
    grouped = combined_df.dropna(subset="doc_id").groupBy("doc_id")
    valid_df = grouped.agg(F.min("label").alias("label"), is_valid).where("is_usable")
    label_snapshot = snapshot(
        valid_df.drop("is_usable"), ones=count_if(col("label") == 1)
    )

    def sample_class(label: int, class_size: int) -> DataFrame:
        class_df = label_snapshot.frame.where(col("label") == label).orderBy(
            xxhash64("doc_id")
        )
        return class_df.limit(per_class).withColumn(
            "weight", lit(max(class_size / per_class, 1.0))
        )

    n_positive = label_snapshot.totals["ones"]
    return union_by_name(
        sample_class(0, label_snapshot.rows - n_positive), sample_class(1, n_positive)
    )
