"""Sparse document vectors in coordinate (COO) format: one weighted row per document and word."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from wordheft.functions.profiles import PLAIN, Profile
from wordheft.functions.rounding import (
    COSINE_DECIMALS,
    SCORE_DECIMALS,
    desc_rounded,
    to_fixed_point,
)
from wordheft.operators.counting import count_words
from wordheft.operators.joins import skew_aware_join, fits_broadcast, size_aware_join
from wordheft.operators.ordering import with_running_totals
from wordheft.operators.piles import (
    BYTES_PER_ROW,
    PARTITION_ID_COL,
    PartitionedFrame,
    document_window,
)
from wordheft.operators.scoring import build_vocabulary, weigh
from wordheft.sources.scratch import Snapshot, snapshot

# Each byte of a word's 64-bit hash determines one index and one sign in the projected vector.
_SLOTS_PER_WORD = 8
_MAX_SLOTS_PER_BYTE = 128


def build_unit_vectors(scores: DataFrame) -> DataFrame:
    """Return the non-zero scores with a ``weight`` that is L2-normalized per document.

    Documents without a positive score are dropped. A score is negative if a background corpus
    reports a document frequency above its document count. Intended for documents that were read
    as a single row each, whose words therefore fit in one task.
    """
    score = col("score")
    # A fixed summation order gives identical texts bit-identical weights.
    window = document_window(scores).orderBy(score)
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    norm = when(F.max(score).over(window) > 0, sqrt(F.sum(score * score).over(window)))
    return (
        scores.where(score != 0)
        .withColumn("weight", score / norm)
        .dropna(subset="weight")
    )


def build_partitioned_vectors(
    docs: PartitionedFrame,
    vocabulary: Snapshot,
    profile: Profile = PLAIN,
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`build_unit_vectors`, preserving the partitioning for any vocabulary size."""
    if fits_broadcast(vocabulary):
        return build_unit_vectors(
            weigh(count_words(docs.frame, profile), vocabulary, profile, by)
        )
    return build_unit_vectors(
        docs.weigh(docs.look_up(vocabulary.frame, profile, by), profile, by)
    )


def build_term_vocabulary(
    docs: DataFrame, profile: Profile = PLAIN, by: Sequence[str] = ()
) -> Snapshot:
    """Build the vocabulary with a surrogate key, ``term``, that is cheaper to join on than a word.

    The same word gets a different term in each corpus of ``by``, so joins never cross corpora.
    """
    vocabulary = build_vocabulary(docs, profile, by)
    return snapshot(vocabulary.withColumn("term", monotonically_increasing_id()))


def build_term_vectors(
    docs: DataFrame,
    vocabulary: Snapshot,
    profile: Profile = PLAIN,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build unit vectors keyed by ``term``.

    Returns ``doc_id``, ``term``, ``doc_freq``, ``weight``, the ``by`` columns and the partition id.
    """
    num_entries = vocabulary.frame.agg(F.sum("doc_freq")).first()[0] or 0
    partitioned = PartitionedFrame.of_documents(
        docs.select("doc_id", *by, "text"), num_entries * BYTES_PER_ROW
    )
    vectors = build_partitioned_vectors(partitioned, vocabulary, profile, by)
    return vectors.select("doc_id", "term", "doc_freq", "weight", *by, PARTITION_ID_COL)


def group_duplicate_vectors(vectors: DataFrame) -> Snapshot:
    """Group documents with identical vectors, using a 128-bit fingerprint.

    Returns one row per ``doc_id``, with the lowest id in its group as ``vector_id``, the group size
    as ``twins``, and the dot product between any two group members as ``twin_cosine``.
    """
    weight = to_fixed_point(col("weight"), SCORE_DECIMALS)
    hashes = {
        name: bit_xor(xxhash64(lit(name), "term", weight)) for name in ("hi", "lo")
    }
    fingerprints = snapshot(
        vectors.groupBy("doc_id").agg(
            *(hash_expr.alias(name) for name, hash_expr in hashes.items()),
            F.sum(col("weight") * col("weight")).alias("twin_cosine"),
        )
    ).frame
    groups = fingerprints.groupBy(*hashes).agg(
        F.min("doc_id").alias("vector_id"), count("*").alias("twins")
    )
    duplicates = groups.where(col("twins") > 1)
    members = skew_aware_join(
        fingerprints, duplicates, list(hashes), "left", load="twins"
    ).select(
        "doc_id",
        coalesce("vector_id", "doc_id").alias("vector_id"),
        coalesce("twins", lit(1)).alias("twins"),
        "twin_cosine",
    )
    return snapshot(members)


def deduplicate_vectors(vectors: DataFrame, members: Snapshot) -> DataFrame:
    """Keep one representative vector per group from :func:`group_duplicate_vectors`."""
    duplicate_ids = members.frame.where(col("doc_id") != col("vector_id")).select(
        "doc_id"
    )
    return size_aware_join(vectors, duplicate_ids, ["doc_id"], "left_anti")


def index_vocabulary(
    vocabulary: DataFrame, min_docs: int = 2, max_share: float = 0.5
) -> DataFrame:
    """Filter words by document frequency and assign a zero-based ``word_no`` in byte order."""
    filtered = vocabulary.where(
        col("doc_freq").between(min_docs, col("num_docs") * max_share)
    )
    indexed = with_running_totals(filtered, [], ["word"], word_no=lit(1))
    return indexed.withColumn("word_no", col("word_no") - 1)


def to_sparse_rows(vectors: DataFrame) -> DataFrame:
    """Collect one row per document, with sorted ``word_no`` as ``indices`` and their ``values``."""
    entries = sort_array(collect_list(struct("word_no", "weight")))
    return vectors.groupBy("doc_id").agg(
        entries["word_no"].alias("indices"), entries["weight"].alias("values")
    )


def project_vectors(scores: DataFrame, dimensions: int = 256) -> DataFrame:
    """Project each document to unit-length ``coordinates`` whose dot products estimate cosines.

    This is the sparse Johnson-Lindenstrauss transform of Kane and Nelson (2014): a word's hash
    determines one index and sign in each of eight bands, so no vocabulary has to be stored. The
    standard error is about ``dimensions ** -0.5``.
    """
    num_bands = _SLOTS_PER_WORD
    band_size = dimensions // num_bands
    if band_size < 1 or dimensions % num_bands or _MAX_SLOTS_PER_BYTE % band_size:
        raise ValueError("dimensions must be a power of two from 8 to 1024")

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hash_bytes = (
                batch["hashes"]
                .flatten()
                .to_numpy()
                .view(np.uint8)
                .reshape(-1, num_bands)
            )
            row_indices = np.repeat(
                np.arange(len(batch)), batch["hashes"].value_lengths()
            )
            flat_indices = (
                row_indices[:, None] * dimensions + np.arange(num_bands) * band_size
            )
            flat_indices += hash_bytes % band_size
            signs = np.where(hash_bytes < _MAX_SLOTS_PER_BYTE, 1.0, -1.0)
            signed_scores = signs * batch["scores"].flatten().to_numpy()[:, None]
            dense = np.bincount(
                flat_indices.ravel(), signed_scores.ravel(), len(batch) * dimensions
            )
            dense = dense.reshape(-1, dimensions)
            dense /= np.linalg.norm(dense, axis=1, keepdims=True)
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * dimensions
            coordinates = pa.ListArray.from_arrays(offsets, dense.ravel())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "coordinates": coordinates}
            )

    # Sorting fixes the summation order, so identical texts get bit-identical coordinates.
    entries = sort_array(collect_list(struct(xxhash64("word").alias("hash"), "score")))
    return (
        scores.where(col("score") > 0)
        .groupBy("doc_id")
        .agg(entries["hash"].alias("hashes"), entries["score"].alias("scores"))
        .mapInArrow(project_batches, "doc_id bigint, coordinates array<double>")
    )


def compute_typicality(vectors: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each document's ``cosine`` similarity to its corpus centroid, and its ``rank_no``."""
    vectors = snapshot(vectors.select("doc_id", *by, "word", "weight")).frame
    centroids = snapshot(
        vectors.groupBy(*by, "word").agg(
            F.sum("weight").alias("centre"), count("*").alias("n")
        )
    )
    norms = centroids.frame.groupBy(*by).agg(
        sqrt(F.sum(col("centre") ** 2)).alias("norm")
    )
    dot_products = (
        skew_aware_join(vectors, centroids, [*by, "word"], load="n")
        .groupBy("doc_id", *by)
        .agg(F.sum(col("weight") * col("centre")).alias("dot"))
    )
    cosine = (col("dot") / col("norm")).alias("cosine")
    cosines = skew_aware_join(snapshot(dot_products).frame, norms, by).select(
        "doc_id", *by, cosine
    )
    rank_order = [desc_rounded("cosine", COSINE_DECIMALS), "doc_id"]
    return with_running_totals(cosines, by, rank_order, rank_no=lit(1))
