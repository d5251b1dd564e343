"""Latent semantic analysis: a truncated SVD of the L2-normalized document-term matrix A.

Uses the block Lanczos method on ``A A'``, which needs a few passes over the matrix where plain
subspace iteration needs dozens. The basis stays distributed, as one short array per document;
only its Gram matrix is processed on the driver.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, posexplode, xxhash64

from wordheft.models import tall
from wordheft.operators.counting import count_words
from wordheft.operators.joins import size_aware_join
from wordheft.operators.links import Links, document_term_links
from wordheft.operators.scoring import weigh
from wordheft.operators.vectors import (
    build_term_vectors,
    build_term_vocabulary,
    build_unit_vectors,
)
from wordheft.sources.scratch import LoopState, snapshot

# A direction whose squared norm is below this fraction of the largest is rounding noise.
_NOISE_FLOOR = 1e-10
_MAX_STEPS = 20


@dataclass(frozen=True)
class LatentSpace:
    """The top latent dimensions of a corpus, in descending order of ``singular_values``.

    ``documents`` has each document's ``coordinates``. ``words`` is the vocabulary with each
    word's ``loadings``, which is all that :func:`project_documents` needs.
    """

    singular_values: list[float]
    documents: DataFrame
    words: DataFrame


def fit_latent_space(
    docs: DataFrame, dimensions: int, tolerance: float = 0.08
) -> LatentSpace:
    """Fit up to ``dimensions`` latent dimensions, or fewer if the matrix has a lower rank.

    Stops once ``|A A' u - s^2 u| <= tolerance * s^2`` for each left singular vector u and its
    singular value s.
    """
    vocabulary = build_term_vocabulary(docs)
    matrix = snapshot(build_term_vectors(docs, vocabulary).drop("doc_freq"))
    with document_term_links(matrix.frame, rows=matrix.rows) as (to_terms, to_docs):
        eigenvalues, eigenvectors = _lanczos(
            matrix.frame, to_terms, to_docs, dimensions, tolerance
        )
        term_projections = snapshot(
            _multiply_chain(eigenvectors, len(eigenvalues), to_terms)
        ).frame
    singular_values = np.sqrt(eigenvalues)
    documents = eigenvectors.select(
        "doc_id", _scale_row(singular_values).alias("coordinates")
    )
    loadings = term_projections.select(
        "term", _scale_row(1 / singular_values).alias("loadings")
    )
    words = size_aware_join(loadings, vocabulary, ["term"])
    return LatentSpace(singular_values.tolist(), documents, words.drop("term"))


def project_documents(docs: DataFrame, word_loadings: DataFrame) -> DataFrame:
    """Project new documents into a fitted space, with one ``coordinate`` per ``dimension_no``."""
    counts = count_words(docs.select("doc_id", "text"))
    vectors = build_unit_vectors(weigh(counts, word_loadings, is_foreign=True))
    return (
        vectors.select(
            "doc_id", "weight", posexplode("loadings").alias("at", "loading")
        )
        .groupBy("doc_id", (col("at") + 1).alias("dimension_no"))
        .agg(F.sum(col("weight") * col("loading")).alias("coordinate"))
    )


def _lanczos(
    matrix: DataFrame, to_terms: Links, to_docs: Links, k: int, tolerance: float
) -> tuple[np.ndarray, DataFrame]:
    """Return the top ``k`` eigenvalues of ``A A'`` and their unit eigenvectors as a tall matrix.

    Each row of the state holds ``basis_size`` orthonormal basis columns, followed by the image
    under ``A A'`` of the last ``block_size`` of them. ``projected`` is ``A A'`` projected onto
    that basis.
    """
    basis_size, block_size = 0, 2 * k
    loop = LoopState()
    state = snapshot(_random_initial_block(matrix, block_size)).frame
    projected = np.zeros((0, 0))
    for _ in range(_MAX_STEPS):
        gram = tall.compute_gram_matrix(state, basis_size + block_size)
        cross_gram = gram[:basis_size, basis_size:]
        image_gram = gram[basis_size:, basis_size:]
        coeffs = np.linalg.solve(gram[:basis_size, :basis_size], cross_gram)
        residual_gram = image_gram - cross_gram.T @ coeffs
        squared_norms, directions = np.linalg.eigh(residual_gram)
        is_independent = squared_norms > _NOISE_FLOOR * image_gram.trace()

        values = np.zeros(0)
        vectors = np.zeros((0, 0))
        has_converged = False
        if basis_size:
            projected = np.pad(projected, (0, block_size))
            projected[:, -block_size:], projected[-block_size:, :] = (
                cross_gram,
                cross_gram.T,
            )
            values, vectors = _largest_eigenpairs(projected, k)
            last_block = vectors[-block_size:]
            squared_residuals = (last_block * (residual_gram @ last_block)).sum(axis=0)
            has_converged = (
                basis_size > block_size
                and (squared_residuals <= (tolerance * values) ** 2).all()
            )
        if has_converged or not is_independent.any():
            return (
                values,
                snapshot(
                    tall.multiply_by_local_matrix(
                        state, np.pad(vectors, ((0, block_size), (0, 0)))
                    )
                ).frame,
            )

        normalizer = directions[:, is_independent] / np.sqrt(
            squared_norms[is_independent]
        )
        transform = np.block(
            [
                [np.eye(basis_size), -coeffs @ normalizer],
                [np.zeros((block_size, basis_size)), normalizer],
            ]
        )
        basis = snapshot(tall.multiply_by_local_matrix(state, transform)).frame
        block_size = int(is_independent.sum())
        new_block = basis.withColumn("row", F.slice("row", basis_size + 1, block_size))
        basis_size += block_size
        image = _multiply_chain(
            new_block, block_size, to_terms, to_docs
        ).withColumnRenamed("row", "image")
        joined = basis.join(image, "doc_id")
        state = loop.advance(
            joined.select("doc_id", concat("row", "image").alias("row"))
        ).frame
    raise RuntimeError(
        f"the latent dimensions did not converge within {_MAX_STEPS} passes"
    )


def _largest_eigenpairs(symmetric: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    values, vectors = np.linalg.eigh(symmetric)
    top_indices = np.flatnonzero(values > _NOISE_FLOOR * values[-1])[::-1][:k]
    return values[top_indices], vectors[:, top_indices]


def _random_initial_block(matrix: DataFrame, width: int) -> DataFrame:
    """Return a deterministic starting block of ``width`` hashed values in [-1, 1] per document."""
    random_values = (
        xxhash64(lit(column), "doc_id") / 2.0**63 for column in range(width)
    )
    return matrix.select("doc_id").distinct().withColumn("row", array(*random_values))


def _multiply_chain(matrix: DataFrame, width: int, *factors: Links) -> DataFrame:
    """Multiply a tall matrix by each of ``factors`` in turn."""
    # An aggregation needs at least one column, so a zero-width matrix gets a null placeholder.
    columns = [f"c{i}" for i in range(max(width, 1))]
    product = matrix.selectExpr(
        "doc_id", *(f"get(row, {i}) {c}" for i, c in enumerate(columns))
    )
    for factor in factors:
        product = factor.multiply(product, columns)
    return product.withColumn("row", F.slice(array(columns), 1, width)).drop(*columns)


def _scale_row(scales: np.ndarray) -> Column:
    scaled = (col("row")[i] * scale for i, scale in enumerate(scales.tolist()))
    return array(*scaled).cast("array<double>")
