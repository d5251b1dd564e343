"""A text classifier that averages embeddings of character n-grams and applies a linear softmax.

Embeddings and softmax are trained jointly (Joulin et al., "Bag of tricks for efficient text
classification", EACL 2017). A word is represented only by its n-grams, so a misspelling or
inflection not seen in training still shares most of its vectors with the original word.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from wordheft.llm.ragged import Ragged, split_texts

NGRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 21
# Number of zero vectors added to every bag, so that one ambiguous word cannot dominate a very short
# text, and a few insults carry nearly as much weight in a long text as in a short one.
BAG_PADDING = 3000

_SEPARATORS = bytes(range(33)) + string.punctuation.encode()
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# N-gram count of a page of prose, including padding. Scales updates to compensate for averaging.
_TYPICAL_BAG_SIZE = 8000
_TEXT_BYTES_PER_BATCH = 512 * 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    The top ``vocabulary`` n-grams by association with the label get an embedding, provided that
    their G statistic reaches ``min_evidence``, and ``sparsity`` penalizes the norm of each
    embedding. All other n-grams count as zero vectors in the average. This prevents overfitting
    when there are only a few hundred labels.
    """

    dimensions: int = 8
    vocabulary: int = 1024
    min_evidence: float = 20.0
    sparsity: float = 0.6
    epochs: int = 150
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """A binary classifier with one ``embeddings`` row per bucket and one ``output`` column per class."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Ragged,
        labels: np.ndarray,
        weights: np.ndarray,
        config: TrainingConfig,
    ) -> SubwordModel:
        """Fit on full UTF-8 texts by minimizing the weighted cross-entropy of 0/1 labels.

        Texts are deduplicated first, and an n-gram must occur in at least two positive texts.
        """
        _, first_indices = np.unique(texts.distinct()[1], return_index=True)
        texts = texts.take(first_indices)
        labels = labels[first_indices]
        weights = weights[first_indices]
        buckets, log_ratios = _select_discriminative_buckets(texts, labels, config)
        features = _build_frequency_matrix(texts, buckets)
        # Each embedding has its own scale, which is larger for n-grams that are rarer under label 0.
        scales = log_ratios**2 * (np.count_nonzero(features[labels == 1], axis=0) > 1)
        scales = (_TYPICAL_BAG_SIZE * scales / scales.max(initial=1)).astype(np.float32)
        features *= scales
        embeddings, output, bias = _train_with_adam(features, labels, weights, config)
        return cls(buckets, embeddings * scales[:, None], output, bias)

    def probabilities(self, texts: Ragged) -> np.ndarray:
        """Return the probability of label 1 for each text. Texts without words use only the bias."""
        words, ngrams = _extract_subwords(texts)
        word_log_odds = ngrams.with_values(self._log_odds[ngrams.values]).reduce()
        text_log_odds = words.with_values(word_log_odds[words.values]).reduce()
        bag_sizes = words.with_values(ngrams.lengths()[words.values]).reduce()
        logits = np.stack(
            (np.zeros(len(texts)), text_log_odds / (bag_sizes + BAG_PADDING)), axis=1
        )
        return _softmax(logits + self.bias)[:, 1]

    @cached_property
    def _log_odds(self) -> np.ndarray:
        """Log-odds per bucket, precomputed because the output layer commutes with averaging."""
        table = np.zeros(1 << BUCKET_BITS, np.float32)
        table[self.buckets] = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        return table


def _extract_subwords(texts: Ragged) -> tuple[Ragged, Ragged]:
    """Return the word ids of each text and the n-gram hash buckets of each distinct word.

    Words are lowercased and padded with a space on each side to mark their boundaries. Consecutive
    repeats of a word count once.
    """
    tokens, word_offsets = split_texts(texts, _SEPARATORS)
    distinct_words, word_ids = tokens.distinct()
    is_run_start = np.diff(word_ids, prepend=-1, append=-1) != 0
    is_run_start[word_offsets] = True
    words = Ragged(
        word_ids[is_run_start[:-1]], np.cumsum(is_run_start)[word_offsets] - 1
    )

    joined_text = (
        " "
        + distinct_words.terminated(ord(" "))
        .values.tobytes()
        .decode(errors="replace")
        .lower()
    )
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
    spaces = np.flatnonzero(code_points == ord(" "))
    num_starts = len(code_points) - 1
    chars_to_word_end = (
        np.repeat(spaces[1:], np.diff(spaces)) - np.arange(num_starts) + 1
    )

    padded = np.pad(code_points, (0, NGRAM_LENGTHS[-1]))
    hashes = np.zeros(num_starts, np.uint32)
    buckets_by_length = []
    for length in range(1, NGRAM_LENGTHS[-1] + 1):
        hashes = (
            (hashes ^ (hashes >> 15)) + padded[length - 1 :][:num_starts]
        ) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            buckets_by_length.append(hashes >> (32 - BUCKET_BITS))
    buckets = np.stack(buckets_by_length, axis=1)[
        chars_to_word_end[:, None] >= NGRAM_LENGTHS
    ]
    ngrams_per_word = np.maximum(np.diff(spaces)[:, None] + 2 - NGRAM_LENGTHS, 0).sum(
        axis=1
    )
    return words, Ragged.from_lengths(buckets, ngrams_per_word)


def _iter_ngram_bags(
    texts: Ragged, each_word_once: bool = False
) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all n-grams in each text."""
    for _, batch in texts.slabs(_TEXT_BYTES_PER_BATCH):
        words, ngrams = _extract_subwords(batch)
        yield from (
            ngrams.take(np.unique(word_ids) if each_word_once else word_ids).values
            for word_ids in words
        )


def _select_discriminative_buckets(
    texts: Ragged, labels: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram buckets most predictive of label 1 and their log frequency ratios.

    Each distinct word in a text counts once, so a stem with many forms can be detected from only a
    few texts.
    """
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for label, bag in zip(labels, _iter_ngram_bags(texts, each_word_once=True)):
        np.add.at(counts[label], bag, np.int32(1))
    candidates = np.flatnonzero(counts[1] > 1)
    totals = counts.sum(axis=1, keepdims=True) + 1
    observed = counts[:, candidates]
    expected = observed.sum(axis=0) * (totals / totals.sum())
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    log_freq_0, log_freq_1 = np.log((observed + 1) / totals)
    significant = np.flatnonzero(
        (g_statistic >= config.min_evidence) & (log_freq_1 - log_freq_0 > 1)
    )
    selected = significant[
        np.argsort(-g_statistic[significant], kind="stable")[: config.vocabulary]
    ]
    return candidates[selected], (log_freq_1 - log_freq_0)[selected]


def _build_frequency_matrix(texts: Ragged, buckets: np.ndarray) -> np.ndarray:
    """Build the frequency matrix whose product with the embeddings is each text's mean vector."""
    bucket_to_column = np.full(1 << BUCKET_BITS, len(buckets), np.int32)
    bucket_to_column[buckets] = np.arange(len(buckets))
    frequencies = np.zeros((len(texts), len(buckets)), np.float32)
    for row, bag in zip(frequencies, _iter_ngram_bags(texts)):
        counts = np.bincount(bucket_to_column[bag], minlength=len(buckets) + 1)
        row[:] = counts[:-1] / (len(bag) + BAG_PADDING)
    return frequencies


def _train_with_adam(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    config: TrainingConfig,
) -> list[np.ndarray]:
    """Train embeddings, output layer and bias with full-batch Adam and linear learning rate decay."""
    rng = np.random.default_rng(config.seed)
    targets = np.eye(2)[labels]
    embeddings = np.zeros((features.shape[1], config.dimensions), np.float32)
    output = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2))
    bias = np.log(weights @ targets + (1, 0.01))
    parameters = [embeddings, output, bias]
    penalty = config.sparsity / max(len(labels), 1)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, config.epochs + 1):
        learning_rate = config.learning_rate * (1 - (step - 1) / config.epochs)
        hidden = features @ embeddings
        grad_logits = (_softmax(hidden @ output + bias) - targets) * (
            weights / weights.sum()
        )[:, None]
        grad_hidden = (grad_logits @ output.T).astype(np.float32)
        directions = embeddings / (
            np.linalg.norm(embeddings, axis=1, keepdims=True) + 0.01
        )
        gradients = [
            features.T @ grad_hidden + penalty * directions,
            hidden.T @ grad_logits + penalty * output,
            grad_logits.sum(axis=0),
        ]
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12
            parameter -= learning_rate * first_moment / (1 - 0.9**step) / denominator
    return parameters


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
