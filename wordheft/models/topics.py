"""Topic modelling with latent Dirichlet allocation, fitted by expectation maximization."""

import math
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, least, lit, ln, posexplode, when

from wordheft.models.kmeans import SphericalKMeans
from wordheft.models.themes import collect_top_words
from wordheft.operators.counting import count_words
from wordheft.operators.joins import size_aware_join
from wordheft.operators.links import EdgeBlocks
from wordheft.operators.scoring import weigh
from wordheft.operators.vectors import build_term_vocabulary, build_unit_vectors
from wordheft.sources.scratch import LoopState, Snapshot, snapshot

# Fraction of a document initially assigned to its cluster's topic; the rest is spread uniformly.
_INITIAL_FOCUS = 0.7
# Keeps a nonzero weight for words that occur in every document.
_MIN_IDF = 0.01


@dataclass(frozen=True)
class FittedTopicModel:
    """A fitted topic model.

    ``mixtures`` has the ``share`` of each ``topic_no`` in each document, ``words`` the
    ``probability`` of each ``word`` in each topic, and ``summary`` each topic's ``token_share``
    and ``top_words``.
    """

    mixtures: DataFrame
    words: DataFrame
    summary: DataFrame


@dataclass(frozen=True)
class TopicModel:
    """Learns ``k`` topics from word counts.

    Every word is modelled, but very common and very rare words are down-weighted because they do
    little to distinguish topics (Wilson and Chew, "Term weighting schemes for latent Dirichlet
    allocation", NAACL 2010). Fitting stops once an iteration changes the log-likelihood by less
    than ``tolerance`` per word. Initializing from a rough clustering takes far fewer iterations
    than random initialization. The priors are pseudo-counts.
    """

    k: int
    tolerance: float = 0.01
    max_steps: int = 100
    doc_prior: float = 0.1
    word_prior: float = 0.1

    def fit(self, docs: DataFrame, num_words: int = 10) -> FittedTopicModel:
        """Fit the model. A document without words gets a uniform topic distribution."""
        vocabulary = build_term_vocabulary(docs)
        idf = least(col("icf"), lit(1.0)) + _MIN_IDF
        weighted_count = (
            col("word_count") * idf * col("doc_freq") / (col("doc_freq") + 2)
        )
        scores = weigh(count_words(docs), vocabulary).withColumn(
            "word_count", weighted_count
        )
        counts = snapshot(
            scores.select("doc_id", "term", "word_count", "doc_freq", "score")
        )

        loop = LoopState()
        stats = self._tally(self._initial_split(counts.frame), loop)
        prev_likelihood = math.inf
        entries = counts.frame.select("doc_id", "term", "word_count")
        with EdgeBlocks(entries, ["doc_id"], rows=counts.rows) as blocks:
            for _ in range(self.max_steps):
                stats = self._tally(self._split(blocks, stats), loop)
                likelihood = stats.totals["likelihood"] or 0.0
                if abs(likelihood - prev_likelihood) < self.tolerance:
                    return self._describe(docs, vocabulary, stats, num_words)
                prev_likelihood = likelihood
        raise RuntimeError(
            f"the topics did not settle within {self.max_steps} iterations"
        )

    def _initial_split(self, counts: DataFrame) -> DataFrame:
        shared_terms = build_unit_vectors(counts.where(col("doc_freq") > 1))
        vectors = snapshot(shared_terms.select("doc_id", "term", "weight"))
        docs = snapshot(
            vectors.frame.select("doc_id", lit(1).alias("twins")).distinct()
        ).frame
        clusters = SphericalKMeans(self.k, free_steps=5, tolerance=None).fit(
            vectors, docs
        )
        one_hot = (
            col("cluster_no").eqNullSafe(topic).cast("double")
            for topic in range(self.k)
        )
        odds = array(
            [x * _INITIAL_FOCUS + (1 - _INITIAL_FOCUS) / self.k for x in one_hot]
        )
        return size_aware_join(counts, clusters, ["doc_id"], "left").withColumn(
            "odds", odds
        )

    def _split(self, counts: EdgeBlocks, stats: Snapshot) -> DataFrame:
        """Add the unnormalized topic responsibilities to each count as ``odds`` (the E-step)."""
        joined = counts.join(_select_doc_totals(stats).frame, ["doc_id"])
        joined = counts.join(_select_term_totals(stats).frame, ["term"], edges=joined)
        with_sizes = joined.withColumn("topic_sizes", lit(self._topic_sizes(stats)))
        return with_sizes.withColumn("odds", self._odds)

    def _tally(self, responsibilities: DataFrame, loop: LoopState) -> Snapshot:
        """Aggregate the expected ``tokens`` of each topic per document and per term in one pass."""
        with_scale = responsibilities.withColumn("unit", self._unit)
        groups = with_scale.groupingSets([["doc_id"], ["term"]], "doc_id", "term")
        count = col("word_count")
        stats = groups.agg(
            self._expected_tokens.alias("tokens"),
            F.sum(count).alias("words"),
            # The odds sum to the word's probability times a per-document constant.
            F.sum(count * ln(count / col("unit"))).alias("log_likelihood"),
        )
        likelihood_per_word = F.sum("log_likelihood") / F.sum("words")
        totals = {"terms": F.count("term"), "tokens": self._tokens_of_all_terms}
        return loop.advance(stats, likelihood=likelihood_per_word, **totals)

    def _topic_sizes(self, stats: Snapshot) -> list[float]:
        smoothing = self.word_prior * max(stats.totals["terms"], 1)
        return [(tokens or 0.0) + smoothing for tokens in stats.totals["tokens"]]

    def _per_topic(self, array_col: str) -> list[Column]:
        return [col(array_col)[topic] for topic in range(self.k)]

    @cached_property
    def _unit(self) -> Column:
        return col("word_count") / reduce(add, self._per_topic("odds"))

    @cached_property
    def _expected_tokens(self) -> Column:
        return array([F.sum(odds * col("unit")) for odds in self._per_topic("odds")])

    @cached_property
    def _tokens_of_all_terms(self) -> Column:
        is_term = col("term").isNotNull()
        return array(
            [F.sum(when(is_term, tokens)) for tokens in self._per_topic("tokens")]
        )

    @cached_property
    def _odds(self) -> Column:
        return array(
            [a * b for a, b in zip(self._doc_leanings, self._word_probabilities)]
        )

    @cached_property
    def _doc_leanings(self) -> list[Column]:
        return [
            coalesce(n, lit(0.0)) + self.doc_prior
            for n in self._per_topic("doc_tokens")
        ]

    @cached_property
    def _word_probabilities(self) -> list[Column]:
        pairs = zip(self._per_topic("term_tokens"), self._per_topic("topic_sizes"))
        return [(tokens + self.word_prior) / size for tokens, size in pairs]

    def _describe(
        self, docs: DataFrame, vocabulary: Snapshot, stats: Snapshot, num_words: int
    ) -> FittedTopicModel:
        doc_totals = size_aware_join(
            docs.select("doc_id"), _select_doc_totals(stats), ["doc_id"], "left"
        )
        total_weight = reduce(add, self._doc_leanings)
        shares = array([weight / total_weight for weight in self._doc_leanings])
        mixtures = doc_totals.select(
            "doc_id", posexplode(shares).alias("topic_no", "share")
        )

        sizes = self._topic_sizes(stats)
        smoothed_count = (
            reduce(add, self._per_topic("term_tokens")) + self.word_prior * self.k
        )
        words = (
            size_aware_join(
                _select_term_totals(stats).frame,
                vocabulary.select("term", "word"),
                ["term"],
            )
            .withColumn("topic_sizes", lit(sizes))
            .select(
                posexplode(array(self._word_probabilities)).alias(
                    "topic_no", "probability"
                ),
                "word",
                (smoothed_count / sum(sizes)).alias("overall"),
            )
        )
        # Label each topic with the words that contribute most to its KL divergence from the corpus.
        divergence = col("probability") * ln(col("probability") / col("overall"))
        summary = collect_top_words(
            words.withColumn("weight", divergence), ["topic_no"], num_words
        )
        summary = summary.withColumn(
            "token_share", lit(sizes)[col("topic_no")] / sum(sizes)
        )
        return FittedTopicModel(mixtures, words.drop("overall"), summary)


def _select_doc_totals(stats: Snapshot) -> Snapshot:
    return stats.where("term IS NULL").select(
        "doc_id", col("tokens").alias("doc_tokens")
    )


def _select_term_totals(stats: Snapshot) -> Snapshot:
    tokens = col("tokens").alias("term_tokens")
    return stats.where("term IS NOT NULL").select("term", tokens)
