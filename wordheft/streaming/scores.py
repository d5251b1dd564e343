"""Streaming jobs that score incoming documents against a fixed background vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wordheft.functions.profiles import PLAIN
from wordheft.functions.rounding import meets_threshold
from wordheft.operators.background import Background
from wordheft.operators.counting import count_words, count_words_in_pieces
from wordheft.operators.joins import skew_aware_join
from wordheft.operators.search import extract_search_terms
from wordheft.settings import preferring
from wordheft.sources.folders import CorpusFiles
from wordheft.sources.scratch import snapshot
from wordheft.sources.tables import repartition_small_input
from wordheft.streaming.job import RevisingJob


class ScoreStream(RevisingJob):
    """Appends the scores of each incoming document exactly once."""

    def __init__(self, spark: SparkSession, folder: str, background: Background):
        super().__init__(spark, folder)
        self._background = background

    def changed_rows(self, batch: DataFrame) -> dict[str, DataFrame]:
        scores = self._background.score(repartition_small_input(batch))
        return {"scores": scores.select(*batch.drop("text").columns, "word", "score")}

    def result(self) -> DataFrame:
        return self.tables.read("scores")


class FileScoreStream(ScoreStream):
    """Appends the scores of each file from ``watch_folders`` exactly once, regardless of size."""

    def catch_up(self, stream: DataFrame) -> DataFrame:
        # The file source lists files using this session's config, not the stream's cloned session.
        num_cores = self.spark.sparkContext.defaultParallelism
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores),
            "spark.sql.sources.ignoreDataLocality": "true",
        }
        with preferring(self.spark, listing_conf):
            return super().catch_up(stream)

    def changed_rows(self, batch: DataFrame) -> dict[str, DataFrame]:
        doc_keys = ("corpus", "doc_id")
        # Coalesce, as Spark plans a task for every few files even though only names are read.
        files_df = batch.coalesce(self.spark.sparkContext.defaultParallelism)
        counts = count_words_in_pieces(CorpusFiles(files_df).pieces(), doc_keys)
        scores = self._background.weigh(counts, is_repeated=True)
        return {"scores": scores.select(*doc_keys, "word", "score")}


class AlertStream(RevisingJob):
    """Appends an alert whenever a document's ``relevance`` to a search reaches the threshold."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        background: Background,
        searches: DataFrame,
        threshold: float,
    ):
        super().__init__(spark, folder)
        # Join ICF to the search terms once, so micro-batches never read the background vocabulary.
        self._terms = snapshot(
            background.with_rarity(extract_search_terms(searches).frame)
        )
        self._threshold = threshold

    def changed_rows(self, batch: DataFrame) -> dict[str, DataFrame]:
        counts = count_words(repartition_small_input(batch.select("doc_id", "text")))
        matches = (
            skew_aware_join(counts, self._terms, ["word"])
            .groupBy("search_id", "doc_id")
            .agg(F.sum(PLAIN.tf() * col("icf")).alias("relevance"))
        )
        return {"alerts": matches.where(meets_threshold("relevance", self._threshold))}

    def result(self) -> DataFrame:
        return self.tables.read("alerts")
