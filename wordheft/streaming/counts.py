"""Running counts over streams of lines and documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from wordheft.functions.dates import utc_date
from wordheft.functions.profiles import PLAIN, Profile
from wordheft.operators.background import Background
from wordheft.operators.counting import (
    LINE_DOC_KEYS,
    count_documents,
    count_words_by,
    explode_distinct_words,
    join_num_docs,
    with_doc_size,
)
from wordheft.operators.joins import skew_aware_join
from wordheft.operators.keywords import top_words
from wordheft.operators.merging import make_aggregate_merge, make_upsert_merge
from wordheft.operators.scoring import inverse_corpus_frequency
from wordheft.sources.scratch import snapshot
from wordheft.sources.tables import repartition_small_input
from wordheft.streaming.job import RevisingJob

_DAILY_KEYS = ("corpus", "read_date")


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Drop duplicate lines. No watermark is set, as duplicates can arrive arbitrarily late."""
    return lines.dropDuplicates([*LINE_DOC_KEYS, "byte_offset"])


class WordCountStream(RevisingJob):
    """Maintains per-document word counts from lines that may be unordered, late or duplicated."""

    def __init__(self, spark: SparkSession, folder: str, profile: Profile = PLAIN):
        sum_merge = make_aggregate_merge([*LINE_DOC_KEYS, "word"], word_count=F.sum)
        super().__init__(spark, folder, {"counts": sum_merge})
        self._profile = profile

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_lines(stream.select(*LINE_DOC_KEYS, "byte_offset", "text"))

    def changed_rows(self, batch: DataFrame) -> dict[str, DataFrame]:
        return {"counts": count_words_by(batch, LINE_DOC_KEYS, self._profile)}

    def result(self) -> DataFrame:
        return self.tables.read("counts")


class VocabularyStream(RevisingJob):
    """Maintains each corpus's vocabulary, including the earliest document containing each word.

    Every new document changes the inverse corpus frequency (ICF) of all words, so ICF is
    computed on read.
    """

    def __init__(self, spark: SparkSession, folder: str, profile: Profile = PLAIN):
        merges = {
            "vocabulary": make_aggregate_merge(
                ["corpus", "word"], doc_freq=F.sum, first_holder=F.min
            ),
            "sizes": make_aggregate_merge(["corpus"], num_docs=F.sum),
        }
        super().__init__(spark, folder, merges)
        self._profile = profile

    def changed_rows(self, batch: DataFrame) -> dict[str, DataFrame]:
        doc_words = explode_distinct_words(
            repartition_small_input(batch), self._profile
        )
        vocabulary = doc_words.groupBy("corpus", "word").agg(
            count("*").alias("doc_freq"),
            F.min(struct("modified_at", "doc_id")).alias("first_holder"),
        )
        return {"vocabulary": vocabulary, "sizes": count_documents(batch, ["corpus"])}

    def result(self) -> DataFrame:
        vocabulary = join_num_docs(
            self.tables.read("vocabulary"), self.tables.read("sizes"), ["corpus"]
        )
        icf_df = inverse_corpus_frequency(vocabulary, self._profile)
        return icf_df.withColumn("first_doc_id", col("first_holder.doc_id")).drop(
            "first_holder"
        )


class DailyKeywordStream(RevisingJob):
    """Maintains the top ``k`` words per corpus and UTC day. Late lines update their own day."""

    def __init__(
        self, spark: SparkSession, folder: str, background: Background, k: int
    ):
        self._add_up = make_aggregate_merge([*_DAILY_KEYS, "word"], word_count=F.sum)
        super().__init__(
            spark,
            folder,
            {"counts": self._add_up, "keywords": make_upsert_merge(_DAILY_KEYS)},
        )
        self._background = background
        self._k = k

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_lines(stream).withColumn(
            "read_date", utc_date(col("read_at"))
        )

    def changed_rows(self, batch: DataFrame) -> dict[str, DataFrame]:
        batch_counts = snapshot(count_words_by(batch, _DAILY_KEYS)).frame
        scores = self._background.weigh(
            with_doc_size(self._totals_of_days(batch_counts), _DAILY_KEYS)
        )
        keywords = top_words(scores, _DAILY_KEYS, self._k)
        return {
            "counts": batch_counts.sortWithinPartitions("read_date"),
            "keywords": keywords.select(
                *_DAILY_KEYS, "rank_no", "word", "word_count", "score"
            ),
        }

    def result(self) -> DataFrame:
        return self.tables.read("keywords")

    def _totals_of_days(self, batch_counts: DataFrame) -> DataFrame:
        """Return the stored plus batch word counts for each corpus and day in the batch."""
        if self.tables.next_revision() == 0:
            return batch_counts
        affected_days = snapshot(
            batch_counts.select(*_DAILY_KEYS).distinct(), earliest=F.min("read_date")
        )
        recent_counts = self.tables.read("counts").where(
            col("read_date") >= affected_days.totals["earliest"]
        )
        return snapshot(
            self._add_up(
                skew_aware_join(recent_counts, affected_days, _DAILY_KEYS, "left_semi"),
                batch_counts,
            )
        ).frame
