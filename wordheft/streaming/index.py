"""An inverted index maintained from a stream of document changes."""

from pyspark.sql import DataFrame, SparkSession

from wordheft.operators.index import build_inverted_index
from wordheft.stores.index import IndexStore
from wordheft.streaming.job import StreamJob


class IndexStream(StreamJob):
    """Initializes the index from ``docs`` and applies puts and deletes as they arrive.

    The store ignores duplicate and superseded changes, so replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, docs: DataFrame):
        super().__init__(spark, folder)
        self.store = IndexStore(spark, folder)
        self.store.initialize(docs)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.store.apply(batch)

    def result(self) -> DataFrame:
        return build_inverted_index(self.store.entries())
