"""Encode and decode DataFrames of text with a rank-based byte-level BPE vocabulary.

Token ids are computed by ``prefix_table`` and match tiktoken's output without special tokens.
Rows are processed independently with no shuffle, so null or duplicate ids, duplicate rows and
empty DataFrames need no special handling. A null text or token id list is treated as empty.
Encoding time is linear in the number of bytes, even for a single arbitrarily long word.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from wordheft.llm.chunk_cache import ChunkCache
from wordheft.llm.prefix_table import EditableText, MergeRules
from wordheft.llm.ragged import Ragged
from wordheft.llm.tables import select_id_and_text, text_or_empty
from wordheft.sources.tables import repartition_small_input
from wordheft.workers import ship_package

_REVISION_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "revision": pa.int32(), "ids": pa.list_(pa.int32())}
)


class Vocabulary:
    """A BPE vocabulary of token bytes ordered by rank. A token's rank is also its id."""

    def __init__(self, tokens: Sequence[bytes]):
        self._tokens = Ragged.from_rows(tokens, np.uint8)
        self.rules = MergeRules(tokens)

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a file with one base64 token and its rank per line. Missing ranks get empty bytes."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(
            [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)]
        )

    def __getstate__(self) -> dict:
        return {"_tokens": self._tokens, "rules": self.rules}

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each UTF-8 text as token ids."""
        return self._cache.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each token id list to bytes, or to null if it contains a null or unknown id."""
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        rows = Ragged.from_lengths(ids.flatten().fill_null(-1).to_numpy(), lengths)
        decoded = [self._decode_slab(batch) for _, batch in rows.slabs()]
        return pa.chunked_array(decoded, pa.binary()).combine_chunks()

    def _decode_slab(self, rows: Ragged) -> pa.Array:
        in_range = (rows.values >= 0) & (rows.values < len(self._tokens))
        token_bytes = self._tokens.take(np.where(in_range, rows.values, 0))
        decoded = Ragged(
            token_bytes.values, token_bytes.offsets[rows.offsets]
        ).to_binary()
        is_unknown = ~in_range | (token_bytes.lengths() == 0)
        if is_unknown.any():
            decoded = pc.if_else(
                rows.with_values(is_unknown).reduce() == 0, decoded, None
            )
        return decoded.cast(pa.binary())

    @cached_property
    def _cache(self) -> ChunkCache:
        rules = self.rules
        return ChunkCache(lambda chunks: list(map(rules.encode, chunks)))


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize each full ``text`` and return ``doc_id`` and ``ids``. Other columns are ignored.

    With ``round_trip``, the same task also adds the ``decoded`` column of :func:`decode_ids`,
    which avoids a second Python worker per core.
    """
    broadcast_vocab = _broadcast_vocabulary(docs, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in Ragged.from_binary(batch["text"]).slabs():
                ids = broadcast_vocab.value.encode(texts).to_lists()
                decoded = (
                    {"decoded": broadcast_vocab.value.decode(ids)} if round_trip else {}
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "ids": ids, **decoded}
                )

    schema = "doc_id long, ids array<int>" + (", decoded binary" if round_trip else "")
    return repartition_small_input(select_id_and_text(docs)).mapInArrow(encode, schema)


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded`` with the bytes of ``ids``, or null if any id is null or unknown."""
    broadcast_vocab = _broadcast_vocabulary(encoded_df, vocabulary)

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(ids)

    return encoded_df.withColumn("decoded", decode("ids"))


def encode_revisions(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each ``text`` (revision 0) and the result of each of its ``edits``.

    Returns ``doc_id``, ``revision`` and ``ids``. An edit is a struct that replaces the characters
    in ``[start, stop)`` with its ``text``. Positions are clamped to the text bounds. A null
    ``start`` appends to the end, a null ``stop`` defaults to ``start``, and a null edit is a no-op.
    Encoding is incremental: only bytes near an edit are re-encoded.
    """
    broadcast_vocab = _broadcast_vocabulary(docs, vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, edits in zip(*batch.columns):
                history = _encode_edit_history(
                    broadcast_vocab.value.rules, text.as_py(), edits.as_py() or []
                )
                for revision, ids in enumerate(history):
                    yield pa.record_batch(
                        [[doc_id.as_py()], [revision], [ids]], schema=_REVISION_SCHEMA
                    )

    doc_id = col("doc_id").cast("long").alias("doc_id")
    input_df = repartition_small_input(
        docs.select(doc_id, text_or_empty().alias("text"), "edits")
    )
    return input_df.mapInArrow(
        encode_batches, "doc_id long, revision int, ids array<int>"
    )


def _encode_edit_history(
    rules: MergeRules, text: str, edits: list[dict | None]
) -> Iterator[list[int]]:
    current = EditableText(rules, text)
    yield current.ids()
    for edit in edits:
        if edit is not None:
            end = len(current.text)
            start = end if edit["start"] is None else min(max(edit["start"], 0), end)
            current.replace(
                start, min(max(edit["stop"] or 0, start), end), edit["text"] or ""
            )
        yield current.ids()


def _broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    ship_package(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(vocabulary)
