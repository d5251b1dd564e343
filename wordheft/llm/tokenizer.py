"""A picklable wrapper around a ``tokenizers`` tokenizer that can be broadcast to executors."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import tokenizers
from tokenizers.pre_tokenizers import ByteLevel

from wordheft.llm.chunk_cache import (
    BOUNDARY_CHARACTERS,
    TOKEN_ID_DTYPE,
    ChunkCache,
    encode_rows,
)
from wordheft.llm.ragged import Ragged


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


@dataclass(frozen=True)
class Tokenizer:
    """Encodes full texts, without truncation, padding or added special tokens.

    It stores the contents of the tokenizer file, so executors do not need a local copy. A special
    token string inside a text is encoded as that token, unless ``specials_as_text`` is set.
    """

    definition: str
    specials_as_text: bool = False

    @classmethod
    def from_file(cls, path: str | Path, specials_as_text: bool = False) -> Tokenizer:
        """Load a ``tokenizer.json``."""
        return cls(Path(path).read_text(encoding="utf-8"), specials_as_text)

    def __reduce__(self):
        return Tokenizer, (self.definition, self.specials_as_text)

    @cached_property
    def largest_id(self) -> int:
        """The largest token id in the vocabulary, including special tokens."""
        return max(self._model.get_vocab().values())

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each UTF-8 text."""
        if self._cache is None:
            return Ragged.from_binary(
                encode_rows(self._encode_strings, texts), TOKEN_ID_DTYPE
            )
        return self._cache.encode(texts)

    def _encode_strings(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    @cached_property
    def _model(self) -> tokenizers.Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_str(self.definition)
        model.no_truncation()
        model.no_padding()
        model.encode_special_tokens = self.specials_as_text
        return model

    @cached_property
    def _cache(self) -> ChunkCache | None:
        """A word-level cache, or None unless chunking is guaranteed to preserve the token ids."""
        pre_tokenizer = self._model.pre_tokenizer
        splits_by_pattern = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        spans_chunk_boundary = any(
            token.lstrip
            or token.rstrip
            or set(token.content) & set(BOUNDARY_CHARACTERS)
            for token in self._model.get_added_tokens_decoder().values()
        )
        if (
            splits_by_pattern
            and self._model.normalizer is None
            and not spans_chunk_boundary
        ):
            return ChunkCache(self._encode_strings)
        return None
