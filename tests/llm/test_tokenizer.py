"""Tests that encoding word by word gives the same token ids as encoding whole texts."""

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.odd_rows import (
    EDGE_CASE_TEXTS,
    to_ragged,
    generate_prose,
    edge_case_text_strategy,
)
from wordheft.llm.chunk_cache import ChunkCache
from wordheft.llm.queries import TOKENIZER_FILE
from wordheft.llm.tokenizer import Tokenizer, resolve_vocabulary_path


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(edge_case_text_strategy | st.text(max_size=20), min_size=1, max_size=5))
def test_chunked_encoding_matches_reference(tokenizer, library_ids, texts):
    actual = tokenizer.encode(to_ragged(texts)).terminated(0)
    assert [ids.tolist() for ids in actual] == list(map(library_ids, texts))


def test_cache_eviction_does_not_change_results(library_ids):
    cache = ChunkCache(
        lambda chunks: [library_ids(chunk)[:-1] for chunk in chunks], capacity=2000
    )
    for text in (generate_prose(seed, 300) for seed in range(5)):
        assert cache.encode(to_ragged([text])).values.tolist() == library_ids(text)[:-1]


def test_cached_chunks_are_not_reencoded():
    cache_misses = []
    cache = ChunkCache(
        lambda chunks: cache_misses.extend(chunks) or [[1]] * len(chunks)
    )
    cache.encode(to_ragged(["to be or not to be", "to be"]))
    cache.encode(to_ragged(["to be, or"]))
    assert cache_misses == ["to", " be", " or", " not", " to", ","]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_tokenizers_match_reference_with_special_tokens_as_text(name):
    reference = tokenizers.Tokenizer.from_file(str(resolve_vocabulary_path(name)))
    reference.encode_special_tokens = True
    tokenizer = Tokenizer.from_file(
        resolve_vocabulary_path(name), specials_as_text=True
    )
    for text, ids in zip(
        EDGE_CASE_TEXTS, tokenizer.encode(to_ragged(EDGE_CASE_TEXTS)), strict=True
    ):
        assert (
            ids.tolist() == reference.encode(text or "", add_special_tokens=False).ids
        )


def test_batches_cover_all_rows_without_splitting_any():
    texts = ["ab", None, "c" * 9, "", "de", "f", "ghi"]
    batches = list(to_ragged(texts).slabs(4))
    assert [texts[row_slice] for row_slice, _ in batches] == [
        ["ab", None],
        ["c" * 9],
        ["", "de", "f"],
        ["ghi"],
    ]
    assert [row.tobytes().decode() for _, batch in batches for row in batch] == [
        t or "" for t in texts
    ]
