"""Tests that prefix-table BPE matches tiktoken, both from scratch and after incremental edits."""

import base64
import unicodedata
from collections import Counter
from hashlib import sha256

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.odd_rows import (
    to_ragged,
    make_edge_case_documents,
    generate_prose,
    read_table_columns,
    edge_case_text_strategy,
)
from wordheft.llm.byte_bpe import Vocabulary, decode_ids, encode_revisions, encode_texts
from wordheft.llm.chunk_cache import SPLIT_PATTERN
from wordheft.llm.prefix_table import EditableText, MergeRules
from wordheft.llm.queries import RANKS_FILE, bpe_encodings
from wordheft.llm.splitting import all_characters
from wordheft.llm.tokenizer import resolve_vocabulary_path


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(resolve_vocabulary_path(RANKS_FILE))


@pytest.fixture(scope="module")
def library():
    lines = map(
        bytes.split, resolve_vocabulary_path(RANKS_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("ranks", **options).encode_ordinary


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(edge_case_text_strategy | st.text(max_size=30), min_size=1, max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, library, texts):
    ids = vocabulary.encode(to_ragged(texts)).to_lists()
    assert ids.to_pylist() == list(map(library, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_recently_assigned_code_points_split_like_tiktoken(vocabulary, library):
    letters_and_numbers = regex.findall(r"[\p{L}\p{N}]", all_characters())
    recent_chars = [
        char for char in letters_and_numbers if unicodedata.category(char) == "Cn"
    ]
    # After a letter or number, "'s" is one regex match; after a symbol, the symbol's match
    # consumes the apostrophe.
    texts = [f"{char}'s" for char in ["a", "%", *recent_chars]]
    encoded = vocabulary.encode(to_ragged(texts)).to_lists().to_pylist()
    assert sum(ids != library(text) for text, ids in zip(texts, encoded)) == 0


def test_prefix_table_encodes_every_prefix(vocabulary, library):
    word = "aaaaaaaaaabababababinternationalizationthethethethe"
    table = vocabulary.rules.extend([], word.encode())
    for length in range(len(word) + 1):
        assert vocabulary.rules.tokens(table[:length]) == library(word[:length])


@settings(max_examples=400, deadline=None, database=None)
@given(
    edge_case_text_strategy,
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 3), edge_case_text_strategy)),
)
def test_incremental_edits_match_full_reencoding(vocabulary, library, text, edits):
    editable = EditableText(vocabulary.rules, text)
    for position, num_removed, replacement in edits:
        start = position % (len(text) + 1)
        replacement = replacement[: position % 4]
        editable.replace(start, min(start + num_removed, len(text)), replacement)
        text = text[:start] + replacement + text[start + num_removed :]
        assert editable.ids() == library(text)


def test_edit_in_long_word_recomputes_only_nearby_bytes(
    vocabulary, library, monkeypatch
):
    editable = EditableText(
        vocabulary.rules, "".join(filter(str.isalpha, generate_prose(0, 2000)))
    )
    original_extend = MergeRules.extend
    recomputed_bytes = []

    def spy_extend(rules, table, data):
        recomputed_bytes.append(len(data))
        return original_extend(rules, table, data)

    monkeypatch.setattr(MergeRules, "extend", spy_extend)
    editable.replace(4000, 4003, "straße")
    editable.append("ing")
    assert editable.ids() == library(editable.text)
    assert sum(recomputed_bytes) < 150


def test_rejects_invalid_bpe_vocabulary():
    byte_tokens = [bytes([byte]) for byte in range(256)]
    with pytest.raises(ValueError, match="no pair"):
        MergeRules([*byte_tokens, b"abc"])
    with pytest.raises(ValueError, match="single bytes"):
        MergeRules(byte_tokens[1:])


def test_edge_case_rows_round_trip(vocabulary, library, odd_docs, no_docs):
    rows = decode_ids(encode_texts(odd_docs, vocabulary), vocabulary).collect()
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_documents()]
    expected = Counter(
        (doc_id, tuple(library(text)), text.encode()) for doc_id, text in texts
    )
    assert (
        Counter((row.doc_id, tuple(row.ids), bytes(row.decoded)) for row in rows)
        == expected
    )
    assert decode_ids(encode_texts(no_docs, vocabulary), vocabulary).collect() == []


def test_missing_or_invalid_ids_decode_to_empty_or_null(spark, vocabulary, library):
    id_lists = [None, [], library("ok"), [5, None], [-1], [5, 10**6]]
    df = spark.createDataFrame(
        [(ids, "x") for ids in id_lists], "ids array<int>, decoded string"
    )
    decoded = [row.decoded for row in decode_ids(df.coalesce(1), vocabulary).collect()]
    assert decoded == [b"", b"", b"ok", None, None, None]


def test_encodes_each_revision(spark, vocabulary, library):
    edits = [
        (None, None, "'ll see"),
        (0, 2, "They"),
        None,
        (-5, 1, None),
        (3, 999, "é"),
    ]
    schema = (
        "doc_id long, text string, edits array<struct<start:int,stop:int,text:string>>"
    )
    docs = spark.createDataFrame([(1, "We", edits), (2, None, None)], schema)
    texts = ["We", "We'll see", "They'll see", "They'll see", "hey'll see", "heyé"]
    expected = [(1, revision, library(text)) for revision, text in enumerate(texts)]
    assert sorted(encode_revisions(docs, vocabulary).collect()) == [
        *expected,
        (2, 0, []),
    ]


def test_query_matches_reference_on_sample_documents(spark, small_dir, library):
    expected = []
    for doc_id, text in sorted(
        read_table_columns(small_dir, "documents", "doc_id", "text")
    ):
        ids = library(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(bpe_encodings(spark, small_dir).collect()) == expected
