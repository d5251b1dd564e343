"""Tests that bit-packed token files round-trip token ids and support random access."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.odd_rows import make_edge_case_documents, read_table_columns
from wordheft.llm.bit_packing import TokenFile, TokenFileWriter, pack_ids, unpack_ids
from wordheft.llm.queries import token_files
from wordheft.llm.ragged import Ragged
from wordheft.llm.token_files import read_manifest, read_token_files, write_token_files


@pytest.mark.parametrize("bits", [1, 3, 8, 15, 16, 17, 31, 32])
def test_packs_ids_at_exact_bit_width(bits):
    for count in (0, 1, 7, 8, 9, 100):
        ids = np.random.default_rng(count).integers(0, 2**bits, count, np.uint32)
        packed_int = sum(value << (bits * i) for i, value in enumerate(ids.tolist()))
        assert pack_ids(ids, bits) == packed_int.to_bytes(
            -(-count * bits // 8), "little"
        )
        assert unpack_ids(pack_ids(ids, bits), bits, count).tolist() == ids.tolist()


def test_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_ids(np.array([8], np.uint32), 3)


def test_reads_any_range_across_blocks():
    ids = np.random.default_rng(0).integers(0, 2**17, 60, np.uint32)
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, bits=17, block_ids=19)
    writer.append(pa.array([4, None]), Ragged.from_lengths(ids[:25], [1, 24]))
    writer.append(pa.array([9]), Ragged.from_lengths(ids[25:], [35]))
    writer.finish()
    content = stream.getvalue()

    token_file = TokenFile(pa.BufferReader(content))
    assert token_file.doc_ids.to_pylist() == [4, None, 9]
    assert token_file.document(1).tolist() == ids[1:25].tolist()
    for start in range(61):
        for stop in range(start, 61):
            assert token_file.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        token_file.ids(0, 61)
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(content[:-1]))


def test_edge_case_rows_round_trip_in_order(
    spark, odd_docs, tokenizer, library_ids, tmp_path
):
    output_dir = tmp_path / "odd [name] 100%"
    write_token_files(odd_docs, str(output_dir), tokenizer, block_ids=1000)
    # Simulate a partial file left behind by a lost executor.
    (output_dir / "tokens" / "0000000-lost.bin").write_bytes(b"half a file")

    rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    actual = Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in rows
    )
    assert actual == Counter(
        (doc_id, tuple(library_ids(text)))
        for doc_id, text in make_edge_case_documents()
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)

    file_name = read_manifest(spark, str(output_dir)).first().file_name
    assert TokenFile(pa.memory_map(str(output_dir / "tokens" / file_name))).bits == 16
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, str(output_dir), tokenizer)


def test_empty_input(spark, no_docs, tokenizer, tmp_path):
    write_token_files(no_docs, str(tmp_path), tokenizer)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_on_sample_documents(spark, small_dir, library_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_columns(small_dir, "documents", "doc_id", "text")
    ):
        ids = np.array(library_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(token_files(spark, small_dir).collect()) == expected
