"""A bit-packed file format that stores token ids at the minimum fixed bit width.

All values are little-endian. A file has the following sections, in order:

========== ====================================================================================
blocks     token ids of ``bits`` bits each, least significant bit first; blocks are byte-aligned
offsets    per block, plus a final end entry: byte offset and token offset
documents  per document: document id, validity flag and exclusive end token offset
trailer    block count, document count, ``bits`` and magic bytes
========== ====================================================================================
"""

import struct

import numpy as np
import pyarrow as pa

from wordheft.llm.chunk_cache import TOKEN_ID_DTYPE
from wordheft.llm.ragged import Ragged

BLOCK_IDS = 64 * 1024

_MAGIC_BYTES = b"wheftok1"
_TRAILER = struct.Struct("<QQB8s")
_OFFSET_DTYPE = np.dtype([("byte", "<i8"), ("position", "<i8")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("stop", "<i8")])
# A group of eight ids is byte-aligned at any bit width, so each lane has a fixed bit offset.
_LANES = 8
_WINDOW_DTYPE = np.dtype("<u8")


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack token ids into ``bits`` bits each, zero-padded to a byte boundary."""
    if len(ids) == 0:
        return b""
    if int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit {bits} bits")
    lanes = np.zeros((-(-len(ids) // _LANES), _LANES), _WINDOW_DTYPE)
    lanes.reshape(-1)[: len(ids)] = ids
    packed = np.zeros((len(lanes), bits + _WINDOW_DTYPE.itemsize), np.uint8)
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        window = np.ndarray(
            len(lanes), _WINDOW_DTYPE, packed, byte_offset, packed.strides[:1]
        )
        window |= lanes[:, lane] << shift
    return packed[:, :bits].tobytes()[: -(-len(ids) * bits // 8)]


def unpack_ids(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` token ids from the output of :func:`pack_ids`."""
    lanes = np.empty((-(-count // _LANES), _LANES), TOKEN_ID_DTYPE)
    padded = packed + bytes(bits + _WINDOW_DTYPE.itemsize)
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        window = np.ndarray(len(lanes), _WINDOW_DTYPE, padded, byte_offset, (bits,))
        lanes[:, lane] = (window >> shift) & ((1 << bits) - 1)
    return lanes.reshape(-1)[:count]


class TokenFileWriter:
    """Streaming token file writer that buffers only the offset and document tables in memory."""

    def __init__(self, stream: pa.NativeFile, bits: int, block_ids: int = BLOCK_IDS):
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._offsets = [(0, 0)]
        self._documents = bytearray()
        self.n_docs = self.n_tokens = 0

    def append(self, doc_ids: pa.Array, token_ids: Ragged) -> None:
        """Append a batch of documents and their token ids."""
        documents = np.empty(len(token_ids), _DOCUMENT_DTYPE)
        documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
        documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        documents["stop"] = self.n_tokens + token_ids.offsets[1:]
        self._documents += documents.tobytes()
        self.n_docs += len(token_ids)
        for start in range(0, len(token_ids.values), self._block_ids):
            block = token_ids.values[start : start + self._block_ids]
            self._stream.write(pack_ids(block, self._bits))
            self.n_tokens += len(block)
            self._offsets.append((self._stream.tell(), self.n_tokens))

    def finish(self) -> None:
        """Write the offsets, document table and trailer. Readers reject the file until then."""
        trailer = _TRAILER.pack(
            len(self._offsets) - 1, self.n_docs, self._bits, _MAGIC_BYTES
        )
        self._stream.write(
            np.array(self._offsets, _OFFSET_DTYPE).tobytes() + self._documents + trailer
        )


class TokenFile:
    """Random-access reader for a source such as ``pyarrow.memory_map(path)``; needs no Spark session.

    Document ``n`` has id ``doc_ids[n]`` and spans token positions ``bounds[n]`` to ``bounds[n + 1]``.
    """

    def __init__(self, source: pa.NativeFile):
        self._source = source
        trailer_offset = source.size() - _TRAILER.size
        trailer = (
            source.read_at(_TRAILER.size, trailer_offset)
            if trailer_offset >= 0
            else b""
        )
        if not trailer.endswith(_MAGIC_BYTES):
            raise ValueError("not a complete token file")
        n_blocks, n_docs, self.bits, _ = _TRAILER.unpack(trailer)
        documents = self._table_before(trailer_offset, _DOCUMENT_DTYPE, n_docs)
        offsets = self._table_before(
            trailer_offset - documents.nbytes, _OFFSET_DTYPE, n_blocks + 1
        )
        self._first_bytes = offsets["byte"].copy()
        self._first_ids = offsets["position"].copy()
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.bounds = np.concatenate(([0], documents["stop"]))

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the zero-based ``index``."""
        return self.ids(self.bounds[index], self.bounds[index + 1])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the byte ranges needed."""
        if not 0 <= start <= stop <= self._first_ids[-1]:
            raise IndexError(f"positions {start} to {stop} are not in the file")
        parts = [np.empty(0, TOKEN_ID_DTYPE)]
        first_block = np.searchsorted(self._first_ids, start, "right") - 1
        for block in range(first_block, np.searchsorted(self._first_ids, stop)):
            block_start, block_stop = self._first_ids[block : block + 2].tolist()
            group_index, lane = divmod(max(int(start) - block_start, 0), _LANES)
            count = min(int(stop), block_stop) - block_start - group_index * _LANES
            byte_offset = int(self._first_bytes[block]) + group_index * self.bits
            packed = self._source.read_at(-(-count * self.bits // 8), byte_offset)
            parts.append(unpack_ids(packed, self.bits, count)[lane:])
        return np.concatenate(parts)

    def _table_before(self, end: int, dtype: np.dtype, count: int) -> np.ndarray:
        size = count * dtype.itemsize
        return np.frombuffer(self._source.read_at(size, end - size), dtype)
