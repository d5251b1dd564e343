"""Cache BPE encodings so that repeated words are encoded only once.

Byte-level BPE pre-tokenizes text with ``SPLIT_PATTERN`` and never merges across matches. Some
match boundaries can be detected from the adjacent bytes alone. Texts are split at these boundaries
into chunks, mostly single words, and only cache misses are passed to the underlying encoder.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordheft.llm.ragged import Ragged

# Pre-tokenization regex used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Texts are only ever split before one of these characters.
BOUNDARY_CHARACTERS = " \n,."
TOKEN_ID_DTYPE = np.dtype("<u4")

_BYTES_PER_CALL = 128 * 1024

Encoder = Callable[[list[str]], Sequence[Sequence[int]]]


def find_safe_boundaries(texts: Ragged) -> np.ndarray:
    """Return sorted byte offsets where splitting does not affect ``SPLIT_PATTERN`` matches.

    These are the start and end of every text, positions before a space or newline that follows
    non-whitespace, and positions before a comma or period that follows a lowercase ASCII letter.
    """
    padded = np.concatenate(
        (np.zeros(3, np.uint8), texts.values, np.zeros(1, np.uint8))
    )
    third_last = padded[:-3]
    second_last = padded[1:-2]
    last = padded[2:-1]
    next_byte = padded[3:]
    # In UTF-8, non-ASCII whitespace has lead byte C2 (two bytes) or E1 to E3 (three bytes).
    after_multibyte_space = (second_last == 0xC2) | (
        (third_last >= 0xE1) & (third_last <= 0xE3)
    )
    before_space = (next_byte == ord(" ")) | (next_byte == ord("\n"))
    before_punctuation = (next_byte == ord(",")) | (next_byte == ord("."))
    is_boundary = before_space & (last > ord(" ")) & ~after_multibyte_space
    is_boundary |= before_punctuation & (last >= ord("a")) & (last <= ord("z"))
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def encode_rows(encoder: Encoder, texts: Ragged) -> pa.Array:
    """Encode each text and return its token ids as binary. Malformed UTF-8 is read as U+FFFD."""
    encoded = [pa.array([], pa.large_binary())]
    for _, batch in texts.slabs(_BYTES_PER_CALL):
        rows = batch.to_binary().to_numpy(zero_copy_only=False)
        ids = encoder([row.decode(errors="replace") for row in rows])
        encoded.append(Ragged.from_rows(ids, TOKEN_ID_DTYPE).to_binary())
    return pa.concat_arrays(encoded)


class ChunkCache:
    """An LFU cache of about ``capacity`` bytes around an encoder that splits by ``SPLIT_PATTERN``."""

    def __init__(self, encoder: Encoder, capacity: int = 24 * 1024 * 1024):
        self._encoder = encoder
        self._capacity = capacity
        self._chunks = self._ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.float32)

    def encode(self, texts: Ragged) -> Ragged:
        """Return the same token ids that the underlying encoder would produce for each full text."""
        boundaries = find_safe_boundaries(texts)
        chunks, inverse_indices = Ragged(texts.values, boundaries).distinct()
        slots = self._remember(chunks)
        ids = Ragged.from_binary(
            self._ids.take(slots).take(inverse_indices), TOKEN_ID_DTYPE
        )
        self._forget_rare_chunks()
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _remember(self, chunks: Ragged) -> np.ndarray:
        """Return the cache slot of each distinct chunk, encoding and inserting any misses."""
        chunk_indices = (
            pc.index_in(self._chunks, value_set=chunks.to_binary())
            .fill_null(-1)
            .to_numpy()
        )
        hit_slots = np.flatnonzero(chunk_indices >= 0)
        slots = np.full(len(chunks), -1)
        slots[chunk_indices[hit_slots]] = hit_slots
        miss_indices = np.flatnonzero(slots < 0)
        slots[miss_indices] = len(self._chunks) + np.arange(len(miss_indices))

        new_chunks = chunks.take(miss_indices)
        self._ids = pa.concat_arrays(
            [self._ids, encode_rows(self._encoder, new_chunks)]
        )
        self._chunks = pa.concat_arrays([self._chunks, new_chunks.to_binary()])
        self._uses = np.concatenate(
            (self._uses, np.zeros(len(miss_indices), np.float32))
        )
        self._uses[slots] += 1
        return slots

    def _forget_rare_chunks(self) -> None:
        while self._chunks.nbytes + self._ids.nbytes > self._capacity:
            retained_slots = np.sort(
                np.argsort(self._uses, kind="stable")[len(self._uses) // 4 + 1 :]
            )
            self._chunks, self._ids = self._chunks.take(retained_slots), self._ids.take(
                retained_slots
            )
            # Decay usage counts so the cache adapts when the input language changes.
            self._uses = self._uses[retained_slots] * np.float32(0.9)
