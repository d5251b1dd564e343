"""Plain Python reference implementations of the operators, and a packing validity check."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest


def collapse_whitespace(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def simhash(text: str | None, shingle_words: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    shingles = [" ".join(words[start : start + shingle_words]) for start in starts]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def close_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    pairs = combinations(sorted(set(fingerprints)), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def find_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def assert_valid_packing(pieces, documents, capacity: int) -> int:
    """Validate packed pieces against (doc_id, token ids) pairs; return the number of sequences."""
    expected = Counter()
    for doc_id, ids in documents:
        stops = range(len(ids), 0, -capacity)[::-1]
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected[
                doc_id, piece, start, np.array(ids[start:stop], "<u4").tobytes()
            ] += 1
    assert (
        Counter((row.doc_id, row.piece, row.start, bytes(row.ids)) for row in pieces)
        == expected
    )

    sequence_lengths = defaultdict(int)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert (row.offset, row.length) == (
            sequence_lengths[row.sequence_id],
            len(row.ids) // 4,
        )
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)
