"""Incremental byte-pair encoding by dynamic programming over prefixes.

Dropping the last token of an encoding leaves the encoding of the shorter text. A table with one
entry per byte, the last token of the prefix ending there, therefore describes the encodings of all
prefixes of a piece. Appending a byte adds one entry without changing the others, and after an edit
the recomputed entries quickly converge to the old ones.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from wordheft.llm.splitting import splitter

# Maximum number of characters the split pattern looks ahead to determine where a match ends.
_LOOKAHEAD = 2
_NO_TOKEN = -1


class MergeRules:
    """BPE merge rules, derived from a list of tokens in rank order.

    Raises ``ValueError`` unless all 256 bytes are tokens and every longer token is a merge of two
    lower-ranked tokens, which holds for any vocabulary trained by merging.
    """

    def __init__(self, tokens: Sequence[bytes]):
        byte_ranks = {
            token[0]: rank for rank, token in enumerate(tokens) if len(token) == 1
        }
        if len(byte_ranks) < 256:
            raise ValueError("the vocabulary lacks some single bytes")
        self.splitter = splitter()
        self._byte_tokens = [byte_ranks[byte] for byte in range(256)]
        self._lengths = list(map(len, tokens))
        self._longest = max(self._lengths)
        self._right_half = [_NO_TOKEN] * len(tokens)
        self._merges_by_right: dict[int, dict[int, int]] = {}
        for rank, token in enumerate(tokens):
            if len(token) > 1:
                left, right, *rest = self.tokens(self.extend([], token))
                if rest:
                    raise ValueError(f"token {rank} is no pair of earlier tokens")
                self._merges_by_right.setdefault(right, {})[left] = rank
                self._right_half[rank] = right

    def encode(self, text: str) -> list[int]:
        """Return the token ids of ``text``, encoding each split pattern match independently."""
        ids: list[int] = []
        for piece in self.splitter.findall(text):
            ids += self.tokens(self.extend([], piece.encode()))
        return ids

    def extend(self, table: list[int], data: bytes) -> list[int]:
        """Extend a piece's prefix table in place with the last token for each byte of ``data``.

        A candidate is the valid last token if it never merges with its left neighbour. The first
        candidate is the new byte. Its left neighbours, in reverse merge order, are the last token
        of the preceding prefix, that token's right half, and so on. The earliest one that would
        merge with the candidate before merging to its own left yields the next, longer candidate.
        """
        merges_by_right = self._merges_by_right
        right_half = self._right_half
        lengths = self._lengths
        no_merge = len(self._lengths)
        for position, byte in enumerate(data, len(table)):
            token = self._byte_tokens[byte]
            while lengths[token] <= position and (merges := merges_by_right.get(token)):
                left = table[position - lengths[token]]
                parent_rank = no_merge
                merged = no_merge
                while left != _NO_TOKEN:
                    if (rank := merges.get(left, no_merge)) < parent_rank:
                        merged = rank
                    left, parent_rank = right_half[left], left
                if merged == no_merge:
                    break
                token = merged
            table.append(token)
        return table

    def tokens(self, table: list[int]) -> list[int]:
        """Return a piece's token ids by backtracking through its prefix table."""
        ids, prefix_length = [], len(table)
        while prefix_length:
            ids.append(token := table[prefix_length - 1])
            prefix_length -= self._lengths[token]
        return ids[::-1]

    def repair(self, data: bytes, head: list[int], tail: list[int]) -> list[int]:
        """Rebuild an edited piece's table, reusing the entries of its unchanged prefix and suffix.

        The ``head`` entries remain valid. The ``tail`` entries are recomputed only until a run as
        long as the longest token matches the old values, since no entry looks back further.
        """
        table = self.extend(head.copy(), data[len(head) : len(data) - len(tail)])
        for offset in range(0, len(tail), self._longest):
            start = len(table)
            old_entries = tail[offset : offset + self._longest]
            if (
                self.extend(table, data[start : start + len(old_entries)])[start:]
                == old_entries
            ):
                return table + tail[offset + len(old_entries) :]
        return table


class EditableText:
    """A text that caches a prefix table per piece, so an edit re-encodes only nearby bytes."""

    def __init__(self, rules: MergeRules, text: str = ""):
        self._rules = rules
        self._sizes: list[int] = []
        self._tables: list[list[int]] = []
        self.text = ""
        self.append(text)

    def ids(self) -> list[int]:
        """Return the token ids, identical to those from encoding the current text from scratch."""
        return [token for table in self._tables for token in self._rules.tokens(table)]

    def append(self, text: str) -> None:
        """Append ``text`` to the current text."""
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, stop: int, replacement: str) -> None:
        """Replace the characters from ``start`` to ``stop`` (exclusive) with ``replacement``."""
        if not 0 <= start <= stop <= len(self.text):
            raise IndexError(f"characters {start} to {stop} are not in the text")
        bounds = list(accumulate(self._sizes, initial=0))
        self.text = text = self.text[:start] + replacement + self.text[stop:]
        edit_end = start + len(replacement)
        start_piece = max(bisect_right(bounds, start - _LOOKAHEAD) - 1, 0)
        stop_piece = len(self._sizes)
        sizes = []
        tables = []
        for match in self._rules.splitter.finditer(text, bounds[start_piece]):
            begin, end = match.span()
            old_end = end - edit_end + stop
            begin_index = bisect_right(bounds, begin) - 1
            end_index = bisect_right(bounds, old_end) - 1
            head, tail = [], []
            if begin < start and bounds[begin_index] == begin:
                head = self._tables[begin_index][
                    : len(text[begin : min(start, end)].encode())
                ]
            is_realigned = end > edit_end and bounds[end_index] == old_end
            if is_realigned:
                tail = self._tables[end_index - 1][
                    -len(text[max(begin, edit_end) : end].encode()) :
                ]
            sizes.append(end - begin)
            tables.append(self._rules.repair(match[0].encode(), head, tail))
            if is_realigned:
                stop_piece = end_index
                break
        self._sizes[start_piece:stop_piece], self._tables[start_piece:stop_piece] = (
            sizes,
            tables,
        )
