"""The byte-level BPE split pattern, with Unicode character classes that match tiktoken's.

Regex engines support different Unicode versions. A character that is a letter in one engine and
unassigned in another ends a match in only one of them, which changes the surrounding token ids.
tiktoken is therefore used, but only to determine which characters belong to each class.
"""

import sys
from functools import cache
from itertools import chain, groupby

import regex
import tiktoken

from wordheft.llm.chunk_cache import SPLIT_PATTERN

_VERSIONED_CLASSES = (r"\p{L}", r"\p{N}")
_SURROGATES = range(0xD800, 0xE000)


@cache
def splitter() -> regex.Pattern[str]:
    """Compile ``SPLIT_PATTERN`` so that it matches the same way as tiktoken for every character."""
    characters = all_characters()
    pattern = SPLIT_PATTERN
    for char_class in _VERSIONED_CLASSES:
        actual = set(regex.findall(char_class, characters))
        expected = _get_tiktoken_class_members(char_class, characters)
        added = _build_character_class(expected - actual)
        removed = _build_character_class(actual - expected)
        pattern = pattern.replace(
            char_class, f"[{char_class}{added}{'--' if removed else ''}{removed}]"
        )
    return regex.compile(pattern, regex.VERSION1)


def all_characters() -> str:
    """Return every character that UTF-8 can encode."""
    code_points = chain(
        range(_SURROGATES.start), range(_SURROGATES.stop, sys.maxunicode + 1)
    )
    return "".join(map(chr, code_points))


def _get_tiktoken_class_members(char_class: str, characters: str) -> set[str]:
    """Return the characters that tiktoken matches with ``char_class``.

    An encoding skips input that its pattern does not match, and without merges its ids are bytes.
    """
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        char_class, pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return set(bytes(encoding.encode_ordinary(characters)).decode())


def _build_character_class(characters: set[str]) -> str:
    """Build a regex character class from a set of letters or numbers.

    The outer min-max range rejects common characters without testing each inner range.
    """
    if not characters:
        return ""
    consecutive_groups = groupby(
        enumerate(sorted(characters)), lambda entry: ord(entry[1]) - entry[0]
    )
    runs = ([character for _, character in run] for _, run in consecutive_groups)
    ranges = "".join(f"{run[0]}-{run[-1]}" for run in runs)
    return f"[{min(characters)}-{max(characters)}&&[{ranges}]]"
