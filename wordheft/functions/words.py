"""Expressions that tokenize text into an array of words. Null text yields an empty array."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    btrim,
    coalesce,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    split,
    transform,
    when,
)

# ASCII whitespace; the same six characters as \s in a Java regex.
WHITESPACE = " \t\n\x0b\f\r"
# The control characters and the space, U+0000 to U+0020.
TRIMMED_CHARACTERS = "".join(map(chr, range(0x21)))
# Punctuation that normalization removes from any position in a token.
DELETED_PUNCTUATION = ".,'{}=(!?)\""

# The cleaning tokenizer does not split on vertical tabs, so a token can contain them.
_TOKEN_CHARACTER = r"[^ \t\n\r\f]"

# Token filters in order of precedence. Each pattern must match an entire normalized token.
DROP_RULES = {
    "empty": "",
    "bracketed": rf"\[{_TOKEN_CHARACTER}*\]",
    "numeric": rf"[0-9](?:{_TOKEN_CHARACTER}*[\p{{L}}\p{{Nd}}_])?",
    "symbol_led": r"[^a-zA-Z0-9\s]++[a-zA-Z0-9:\x0B]*+",
}


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def _get_rule_patterns(rules: Iterable[str]) -> dict[str, str]:
    selected = set(rules)
    if unknown := selected - DROP_RULES.keys():
        raise ValueError(
            f"unknown drop rules {sorted(unknown)}; choose from {list(DROP_RULES)}"
        )
    return {name: pattern for name, pattern in DROP_RULES.items() if name in selected}


def plain_words(text: Column) -> Column:
    """Tokenize on ASCII whitespace, preserving case and punctuation."""
    return _extract_matches(text, r"\S+")


def split_words(text: Column) -> Column:
    """Split on runs of whitespace and trim control characters from each token.

    Unlike :func:`plain_words`, empty text or leading whitespace yields an empty token.
    Trailing whitespace and whitespace-only text do not.
    """
    trimmed = rtrim(text, lit(WHITESPACE))
    tokens = transform(
        split(trimmed, r"\s+"), lambda x: btrim(x, lit(TRIMMED_CHARACTERS))
    )
    return when((text == "") | (trimmed != ""), tokens).otherwise(array())


def extract_raw_tokens(text: Column) -> Column:
    """Extract the tokens before cleaning, delimited by space, tab, LF, CR and FF."""
    return _extract_matches(text, f"{_TOKEN_CHARACTER}+")


def normalize_text(text: Column) -> Column:
    """Lowercase a token or a full text and remove :data:`DELETED_PUNCTUATION`."""
    return regexp_replace(lower(text), f"[{DELETED_PUNCTUATION}]", "")


def first_matching_drop_rule(word: Column, rules: Iterable[str] = DROP_RULES) -> Column:
    """Return the name of the first drop rule that matches a normalized token, or null."""
    rule_matches = [
        when(word.rlike(rf"\A(?:{pattern})\z"), name)
        for name, pattern in _get_rule_patterns(rules).items()
    ]
    return coalesce(*rule_matches, lit(None).cast("string"))


def cleaned_words(text: Column, rules: Iterable[str] = DROP_RULES) -> Column:
    """Return the non-empty normalized tokens that match none of the drop ``rules``.

    The text is normalized once and a single regex both tokenizes and filters it, which is much
    cheaper than testing each token. ``symbol_led`` treats every non-ASCII letter as a
    symbol and so drops words such as "über"; leave it out for languages other than English.
    """
    drop_pattern = "|".join(_get_rule_patterns(rules).values())
    char = _TOKEN_CHARACTER
    return _extract_matches(
        normalize_text(text), f"(?<!{char})(?!(?:{drop_pattern})(?!{char})){char}+"
    )


def neighbouring_words(words: Column) -> Column:
    """Return the bigrams of ``words`` as an array of ``(word, next_word)`` structs."""
    num_bigrams = greatest(size(words) - 1, lit(0))
    bigrams = arrays_zip(F.slice(words, 1, num_bigrams), F.slice(words, 2, num_bigrams))
    return bigrams.cast("array<struct<word: string, next_word: string>>")
