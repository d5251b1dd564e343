"""Weighting profiles, each defining a tokenizer and a logarithm base."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import col, ln, log10

from wordheft.functions.words import DROP_RULES, cleaned_words, plain_words, split_words


@dataclass(frozen=True)
class Profile:
    """A tokenizer and a log function. A word's score in a document is ``tf * icf``."""

    words: Callable[[Column], Column]
    log: Callable[[Column], Column]

    def tf(self, count: str = "word_count", size: str = "doc_size") -> Column:
        """Compute log-scaled term frequency, ``log(count / size + 1)``, from the named columns."""
        return self.log(col(count) / col(size) + 1.0)

    def icf(self, num_docs: str = "num_docs", doc_freq: str = "doc_freq") -> Column:
        """Compute smoothed inverse corpus frequency; exactly 0 for a word in every document."""
        return self.log((col(num_docs) + 1.0) / (col(doc_freq) + 1.0))


def cleaned_profile(rules: Iterable[str] = DROP_RULES) -> Profile:
    """Build a profile that normalizes tokens, applies the drop ``rules`` and uses natural logs."""
    return Profile(partial(cleaned_words, rules=tuple(rules)), ln)


PLAIN = Profile(plain_words, log10)
SPLIT = Profile(split_words, log10)
CLEANED = cleaned_profile()

PROFILES = {"plain": PLAIN, "split": SPLIT, "cleaned": CLEANED}
