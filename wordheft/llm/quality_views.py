"""Feature extraction for two disjoint document views: content, and page layout with metadata."""

import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, log1p, pmod, xxhash64

from wordheft.llm.ragged import Ragged, split_texts

# Optional metadata columns used by the page view.
CATEGORIES = ("source", "lang")
DECLARED_LENGTH = "n_chars"
CATEGORY_SLOTS = 64

_WHITESPACE = b" \t\n\v\f\r"
_PUNCTUATION_MARKS = ".,!?|"
# Byte classes whose frequencies are used as features. Unlisted bytes are control characters.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _WHITESPACE,
    b".,",
    b"!?",
    b"|",
    "".join(
        char for char in string.punctuation if char not in _PUNCTUATION_MARKS
    ).encode(),
    bytes(range(128, 256)),
]
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def extract_content_features(texts: Ragged) -> np.ndarray:
    """Compute byte class frequency, word length and repetition features for each text."""
    class_ids = np.frombuffer(
        texts.values.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8
    )
    num_classes = len(_BYTE_CLASSES) + 1
    counts = np.array(
        [
            np.bincount(row, minlength=num_classes)
            for row in texts.with_values(class_ids)
        ]
    )
    class_fractions = counts / np.maximum(texts.lengths(), 1)[:, None]

    words, text_offsets = split_texts(texts, _WHITESPACE)
    word_ids = Ragged(words.distinct()[1].astype(np.uint32) + 1, text_offsets)
    word_lengths = words.lengths()
    prev_ids = _lag_values(word_ids)
    trigrams = (
        _lag_values(prev_ids).values * _HASH_MULTIPLIER + prev_ids.values
    ) * _HASH_MULTIPLIER + word_ids.values
    word_fractions = [
        _row_mean(word_ids, word_lengths <= 3),
        _row_mean(word_ids, word_lengths > 20),
        _row_mean(word_ids, word_ids.values == prev_ids.values),
        _duplicate_fraction(word_ids),
        _duplicate_fraction(word_ids.with_values(trigrams)),
    ]
    fractions = np.column_stack((class_fractions, *word_fractions))
    return np.column_stack(
        (fractions, np.sqrt(fractions), np.log1p(_row_mean(word_ids, word_lengths)))
    )


def extract_layout_features(texts: Ragged) -> np.ndarray:
    """Compute line count, line length and duplicate line features, independent of wording."""
    lines, text_offsets = split_texts(texts, b"\r\n")
    line_ids = Ragged(lines.distinct()[1], text_offsets)
    line_lengths = lines.lengths()
    stats = [
        line_ids.lengths(),
        _row_mean(line_ids, line_lengths),
        line_ids.with_values(line_lengths).reduce(np.maximum),
    ]
    log_stats = np.log1p(np.column_stack(stats))
    return np.column_stack(
        (
            log_stats,
            log_stats**2,
            _row_mean(line_ids, line_lengths < 40),
            _duplicate_fraction(line_ids),
        )
    )


def metadata_columns(docs: DataFrame) -> list[Column]:
    """Return the log declared length and a hash slot per category. Missing columns count as null."""

    def column_or_null(name: str, data_type: str) -> Column:
        return (col(name) if name in docs.columns else lit(None)).try_cast(data_type)

    log_length = log1p(greatest(column_or_null(DECLARED_LENGTH, "long"), lit(0)))
    hashes = (
        xxhash64(lit(name), column_or_null(name, "string")) for name in CATEGORIES
    )
    return [log_length, *(pmod(hash_col, lit(CATEGORY_SLOTS)) for hash_col in hashes)]


def one_hot_encode_slots(page_features: np.ndarray) -> np.ndarray:
    """Replace the hash slot indices in the page features with one indicator column per slot."""
    numeric_features, slots = np.hsplit(
        page_features, [page_features.shape[1] - len(CATEGORIES)]
    )
    indicators = np.zeros((len(page_features), CATEGORY_SLOTS), page_features.dtype)
    np.put_along_axis(indicators, slots.astype(int), 1, axis=1)
    return np.hstack((numeric_features, indicators))


def _lag_values(rows: Ragged) -> Ragged:
    """Shift the values in each row right by one, filling the first position with 0."""
    values = np.insert(rows.values, 0, 0)
    values[rows.offsets] = 0
    return rows.with_values(values[:-1])


def _row_mean(rows: Ragged, values: np.ndarray) -> np.ndarray:
    return rows.with_values(values).reduce() / np.maximum(rows.lengths(), 1)


def _duplicate_fraction(rows: Ragged) -> np.ndarray:
    """Return the fraction of each row's 32-bit values that duplicate an earlier value in the row."""
    keys = np.sort((rows.owners() << 32) | rows.values)
    return _row_mean(rows, np.diff(keys, prepend=-1) == 0)
