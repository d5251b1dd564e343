"""Reference implementations of the term weighting in plain Python and dense NumPy."""

import math
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\f\r]+", text or "")


def compute_corpus_scores(
    data_dir: str, background: bool = False
) -> dict[int, dict[str, float]]:
    """Compute TF-IDF scores per document, using corpus or background document frequencies."""
    term_counts = {
        r["doc_id"]: Counter(words_of(r["text"]))
        for r in read_rows(data_dir, "corpus_docs")
    }
    doc_freq, num_docs = Counter(
        word for counts in term_counts.values() for word in counts
    ), len(term_counts)
    if background:
        num_docs = sum(
            max(row["num_docs"], 0) for row in read_rows(data_dir, "vocab_shards")
        )
        doc_freq = Counter()
        for _, word, doc_count in {
            tuple(row.values()) for row in read_rows(data_dir, "shard_words")
        }:
            doc_freq[word] += max(doc_count, 0)
    return {
        doc_id: {
            word: math.log10(count / doc_length + 1)
            * math.log10((num_docs + 1) / (doc_freq[word] + 1))
            for word, count in counts.items()
        }
        for doc_id, counts in term_counts.items()
        if (doc_length := counts.total())
    }


def build_normalized_matrix(
    data_dir: str, background: bool = False
) -> tuple[list[int], np.ndarray]:
    """Return the sorted ids and L2-normalized vectors of documents with a positive score."""
    scores = compute_corpus_scores(data_dir, background)
    ids = sorted(
        doc_id for doc_id, doc_scores in scores.items() if max(doc_scores.values()) > 0
    )
    word_index = {
        word: i
        for i, word in enumerate(
            {w for doc_scores in scores.values() for w in doc_scores}
        )
    }
    matrix = np.zeros((len(ids), len(word_index)))
    for row, doc_id in enumerate(ids):
        matrix[row, [word_index[word] for word in scores[doc_id]]] = list(
            scores[doc_id].values()
        )
    return ids, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def read_labels(data_dir: str) -> dict[int, str]:
    """Return the topic of each document that has exactly one distinct non-null topic."""
    topics_by_doc = {row["doc_id"]: set() for row in read_rows(data_dir, "corpus_docs")}
    for row in read_rows(data_dir, "doc_topics"):
        if row["topic"] is not None and row["doc_id"] in topics_by_doc:
            topics_by_doc[row["doc_id"]].add(row["topic"])
    return {
        doc_id: topics.pop()
        for doc_id, topics in topics_by_doc.items()
        if len(topics) == 1
    }


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of a directory's part files in file name order."""
    content = b"".join(part.read_bytes() for part in sorted(output_dir.glob("part-*")))
    return content.decode().split("\n")[:-1]
