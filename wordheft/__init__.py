"""TF-IDF word weighting for large text corpora on Apache Spark.

A word scores high in a document if it is frequent in that document and rare in the corpus::

    score = log(word_count / doc_size + 1) * log((num_docs + 1) / (doc_freq + 1))
"""

from wordheft.functions.profiles import CLEANED, PLAIN, SPLIT, Profile, cleaned_profile
from wordheft.operators.scoring import score_counts, score_documents, score_lines

__all__ = [
    "CLEANED",
    "PLAIN",
    "SPLIT",
    "Profile",
    "cleaned_profile",
    "score_counts",
    "score_documents",
    "score_lines",
]
