"""Jobs that profile and compare corpora."""

from pyspark.sql import DataFrame, SparkSession

from wordheft.functions.profiles import CLEANED
from wordheft.operators import spelling, statistics
from wordheft.operators.scoring import score_documents
from wordheft.plans import sql
from wordheft.sources.tables import read_texts


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize document, token and vocabulary counts and lengths, per corpus and overall."""
    summary = statistics.summarize_corpora(
        read_texts(spark, data_dir, "corpus_docs", "corpus")
    )
    return summary.select(
        *("scope", "corpus", "num_docs", "wordless_docs", "tokens"),
        *("vocabulary", "single_words", "median_size", "max_size"),
    )


CORPUS_SIZE_SQL = f"""
    WITH scoped AS (
        SELECT unnest(['corpus', 'all']) AS scope, unnest([corpus, '']) AS corpus, text
        FROM corpus_docs),
    lengths AS (
        SELECT scope, corpus, count(*) AS num_docs, count(*) FILTER (n = 0) AS wordless_docs,
            sum(n)::BIGINT AS tokens, list(n ORDER BY n) AS sizes
        FROM (SELECT *, len({sql.PLAIN_WORDS}) AS n FROM scoped) GROUP BY ALL),
    words AS (
        SELECT scope, corpus, count(*) AS words, count(*) FILTER (word_count = 1) AS singles
        FROM {sql.counts("scoped", "scope, corpus")} GROUP BY ALL)
    SELECT scope, corpus, num_docs, wordless_docs, tokens, coalesce(words, 0) AS vocabulary,
        coalesce(singles, 0) AS single_words, sizes[(num_docs + 1) // 2] AS median_size,
        sizes[-1] AS max_size
    FROM lengths LEFT JOIN words USING (scope, corpus)"""


def stop_words(spark: SparkSession, data_dir: str, min_share: float = 0.5) -> DataFrame:
    """Find stop words per language: cleaned words in at least ``min_share`` of its documents."""
    docs = read_texts(spark, data_dir, "documents", "lang")
    words = statistics.find_stop_words(docs, CLEANED, ["lang"], min_share)
    return words.select("lang", "word", "doc_freq", "num_docs", "icf", "token_share")


STOP_WORDS_SQL = f"""
    SELECT lang, word, doc_freq, num_docs, icf,
        sum(word_count) / sum(sum(word_count)) OVER (PARTITION BY lang) AS token_share
    FROM {sql.scores_sql("documents", "lang, doc_id", "lang", sql.CLEANED_WORDS, "ln")}
    GROUP BY lang, word, doc_freq, num_docs, icf QUALIFY 2 * doc_freq >= num_docs"""


def word_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by frequency with cumulative token coverage, to help choose a vocabulary size."""
    words = statistics.build_word_dictionary(read_texts(spark, data_dir, "documents"))
    return words.select("word", "word_no", "occurrences", "doc_freq", "coverage")


WORD_DICTIONARY_SQL = f"""
    SELECT word, row_number() OVER by_frequency AS word_no, occurrences, doc_freq,
        sum(occurrences) OVER by_frequency / sum(occurrences) OVER () AS coverage
    FROM (
        SELECT word, sum(word_count)::BIGINT AS occurrences, count(*) AS doc_freq
        FROM {sql.counts("documents")} GROUP BY word)
    WINDOW by_frequency AS (ORDER BY occurrences DESC, word)"""


def compare_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise corpus similarity: Jaccard on vocabularies, cosine on summed scores."""
    docs = read_texts(spark, data_dir, "corpus_docs", "corpus")
    return statistics.compare_corpora(score_documents(docs))


COMPARE_CORPORA_SQL = f"""
    WITH vectors AS (
        SELECT corpus, word, sum(score) AS weight, count(*) OVER whole AS words,
            sqrt(sum(sum(score) ** 2) OVER whole) AS norm
        FROM {sql.scores_sql("corpus_docs", "corpus, doc_id")}
        GROUP BY corpus, word WINDOW whole AS (PARTITION BY corpus))
    SELECT a.corpus AS corpus_a, b.corpus AS corpus_b, count(*) AS shared_words,
        count(*) / (min(a.words) + min(b.words) - count(*)) AS jaccard,
        coalesce(sum(a.weight * b.weight) / nullif(min(a.norm) * min(b.norm), 0), 0) AS cosine
    FROM vectors a JOIN vectors b ON a.word = b.word AND a.corpus < b.corpus
    GROUP BY a.corpus, b.corpus"""


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words significantly more frequent in one corpus than in all others combined."""
    return statistics.find_distinctive_words(
        read_texts(spark, data_dir, "corpus_docs", "corpus")
    )


DISTINCTIVE_WORDS_SQL = f"""
    SELECT corpus, word, a AS count_in, b AS count_out,
        2 * (a * ln(a / (size_a * p)) + if(b = 0, 0, b * ln(b / (size_b * p)))) AS keyness
    FROM (
        SELECT corpus, word, word_count AS a, doc_size AS size_a,
            (sum(word_count) OVER (PARTITION BY word) - word_count)::BIGINT AS b,
            sum(word_count) OVER () - doc_size AS size_b, (a + b) / (size_a + size_b) AS p
        FROM {sql.counts("corpus_docs", "corpus")})
    WHERE a * size_b > b * size_a AND keyness >= {statistics.SIGNIFICANT_KEYNESS}"""


def spelling_variants(
    spark: SparkSession, data_dir: str, factor: int = 10
) -> DataFrame:
    """Find rare spellings at edit distance 1 from a far more common word, with their excess ICF."""
    return spelling.find_spelling_variants(
        read_texts(spark, data_dir, "corpus_docs", "doc_id"), factor
    )


# Split each word at every position to match substitutions, deletions, insertions and
# transpositions on the resulting parts.
SPELLING_VARIANTS_SQL = f"""
    WITH held AS MATERIALIZED (SELECT doc_id, word FROM {sql.counts("corpus_docs")}),
    words AS MATERIALIZED (SELECT word, count(*) AS doc_freq FROM held GROUP BY word),
    cut AS MATERIALIZED (
        SELECT word, left(word, n - 1) AS head, word[n] AS own, word[n + 1:] AS tail
        FROM (SELECT word, unnest(generate_series(1, length(word))) AS n FROM words)),
    edits AS (
        SELECT a.word, b.word AS usual_word FROM cut a JOIN cut b USING (head, tail)
        UNION SELECT word, head || tail FROM cut
        UNION SELECT head || tail, word FROM cut
        UNION SELECT word, head || tail[1] || own || tail[2:] FROM cut),
    variants AS (
        SELECT a.word, usual_word, a.doc_freq, b.doc_freq AS usual_freq
        FROM edits JOIN words a USING (word) JOIN words b ON b.word = usual_word
        WHERE length(a.word) >= 4 AND b.doc_freq >= 10 * a.doc_freq
        QUALIFY row_number() OVER (PARTITION BY a.word ORDER BY b.doc_freq DESC, usual_word) = 1)
    SELECT v.word, usual_word, doc_freq, usual_freq, count(DISTINCT doc_id) AS joint_freq,
        log10((joint_freq + 1) / (doc_freq + 1)) AS excess_icf
    FROM (SELECT *, unnest([word, usual_word]) AS either FROM variants) v
    JOIN held ON held.word = either GROUP BY v.word, usual_word, doc_freq, usual_freq"""
