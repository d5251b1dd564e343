"""Pieces shared by the SQL statements of the jobs, in DuckDB's dialect."""

PLAIN_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0b\f\r]+')"

SPLIT_WORDS = r"""CASE
    WHEN text IS NULL OR regexp_full_match(text, '[ \t\n\x0b\f\r]+') THEN []
    ELSE list_transform(
        regexp_split_to_array(regexp_replace(text, '[ \t\n\x0b\f\r]+$', ''), '[ \t\n\x0b\f\r]+'),
        lambda piece: regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
    END"""

RAW_TOKENS = r"regexp_extract_all(coalesce(text, ''), '[^ \t\n\f\r]+')"

# DuckDB lower-cases letter by letter, so the two contextual rules of Unicode are spelled out.
_LOWER_TOKEN = r"""lower(regexp_replace(replace(token, chr(304), 'i' || chr(775)),
    '([\p{Lu}\p{Ll}])Σ($|[^\p{Lu}\p{Ll}])', '\1ς\2', 'g'))"""

NORMALIZED_TOKEN = f"""regexp_replace({_LOWER_TOKEN}, '[.,''{{}}=(!?)"]', '', 'g')"""

DROPPED_BY = r"""CASE
    WHEN word = '' THEN 'empty'
    WHEN starts_with(word, '[') AND ends_with(word, ']') THEN 'bracketed'
    WHEN regexp_matches(word, '^[0-9]') AND regexp_matches(word, '[\p{L}\p{Nd}_]$') THEN 'numeric'
    WHEN regexp_full_match(word, '[^a-z0-9\x0b]+[a-z0-9:\x0b]*') THEN 'symbol_led'
    END"""

CLEANED_WORDS = f"""list_filter(
    list_transform({RAW_TOKENS}, lambda token: {NORMALIZED_TOKEN}),
    lambda word: ({DROPPED_BY}) IS NULL)"""

UNIQUE_LINES = "(SELECT DISTINCT * FROM corpus_lines)"

LABELS = """(
    SELECT doc_id, min(topic) AS topic FROM doc_topics SEMI JOIN corpus_docs USING (doc_id)
    GROUP BY doc_id HAVING count(DISTINCT topic) = 1)"""

CHANGED_DOCS = """(
    WITH deciding AS (
        SELECT * FROM doc_changes WHERE change_kind IN ('put', 'delete')
        QUALIFY row_number() OVER (
            PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT doc_id, corpus, text FROM corpus_docs ANTI JOIN deciding USING (doc_id)
    UNION ALL
    SELECT doc_id, corpus, text FROM deciding WHERE change_kind = 'put')"""

BACKGROUND_WORDS = """(
    SELECT word, count(*) AS shards, sum(doc_freq)::BIGINT AS doc_freq
    FROM (SELECT DISTINCT * FROM shard_words WHERE doc_freq > 0) GROUP BY word)"""

BACKGROUND_DOCS = """(
    SELECT coalesce(sum(num_docs), 0)::BIGINT FROM vocab_shards WHERE num_docs > 0)"""


def utc_date(column: str) -> str:
    """The UTC date of a timestamp column."""
    return f"make_timestamp(epoch_us({column}))::DATE"


def tokens(texts: str, words: str = PLAIN_WORDS) -> str:
    """A subquery with one row per occurrence of a ``word``."""
    return f"(SELECT * EXCLUDE (text), unnest({words}) AS word FROM {texts})"


def counts(texts: str, doc: str = "doc_id", words: str = PLAIN_WORDS) -> str:
    """A subquery with ``word_count`` and ``doc_size`` per document and ``word``."""
    return f"""(
        SELECT {doc}, word, count(*) AS word_count,
            sum(count(*)) OVER (PARTITION BY {doc})::BIGINT AS doc_size
        FROM {tokens(texts, words)} GROUP BY {doc}, word)"""


def scores_sql(
    texts: str,
    doc: str = "doc_id",
    by: str = "",
    words: str = PLAIN_WORDS,
    log: str = "log10",
) -> str:
    """A subquery with all factors and the ``score``; ``doc`` includes the corpus column ``by``."""
    same_corpus = f"WHERE t.{by} IS NOT DISTINCT FROM c.{by}" if by else ""
    return f"""(
        SELECT *, {log}(word_count / doc_size + 1) AS tf,
            {log}((num_docs + 1) / (doc_freq + 1)) AS icf, tf * icf AS score
        FROM (
            SELECT *, count(*) OVER (PARTITION BY word {by and ", " + by}) AS doc_freq,
                (SELECT count(DISTINCT ({doc})) FROM {texts} t {same_corpus}) AS num_docs
            FROM {counts(texts, doc, words)} c))"""


def background_scores_sql(texts: str, doc: str = "doc_id") -> str:
    """A subquery with each word's ``score`` against the background vocabulary."""
    return f"""(
        SELECT {doc}, word, word_count, coalesce(doc_freq, 0) AS background_freq,
            log10(word_count / doc_size + 1)
                * log10(({BACKGROUND_DOCS} + 1) / (coalesce(doc_freq, 0) + 1)) AS score
        FROM {counts(texts, doc)} LEFT JOIN {BACKGROUND_WORDS} USING (word))"""


def unit_vectors_sql(scored: str) -> str:
    """A subquery with the positive scores and their unit-length ``weight``."""
    return f"""(
        SELECT *, score / sqrt(sum(score * score) OVER (PARTITION BY doc_id)) AS weight
        FROM {scored} WHERE score > 0)"""


def rank_sql(by: str, value: str, tie: str, decimals: int = 12) -> str:
    """A row's place in its group, by falling rounded value and then by ``tie``."""
    order = f"round({value}, {decimals}) DESC, {tie}"
    return f"row_number() OVER (PARTITION BY {by} ORDER BY {order})::INTEGER"
