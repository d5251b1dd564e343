"""Pure-Python reference implementations of the named jobs, independent of the library and its SQL.

Each ``@job`` function takes a data directory and yields the expected rows for the job of that name.
"""

import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import chain, combinations, pairwise
from math import hypot, log, log10
from statistics import fmean

from tests.brute_force import compute_corpus_scores, read_labels, read_rows, words_of

REFERENCE_JOBS = {}


def job(function):
    REFERENCE_JOBS[function.__name__] = function
    return function


def cleaned(text: str | None) -> list[str]:
    def is_valid_token(token: str) -> bool:
        ends_with_word_char = (
            token[-1].isalpha() or token[-1].isdecimal() or token[-1] == "_"
        )
        return not (
            (token[0], token[-1]) == ("[", "]")
            or (token[0] in "0123456789" and ends_with_word_char)
            or re.fullmatch(r"[^a-z0-9\x0B]+[a-z0-9:\x0B]*", token)
        )

    tokens = re.split(
        r"[ \t\n\r\f]", re.sub(r"""[.,'{}=(!?)"]""", "", (text or "").lower())
    )
    return [token for token in tokens if token and is_valid_token(token)]


def group_rows(rows, *columns: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        key = tuple(row[column] for column in columns)
        groups[key if len(key) > 1 else key[0]].append(row)
    return groups


def count_words_by_key(rows, *columns: str, words=words_of) -> dict[object, Counter]:
    """Group rows by ``columns`` and count the words in each group, tokenizing with ``words``."""
    groups = group_rows(rows, *columns).items()
    return {
        key: Counter(chain(*(words(row["text"]) for row in group)))
        for key, group in groups
    }


def holders(counts: dict) -> Counter:
    return Counter(chain(*counts.values()))


def compute_scores(counts: dict, log_fn=log10) -> dict[object, dict[str, float]]:
    idf = {
        word: log_fn((len(counts) + 1) / (n + 1)) for word, n in holders(counts).items()
    }
    return {
        key: {
            word: log_fn(n / word_counts.total() + 1) * idf[word]
            for word, n in word_counts.items()
        }
        for key, word_counts in counts.items()
    }


def rank_top_k(
    values: dict, k: int, positive: bool = False, decimals: int = 12
) -> list[tuple]:
    """Return (rank, key, value) for the ``k`` largest values, breaking ties by key.

    Python orders strings by code point, which matches UTF-8 byte order.
    """
    keys = [key for key, value in values.items() if value > 0 or not positive]
    keys.sort(key=lambda key: (-round(values[key], decimals), key))
    return [(rank, key, values[key]) for rank, key in enumerate(keys[:k], 1)]


def get_top_word(scores: dict) -> str | None:
    return rank_top_k(scores, 1)[0][1] if scores else None


def sum_weights(weight_maps) -> Counter:
    total = Counter()
    for weights in weight_maps:
        total.update(weights)
    return total


def read_docs(data_dir: str) -> list[dict]:
    return read_rows(data_dir, "corpus_docs")


def read_deduplicated_lines(data_dir: str) -> list[dict]:
    lines_by_key = group_rows(
        read_rows(data_dir, "corpus_lines"), "corpus", "file_name", "byte_offset"
    )
    return [duplicates[0] for _, duplicates in sorted(lines_by_key.items())]


def parse_count_lines(lines: list[dict]) -> list[tuple]:
    """Parse valid lines into ((doc_id, word), (count, doc_size)) pairs, ordered by line ID."""
    pattern = r"([^\t]*)@([^@\t]+)\t([0-9]{1,12})/([0-9]{1,12})"
    sorted_lines = sorted(lines, key=lambda line: line["line_id"])
    matches = filter(
        None, (re.fullmatch(pattern, line["text"] or "") for line in sorted_lines)
    )
    return [
        ((m[2], m[1]), (int(m[3]), int(m[4])))
        for m in matches
        if int(m[3]) and int(m[4])
    ]


def read_run_sizes(data_dir: str) -> Counter:
    return Counter(
        {r["run_id"]: r["num_docs"] or 0 for r in read_rows(data_dir, "stored_runs")}
    )


@job
def diff_keys(data_dir):
    keys = defaultdict(set)
    for line in read_rows(data_dir, "stage_lines"):
        if line["layout"] == "word_count" and (line["text"] or "").count("\t") == 1:
            keys[line["run_id"]].add(line["text"].partition("\t")[0])
    for row in read_rows(data_dir, "stored_runs"):
        run = row["run_id"]
        baseline = row["baseline_run_id"]
        for key in keys[run] ^ keys[baseline] if baseline is not None else ():
            yield run, key, "run" if key in keys[run] else "baseline"


@job
def resume_from_doc_sizes(data_dir):
    lines = group_rows(read_rows(data_dir, "stage_lines"), "run_id", "layout")
    for run, num_docs in (+read_run_sizes(data_dir)).items():
        deduplicated = dict(parse_count_lines(lines[run, "doc_size"]))
        doc_freq = Counter(word for _, word in deduplicated)
        for (doc_id, word), (count, size) in deduplicated.items():
            score = log(count / size + 1) * log((num_docs + 1) / (doc_freq[word] + 1))
            yield run, doc_id, word, count, size, doc_freq[word], num_docs, score


@job
def validate_stages(data_dir):
    lines = [
        r
        for r in read_rows(data_dir, "stage_lines")
        if r["layout"] in ("doc_size", "tf")
    ]
    for run, run_lines in group_rows(lines, "run_id").items():
        parsed = parse_count_lines(run_lines)
        deduplicated = dict(parsed)
        doc_totals = sum_weights(
            {doc: count} for (doc, _), (count, _) in deduplicated.items()
        )
        mismatched_docs = {
            doc
            for (doc, _), (_, size) in deduplicated.items()
            if size != doc_totals[doc]
        }
        error_counts = len(run_lines) - len(parsed), len(parsed) - len(deduplicated)
        is_valid = (
            not any(error_counts)
            and not mismatched_docs
            and read_run_sizes(data_dir)[run] >= len(doc_totals)
        )
        yield run, len(run_lines), *error_counts, len(doc_totals), len(
            mismatched_docs
        ), is_valid


@job
def doc_sizes(data_dir):
    for corpus, lines in group_rows(
        read_deduplicated_lines(data_dir), "corpus"
    ).items():
        line_counts = Counter(line["file_name"] for line in lines)
        for file_name, word_counts in count_words_by_key(lines, "file_name").items():
            yield corpus, file_name, line_counts[file_name], word_counts.total(), len(
                word_counts
            ), len(line_counts)


@job
def join_doc_freq(data_dir):
    doc_freq = holders(count_words_by_key(read_docs(data_dir), "doc_id"))
    for doc, word_counts in count_words_by_key(
        read_deduplicated_lines(data_dir), "corpus", "file_name"
    ).items():
        yield from (
            (*doc, word, count, doc_freq[word]) for word, count in word_counts.items()
        )


@job
def corpus_size(data_dir):
    scopes = {
        ("corpus", name): group
        for name, group in group_rows(read_docs(data_dir), "corpus").items()
    }
    for scope, docs in (scopes | {("all", ""): read_docs(data_dir)}).items():
        counts = count_words_by_key(docs, "doc_id").values()
        sizes = sorted(word_counts.total() for word_counts in counts)
        word_freqs = list(sum_weights(counts).values())
        median_and_max = sizes[(len(sizes) - 1) // 2], sizes[-1]
        yield *scope, len(docs), sizes.count(0), sum(sizes), len(
            word_freqs
        ), word_freqs.count(1), *median_and_max


@job
def merge_postings(data_dir):
    for word, rows in group_rows(read_rows(data_dir, "posting_lists"), "word").items():
        postings = [
            (r["segment_id"], i)
            for r in rows
            for i in r["doc_ids"] or []
            if i is not None
        ]
        if postings:
            segment_ids, doc_ids = map(set, zip(*postings))
            yield word, len(doc_ids), len(segment_ids), sorted(doc_ids)


@job
def word_rank(data_dir):
    for corpus, docs in group_rows(read_docs(data_dir), "corpus").items():
        pairs = [
            (a, b) for doc in docs for a, b in pairwise(words_of(doc["text"])) if a != b
        ]
        edges = pairs + [(b, a) for a, b in pairs]
        degree, doc_freq = Counter(a for a, _ in edges), holders(
            count_words_by_key(docs, "doc_id")
        )
        prior = Counter(
            {w: 1 + log10((len(docs) + 1) / (doc_freq[w] + 1)) for w in degree}
        )
        rank = prior = {word: value / prior.total() for word, value in prior.items()}
        for _ in range(20):
            contributions = sum_weights({b: rank[a] / degree[a]} for a, b in edges)
            rank = {
                word: 0.15 * prior[word] + 0.85 * contributions[word] for word in prior
            }
        yield from ((corpus, *item) for item in rank.items())


@job
def spread_topics(data_dir):
    labels = read_labels(data_dir)
    doc_edges = defaultdict(dict)
    word_edges = defaultdict(dict)
    for doc, scores in compute_corpus_scores(data_dir).items():
        for word, score in (+Counter(scores)).items():
            doc_edges[doc][word] = word_edges[word][doc] = score

    def average_neighbors(values: dict, edges: dict) -> dict:
        return {
            node: fmean(map(values.get, weights), list(weights.values()))
            for node, weights in edges.items()
        }

    for topic in set(labels.values()):
        seeds = {doc: float(label == topic) for doc, label in labels.items()}
        strength = dict.fromkeys(doc_edges, 0.0) | seeds
        for _ in range(5):
            strength = (
                average_neighbors(average_neighbors(strength, word_edges), doc_edges)
                | seeds
            )
        yield from (
            (d, topic, value)
            for d, value in strength.items()
            if value and d not in labels
        )


@job
def topic_marker_words(data_dir):
    labels = read_labels(data_dir)
    counts = count_words_by_key(read_docs(data_dir), "doc_id")
    doc_freq = holders({doc: counts[doc] for doc in labels})
    for topic, topic_size in Counter(labels.values()).items():
        topic_freq = holders(
            {doc: counts[doc] for doc in labels if labels[doc] == topic}
        )
        chi_squared = {}
        for word, a in topic_freq.items():
            b, c = doc_freq[word] - a, topic_size - a
            if a * (d := len(labels) - topic_size - b) > b * c:
                marginal_product = (a + b) * (c + d) * (a + c) * (b + d)
                chi_squared[word] = (
                    len(labels) * (a * d - b * c) ** 2 / marginal_product
                )
        for rank, word, value in rank_top_k(chi_squared, 20, decimals=6):
            yield topic, rank, word, topic_freq[word], doc_freq[word] - topic_freq[
                word
            ], value


@job
def top_keywords(data_dir):
    counts = count_words_by_key(
        read_rows(data_dir, "documents"), "doc_id", words=cleaned
    )
    for doc, scores in compute_scores(counts, log).items():
        yield from ((doc, *row) for row in rank_top_k(scores, 10, positive=True))


@job
def top_documents_per_word(data_dir):
    scores = compute_corpus_scores(data_dir)
    for word, doc_freq in holders(scores).items():
        scores_by_doc = {
            doc: doc_scores[word]
            for doc, doc_scores in scores.items()
            if word in doc_scores
        }
        yield from ((word, *row, doc_freq) for row in rank_top_k(scores_by_doc, 5))


@job
def corpus_keywords(data_dir):
    counts = count_words_by_key(read_docs(data_dir), "corpus", words=cleaned)
    for corpus, scores in compute_scores(counts, log).items():
        for rank, word, score in rank_top_k(scores, 20, positive=True):
            yield corpus, rank, word, counts[corpus][word], score


@job
def phrase_scores(data_dir):
    docs = read_docs(data_dir)
    counts = count_words_by_key(
        docs, "doc_id", words=lambda text: map(" ".join, pairwise(words_of(text)))
    )
    doc_freq = holders(counts)
    for doc, scores in compute_scores(counts).items():
        for phrase in (phrase for phrase in scores if doc_freq[phrase] >= 2):
            yield doc, phrase, counts[doc][phrase], doc_freq[phrase], scores[phrase]


@job
def key_lines(data_dir):
    for corpus, lines in group_rows(
        read_deduplicated_lines(data_dir), "corpus"
    ).items():
        scores = compute_scores(count_words_by_key(lines, "file_name"))
        for file_name, file_lines in group_rows(lines, "file_name").items():
            weights = {
                (duplicates[0]["byte_offset"], text): fmean(
                    map(scores[file_name].get, words_of(text))
                )
                for text, duplicates in group_rows(file_lines, "text").items()
                if words_of(text)
            }
            for rank, line, weight in rank_top_k(weights, 3):
                yield corpus, file_name, rank, *line, weight


@job
def keyword_pairs(data_dir):
    rankings = (
        rank_top_k(scores, 10, positive=True)
        for scores in compute_corpus_scores(data_dir).values()
    )
    keywords = [sorted(word for _, word, _ in ranking) for ranking in rankings]
    keyword_freq = Counter(chain(*keywords))
    num_docs = len(read_docs(data_dir))
    for (a, b), pair_freq in Counter(
        chain(*(combinations(doc_keywords, 2) for doc_keywords in keywords))
    ).items():
        if pair_freq >= 3:
            yield a, b, pair_freq, keyword_freq[a], keyword_freq[
                b
            ], pair_freq * num_docs / (keyword_freq[a] * keyword_freq[b])


@job
def compare_profiles(data_dir):
    docs = read_docs(data_dir)
    counts = count_words_by_key(docs, "doc_id"), count_words_by_key(
        docs, "doc_id", words=cleaned
    )
    scores = compute_scores(counts[0]), compute_scores(counts[1], log)
    for doc in counts[0]:
        yield doc, *(by_doc[doc].total() for by_doc in counts), *(
            get_top_word(by_doc[doc]) for by_doc in scores
        )


@job
def stop_words(data_dir):
    for lang, docs in group_rows(read_rows(data_dir, "documents"), "lang").items():
        counts = count_words_by_key(docs, "doc_id", words=cleaned)
        total_counts = sum_weights(counts.values())
        num_docs = len(docs)
        for word, doc_freq in holders(counts).items():
            if 2 * doc_freq >= num_docs:
                idf = log((num_docs + 1) / (doc_freq + 1))
                yield lang, word, doc_freq, num_docs, idf, total_counts[
                    word
                ] / total_counts.total()


@job
def word_dictionary(data_dir):
    counts = count_words_by_key(read_rows(data_dir, "documents"), "doc_id")
    total_counts = sum_weights(counts.values())
    doc_freq = holders(counts)
    running_total = 0
    for rank, word, count in rank_top_k(total_counts, len(total_counts)):
        running_total += count
        yield word, rank, count, doc_freq[word], running_total / total_counts.total()


@job
def compare_corpora(data_dir):
    scores = compute_corpus_scores(data_dir)
    corpora = group_rows(read_docs(data_dir), "corpus")
    vectors = {
        c: sum_weights(scores.get(doc["doc_id"], {}) for doc in docs)
        for c, docs in corpora.items()
    }
    for (corpus_a, a), (corpus_b, b) in combinations(sorted(vectors.items()), 2):
        if shared := a.keys() & b.keys():
            norm_product = hypot(*a.values()) * hypot(*b.values())
            cosine = (
                sum(a[word] * b[word] for word in shared) / norm_product
                if norm_product
                else 0.0
            )
            yield corpus_a, corpus_b, len(shared), len(shared) / len(
                a.keys() | b.keys()
            ), cosine


@job
def distinctive_words(data_dir):
    counts = count_words_by_key(read_docs(data_dir), "corpus")
    total_counts = sum_weights(counts.values())
    for corpus, word_counts in counts.items():
        target_size = word_counts.total()
        reference_size = total_counts.total() - word_counts.total()
        for word, a in word_counts.items():
            b, expected_rate = (
                total_counts[word] - a,
                total_counts[word] / total_counts.total(),
            )
            observed = (a, target_size), (b, reference_size)
            keyness = 2 * sum(
                n * log(n / (total * expected_rate)) for n, total in observed if n
            )
            if a * reference_size > b * target_size and keyness >= 10.83:
                yield corpus, word, a, b, keyness


@job
def spelling_variants(data_dir):
    def is_within_one_edit(a: str, b: str) -> bool:
        prefix_len = next(
            (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
        )
        a, b = a[prefix_len:], b[prefix_len:]
        return a[1:] in (b, b[1:]) or a in (b[1:], b[1::-1] + b[2:])

    counts = count_words_by_key(read_docs(data_dir), "doc_id")
    doc_freq = holders(counts)
    frequent_words = {word: n for word, n in doc_freq.items() if n >= 10}
    for word, freq in doc_freq.items():
        candidates = {
            w: n
            for w, n in frequent_words.items()
            if n >= 10 * freq and is_within_one_edit(word, w)
        }
        for _, canonical, canonical_freq in (
            rank_top_k(candidates, 1) if len(word) >= 4 else ()
        ):
            merged_freq = sum(
                word in word_counts or canonical in word_counts
                for word_counts in counts.values()
            )
            yield word, canonical, freq, canonical_freq, merged_freq, log10(
                (merged_freq + 1) / (freq + 1)
            )


@job
def vocabulary_growth(data_dir):
    docs = [doc | {"day": doc["modified_at"].date()} for doc in read_docs(data_dir)]
    seen = set()
    docs_per_day = Counter(doc["day"] for doc in docs)
    for day, word_counts in sorted(count_words_by_key(docs, "day").items()):
        yield day, docs_per_day[day], word_counts.total(), len(
            word_counts.keys() - seen
        ), len(seen | word_counts.keys())
        seen |= word_counts.keys()


@job
def trending_words(data_dir):
    docs = read_docs(data_dir)
    for doc in docs:
        doc["week"] = doc["modified_at"].date() - timedelta(
            doc["modified_at"].weekday()
        )
    for week, word_counts in count_words_by_key(docs, "week").items():
        history = count_words_by_key(
            [doc for doc in docs if 0 < (week - doc["week"]).days <= 28], "doc_id"
        )
        doc_freq = holders(history)
        scores = {
            word: log10(count / word_counts.total() + 1)
            * log10((len(history) + 1) / (doc_freq[word] + 1))
            for word, count in word_counts.items()
        }
        for rank, word, score in rank_top_k(scores, 10, positive=True):
            yield week, rank, word, word_counts[word], score


@job
def score_on_arrival(data_dir):
    for docs in group_rows(read_docs(data_dir), "corpus").values():
        for doc in docs:
            history = count_words_by_key(
                [d for d in docs if d["modified_at"] <= doc["modified_at"]], "doc_id"
            )
            doc_freq = holders(history)
            for word, score in compute_scores(history)[doc["doc_id"]].items():
                yield doc["doc_id"], word, doc_freq[word], len(history), score


def best_documents(data_dir: str):
    scores = compute_corpus_scores(data_dir)
    for search_id, query_terms in count_words_by_key(
        read_rows(data_dir, "saved_searches"), "search_id"
    ).items():
        matches = {
            doc: query_terms.keys() & doc_scores.keys()
            for doc, doc_scores in scores.items()
        }
        relevance = {
            doc: sum(map(scores[doc].get, terms))
            for doc, terms in matches.items()
            if terms
        }
        yield search_id, query_terms, [
            (*row, scores[row[1]]) for row in rank_top_k(relevance, 10)
        ]


@job
def ranked_search(data_dir):
    for search_id, query_terms, top_docs in best_documents(data_dir):
        for rank, doc, relevance, scores in top_docs:
            yield search_id, rank, doc, len(
                query_terms.keys() & scores.keys()
            ), relevance


@job
def expand_searches(data_dir):
    for search_id, query_terms, top_docs in best_documents(data_dir):
        weights = {
            w: n
            for w, n in sum_weights(row[-1] for row in top_docs).items()
            if w not in query_terms
        }
        yield from ((search_id, *row) for row in rank_top_k(weights, 5, positive=True))


@job
def phrase_search(data_dir):
    docs = read_docs(data_dir)
    for search in read_rows(data_dir, "saved_searches"):
        phrase = words_of(search["text"])
        for doc in docs:
            words = words_of(doc["text"])
            if phrase and set(phrase) <= set(words):
                positions = [
                    n + 1
                    for n in range(len(words))
                    if words[n : n + len(phrase)] == phrase
                ]
                yield search["search_id"], doc["doc_id"], len(positions), min(
                    positions, default=None
                )


def scores_after_changes(data_dir: str) -> dict:
    docs = {d["doc_id"]: d for d in read_docs(data_dir)}
    changes = read_rows(data_dir, "doc_changes")
    for change in sorted(
        changes, key=lambda change: (change["changed_at"], change["change_id"])
    ):
        if change["change_kind"] == "put":
            docs[change["doc_id"]] = change
        elif change["change_kind"] == "delete":
            docs.pop(change["doc_id"], None)
    return compute_scores(count_words_by_key(docs.values(), "doc_id"))


@job
def rescore_after_changes(data_dir):
    before = compute_corpus_scores(data_dir)
    after = scores_after_changes(data_dir)
    for doc in before.keys() | after.keys():
        if (old := get_top_word(before.get(doc))) != (
            new := get_top_word(after.get(doc))
        ):
            yield doc, old, new


@job
def score_cleaned(data_dir):
    for corpus, lines in group_rows(
        read_deduplicated_lines(data_dir), "corpus"
    ).items():
        counts = count_words_by_key(lines, "file_name", words=cleaned)
        doc_freq = holders(counts)
        for file_name, scores in compute_scores(counts, log).items():
            for word, score in scores.items():
                stats = (
                    counts[file_name][word],
                    counts[file_name].total(),
                    doc_freq[word],
                    len(counts),
                )
                yield corpus, file_name, word, *stats, score
