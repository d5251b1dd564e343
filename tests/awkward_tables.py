"""A small test dataset with edge-case rows and hot keys. All text is synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wordheft.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "  leading space",
    "trailing space \n",
    "vertical\x0btab form\x0cfeed no\xa0break wide\u3000space line\u2028break",
    "\ufeffmarked \ufeffmarked start",
    "\x01 \x01control\x1f",
    'mail a@b.example x=y/z, "quoted back\\slash [Chorus] 4th $8 7% k-9 ...',
    "Über ÉTÉ e\u0301te\u0301 ΟΔΟΣ İstanbul \U0001f600 \uff5e",
    "long " + "x" * 5000,
    "same",
    "same same",
]
CORPORA = ["hot"] * 4 + ["cold", "Cold", "007", "", "a b=c/%2F:é"]
START_TIME = datetime(2025, 1, 5, 22, tzinfo=UTC)


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every table to ``folder`` and return its path; omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_corpus_rows(texts: list[str | None]) -> list[tuple]:
    """Build ``corpus_docs`` rows for a single corpus, with ids starting at 0."""
    return [
        (doc_id, "all", f"doc{doc_id}", text, START_TIME)
        for doc_id, text in enumerate(texts)
    ]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Build the edge-case rows for every table, keyed by table name."""
    rng = random.Random(7)
    texts = _generate_texts(rng)
    ids = [-(2**62), -1, 0, 1, 10, 2**62, *range(2**20 - 20, 2**21)][: len(texts)]
    rng.shuffle(ids)
    names = ["", "a@b", "tab\tname", "é,=", *(f"doc{n}" for n in range(len(texts)))]
    docs = [
        (doc_id, rng.choice(CORPORA), name, text, _random_timestamp(rng))
        for doc_id, name, text in zip(ids, names, reversed(texts))
    ]
    docs += [
        (5, "wordless", "doc1", None, START_TIME),
        (6, "single", "doc1", "all alone", START_TIME),
    ]
    topics = ["north", "south", "east", None, *(f"rare{n}" for n in range(9))]
    labels = [(rng.choice([*ids, 404]), rng.choice(topics[:4])) for _ in range(40)]
    return {
        "corpus_docs": docs,
        "documents": [
            (d[0], d[3], rng.choice(["en", "en", "de", "", None])) for d in docs
        ],
        "corpus_lines": _generate_lines(rng, texts),
        "doc_changes": _generate_changes(rng, ids, texts),
        "doc_topics": labels + list(zip(ids[20:], topics)),
        "saved_searches": list(enumerate(_generate_searches(texts))),
        **_generate_shard_tables(rng),
        **_runs(rng),
    }


def _random_sentence(rng: random.Random, length: int) -> str:
    prefix = rng.choice("abc")
    words = (
        ["the"] * 9
        + ["of", "The", "of,"]
        + [prefix + letter for letter in "abcdefghijklmno"]
    )
    return " ".join(rng.choices(words, k=length))


def _generate_texts(rng: random.Random) -> list[str | None]:
    template = (
        "dear reader your parcel number has left our house and is on its way to you"
    )
    duplicates = [_random_sentence(rng, 12)] * 20
    templated_texts = [f"{template} id{n}" for n in range(8)]
    near_duplicates = [f"{template} {_random_sentence(rng, 2)}" for _ in range(12)]
    random_texts = [_random_sentence(rng, rng.randint(1, 25)) for _ in range(35)]
    return (
        EDGE_CASE_TEXTS + duplicates + templated_texts + near_duplicates + random_texts
    )


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp; about a third tie, and the rest span day and week boundaries."""
    hours = 500 if rng.random() < 1 / 3 else rng.randrange(70) * 24 + rng.randrange(4)
    return START_TIME + timedelta(hours=hours)


def _generate_lines(rng: random.Random, texts: list[str | None]) -> list[tuple]:
    files = [("hot", "huge")] * 8 + [
        (corpus, name) for corpus in CORPORA for name in ("a", "b@c")
    ]
    lines = [
        (*rng.choice(files), n * 7, text, _random_timestamp(rng))
        for n, text in enumerate(texts)
    ]
    lines += [
        ("wordless", "a", 0, "", START_TIME),
        ("hot", "nothing", 0, None, START_TIME),
    ]
    return lines + rng.sample(lines, 15)


def _generate_changes(
    rng: random.Random, ids: list[int], texts: list[str | None]
) -> list[tuple]:
    target_ids = [ids[0]] * 8 + ids[:20] + [6, 900, 901, 902]
    operations = ["put"] * 5 + ["delete"] * 2 + ["PUT", "touch", None]
    changes = [
        (
            n,
            *map(rng.choice, (target_ids, operations, [*CORPORA, "new"], texts)),
            _random_timestamp(rng),
        )
        for n in range(60)
    ]
    changes.append((60, 6, "delete", "single", None, START_TIME + timedelta(days=99)))
    return changes + rng.sample(changes, 10)


def _generate_searches(texts: list[str | None]) -> list[str | None]:
    queries = [
        "the",
        "the the",
        "the  the",
        "of the",
        "The",
        "unknown",
        "the unknown",
        "aa ba ca",
    ]
    return [*queries, "your parcel\nnumber", "parcel your", "same same", *texts[:6]]


def _generate_shard_tables(rng: random.Random) -> dict[str, list[tuple]]:
    words = ["the", "of", "The", "aa", "ab", "ba", "ca", "parcel", "same", "a@b"]
    doc_freqs = [
        (shard, word, rng.randint(-1, 9)) for shard in range(5) for word in words
    ]
    id_lists = [
        None,
        [],
        [None],
        [3, 3, None, -1],
        [2**40, 3, 7],
        list(range(2**20 - 5, 2**20 + 5)),
    ]
    postings = [
        (segment, word, rng.choice(id_lists)) for segment in range(3) for word in words
    ]
    return {
        "vocab_shards": [(0, 20), (1, 0), (2, -4), (3, 9)],
        "shard_words": doc_freqs + doc_freqs[::4] + [(9, "the", 500)],
        "posting_lists": postings + postings[::3] + [(0, "nowhere", [None])],
    }


def _runs(rng: random.Random) -> dict[str, list[tuple]]:
    # Synthetic lines that are deliberately malformed.
    malformed_lines = [
        *(
            None,
            "",
            "INFO a log line",
            "a@d",
            "a@\t1",
            "@d@\t1",
            "a\tb@d\t1",
            "a@d\t1\r",
        ),
        *(
            "a@d\t0",
            "a@d\t00/1",
            "a@d\t1/0",
            "a@d\t-1",
            "a@d\t1234567890123",
            "a@d\t\u0661",
        ),
        *("a@d\t 1", "a@d\t1/2/3", "a@d\t1\n", "d@a\t.5", "d@a\t1e100", "d@a\tNaN"),
    ]
    words = ["a", "A", "", "x@y", "@", '"q', "p=q/r,", "\U0001f600", "new\nline"]
    values_by_layout = {
        "word_count": ["1", "2", "007", "999999999999"],
        "doc_size": ["1/3", "2/3", "05/1"],
        "score": ["0", "0.25", "2.5E-1", "0.2500000000000001", "0.25000000001", "1e+2"],
    }
    layouts = ["word_count"] * 3 + ["doc_size"] * 3 + ["score"] * 3 + ["tf", "unknown"]
    lines = [(20, "doc_size", "a@d\t1/3"), (20, "doc_size", "b@d\t2/3")]
    lines += [(1, "word_count", "a@stray\r\t1"), (3, "doc_size", "a@stray\r\t1/1")]
    for run_id, layout in [*enumerate(layouts), (9, "icf"), (3, "tf")]:
        for _ in range(25):
            key_parts = [rng.choice(words), rng.choice(["d", "d 2", "é,="])]
            key = "@".join(reversed(key_parts) if layout == "score" else key_parts)
            value = rng.choice(
                values_by_layout.get(layout, values_by_layout["doc_size"])
            )
            lines.append((run_id, layout, f"{key}\t{value}"))
        lines += [(run_id, layout, text) for text in malformed_lines if run_id % 3 == 0]
    runs = [
        (0, 3, 1),
        (1, 1, None),
        (2, None, 1),
        (3, 3, None),
        (4, 0, None),
        (6, 3, 7),
    ]
    runs += [(7, 3, 7), (8, 3, 404), (9, 3, None), (20, 1, 6), (21, 1, 0)]
    return {
        "stage_lines": [(line_id, *line) for line_id, line in enumerate(lines)],
        "stored_runs": [
            (run_id, "archive", num_docs, baseline)
            for run_id, num_docs, baseline in runs
        ],
    }
