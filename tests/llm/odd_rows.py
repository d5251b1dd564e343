"""Edge-case inputs that every operator must handle. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wordheft.llm.ragged import Ragged

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_key digest winner group_size kept count rank_no text_key fingerprint wins size range "
    "shard slot cuts score predicted label weight content page ids start length part place here a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "one",
    "One Two",
    "one\ttwo\n\nthree ",
    "one two three ",
    "one two three",
    "ÉTÉ à Köln, 東京 \U0001f600\U0001f600 é.",
    "no  break  wide　\nnext\u0085 line  end\x1c \x00 nul",
    "it's we'll 'tis I'd ''ll 3.14, 1,000.5  \n  x  ",
    "before <|endoftext|> after  <|endoftext|>.",
    "a" * 5000,
]

# Generates texts dense in edge cases for tokenizers and their pre-tokenization regex.
edge_case_text_strategy = st.lists(
    st.sampled_from(
        [
            *"aest lld'\n\t,.!1é東  \u0085\x1c\U0001f600",
            "the",
            "ing",
            "  ",
            "<|endoftext|>",
        ]
    ),
    max_size=40,
).map("".join)


def generate_prose(seed: int, num_words: int) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sha bel or nis va pe dun".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build rows with unusual and long texts, null/extreme/repeated ids, and (near) duplicates."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 30_000),
        *(generate_prose(seed, 20 * seed) for seed in range(1, 25)),
    ]
    rows = [(3 * i - 7, text) for i, text in enumerate(texts)]
    rows += [
        (None, "no id at all"),
        (None, texts[-1]),
        (None, None),
        (2**62, texts[-2]),
    ]
    rows += [(500, "the same row twice")] * 2 + [
        (501, "one id"),
        (501, "with two texts"),
    ]
    rows += [(600 + n, f"{texts[-1]} {generate_prose(n, n)}") for n in range(1, 6)]
    random.Random(1).shuffle(rows)
    return rows


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name that could collide with an operator's internal columns."""
    extra_columns = (
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    )
    return df.select("*", *(lit("extra").alias(name) for name in extra_columns))


def to_ragged(texts: list[str | None]) -> Ragged:
    """Convert texts to the ragged byte array that tasks operate on."""
    return Ragged.from_binary(pa.array(texts, pa.string()))


def read_table_columns(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in ``data_dir`` as row tuples, without Spark."""
    arrow_table = pq.read_table(Path(data_dir) / f"{table}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def nulls_last(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders ids ascending, with nulls last."""
    return doc_id is None, doc_id or 0
