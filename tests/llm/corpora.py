"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ß é 😀 中文",
    "nul\x00byte\xa0and more",
]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu né pö qui ra so tu".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` words: about a quarter stop words, the rest random pseudowords."""

    def generate_word() -> str:
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(["the", "of", "and"]) if rng.random() < 0.25 else pseudoword

    return " ".join(generate_word() for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with up to ``n_edits`` words randomly inserted, deleted or replaced."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_document_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text[, source])`` tuples."""
    records = [
        dict(zip(["doc_id", "text", "source"], row, strict=False)) for row in rows
    ]
    with_lengths = [
        row | {"n_chars": row["text"] and len(row["text"]) or None} for row in records
    ]
    return pa.Table.from_pylist(with_lengths, DOCUMENT_SCHEMA)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows)).repartition(3)


def make_numbered_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` sorted by ``doc_id``, as scalars for one column and tuples otherwise."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def read_texts(data_dir: str) -> list[str | None]:
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
