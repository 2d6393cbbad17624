"""Helpers for building small test corpora. All words, toxic terms and addresses are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lendloom.sources.scratch import create_small_df

TOXIC_WORDS = ["grobnix", "zuffwad", "plonkjaw"]

# Edge cases for tokenization and empty-array handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "é\xa0É x\x0by\x1cz",
    "\x00 \U0001f600",
    "a " * 99,
]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def make_hash_collision_words() -> list[str]:
    """Return the Thue-Morse word and its complement, whose polynomial hashes collide modulo 2**64."""
    return [
        "".join(alphabet[n.bit_count() % 2] for n in range(2_048))
        for alphabet in ("ab", "ba")
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    seed: object, length: int, alphabet: str = "aeinorstlh"
) -> list[str]:
    """Generate ``length`` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(length)]


def text_of(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def apply_random_edits(
    words: Sequence[str], n_edits: int, rng: random.Random
) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random insertions, substitutions or deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        n_deleted, n_inserted = rng.choice([(0, 1), (1, 1), (1, 0)])
        words[pos : pos + n_deleted] = [f"x{rng.randrange(10**9)}"] * n_inserted
    return words


def make_docs_df(
    spark: SparkSession, rows: Sequence[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the columns in ``extra_schema``.

    Dummy columns are appended to expose column name collisions in the code under test.
    """
    df = create_small_df(
        spark, rows, f"doc_id long, text string{extra_schema and ', ' + extra_schema}"
    )
    dummy_cols = [
        "row",
        "text_key",
        "seed",
        "label",
        "score",
        "n_words",
        "cluster",
        "`a.b`",
    ]
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in dummy_cols)
    ).repartition(3)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_corpus_tables(data_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the corpus tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in ["documents", "labels", "benchmark", "pages", "embeddings"]:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                conn.from_arrow(pq.read_table(path)).create(name)
        return conn.sql(sql).to_arrow_table()
