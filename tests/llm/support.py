"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import product

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.runtime import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "shard",
    "cell",
    "first",
    "tie",
    "draw",
    "copies",
    "kept",
    "data",
    "spans",
    "leaked",
    "kind",
    "value",
    "start",
    "ids",
    "block",
    "node",
    "dotted.name",
)

_SYLLABLES = "ka lo mi ren tu sha bel on ist ur pé zo".split()
_WORDS = ["".join(parts) for n in (1, 2, 3) for parts in product(_SYLLABLES, repeat=n)]
_WEIGHTS = [1 / rank for rank in range(1, len(_WORDS) + 1)]


def generate_text(seed: object, n_words: int) -> str:
    """Generate text with Zipf-distributed word frequencies, as in natural language."""
    return " ".join(random.Random(str(seed)).choices(_WORDS, _WEIGHTS, k=n_words))


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace `n_edits` random words in `text` with unique out-of-vocabulary tokens."""
    words = text.split()
    for position in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, duplicate IDs and rows."""
    duplicate_row = (905, generate_text("twice", 120), "en", "web")
    return [
        (900, None, None, None),
        (901, "", "en", "web"),
        (902, " \t\r\n\x0b\x0c ", "en", ""),
        (903, "Ünï cödé 🙂\x00 漢字 \U0010ffff", None, "books"),
        (904, generate_text("long", 120_000), "en", None),
        duplicate_row,
        duplicate_row,
        (905, generate_text("same id", 90), "en", "web"),
        (None, generate_text("no id", 100), "en", "web"),
        (None, generate_text("no id either", 100), None, "books"),
        (None, None, None, None),
        (-(2**63), "one", "en", "web"),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows with optional lang and source."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return with_conflicting_columns(
        create_literal_df(spark, padded_rows, DOCUMENT_SCHEMA)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_cols))


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison that preserves duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
