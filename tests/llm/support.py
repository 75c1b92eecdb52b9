"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "found",
    "score",
    "identity",
    "fingerprint",
    "text_key",
    "n_items",
    "risky",
    "spans",
    "length",
    "rank",
    "weight",
    "group",
    "Shard",
    "_key",
    "a.b",
)


def generate_text(
    seed: int, n_words: int, syllables: Sequence[str] = tuple("bdfgklmnprstaeiou")
) -> str:
    """Generate ``n_words`` words of two to six random syllables each."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 6))) for _ in range(n_words)
    )
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, generate_text(1, 60)),
    (2, None),
    (3, ""),
    (4, " \t\n"),
    (5, generate_text(5, 70_000)),
    (6, generate_text(6, 40)),
    (6, generate_text(6, 40)),
    (6, generate_text(7, 30)),
    (None, generate_text(8, 50)),
    (None, None),
    (-9, "Two Words"),
    (2**40, "Ünï\u00a0code  \u2003 字句 🙂 end \x00 \r\n"),
    (10, generate_text(1, 60)),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [
        (*row, *[None] * (4 - len(row)), row[1] and len(row[1]) or None) for row in rows
    ]
    return create_small_dataframe(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(
        3, "doc_id"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, with the column name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def to_sorted_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Convert rows to a sorted list of tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def texts(*values: str) -> pa.Array:
    """Return the values as an Arrow string array."""
    return pa.array(values, pa.string())
