"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tallywave.runtime import create_small_dataframe

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "_metadata block_id candidates col1 digest draw found held_out ids kept label lines locator n_tokens others rank "
    "row row_key score spans statistics tokens"
).split()

LONG_TEXT = " ".join(f"w{i * i % 5003}" for i in range(60_000))
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r "),
    (9004, "one"),
    (9005, "Ünï\xa0cöde 😀 ＴＥＸＴ\x00 with odd \x85 spaces É"),
    (9006, LONG_TEXT),
    (9007, "the same row comes twice"),
    (9007, "the same row comes twice"),
    (9008, "one id"),
    (9008, "with two texts"),
    (None, "a text without an id"),
    (None, None),
    (-5, "ONE"),
]


def documents(spark, rows, extra_schema=""):
    """Create a multi-partition DataFrame with doc_id, text, any `extra_schema` fields and the conflicting columns."""
    df = create_small_dataframe(
        spark, rows, f"doc_id long, text string{extra_schema}"
    ).repartition(3)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 2000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def split_words(text):
    return (text or "").encode().lower().split()


def collect_row_counts(df, *columns):
    """Collect rows into a Counter of tuples for order-independent comparison."""
    return Counter(tuple(row) for row in df.select(*columns or df.columns).collect())
