"""Small test corpora and shared helpers. All text is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = (
    "row lane rank shift count draw key size identity first last id label terms digest document "
    "holder file symbol span text_hash kept fingerprint has_id block serial entries a.b"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "Two\x0bWORDS",
    "no break space \x1c \x85 \x00",
    "ÉCOLE école İstanbul ΟΔΟΣ. é ́ 😀 漢字",
)


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate space-separated random words from a vocabulary of the given size."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def create_documents_df(rows) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` pairs."""
    return create_df(rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a sentinel string column for each internal column name and each of ``extra_names``."""
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)),
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that the columns in ``INTERNAL_COLUMN_NAMES`` still hold the sentinel value."""
    rows = df.select(*(f"`{name}`" for name in INTERNAL_COLUMN_NAMES)).collect()
    assert rows and {value for row in rows for value in row} == {"mine"}


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for left, right in edges:
            if labels[left] != labels[right]:
                labels[left] = labels[right] = min(labels[left], labels[right])
                changed = True
    return labels
