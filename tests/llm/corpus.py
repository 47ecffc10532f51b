"""Small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "doc",
    "doc_key",
    "spans",
    "size",
    "start",
    "score",
    "fingerprint",
    "rate",
    "copies",
    "n",
    "_salt",
    "a.b",
]


def make_random_text(seed: int, n_words: int, vocabulary: int = 100_000) -> str:
    """Generate random words, some of them with non-ASCII letters."""
    rng = random.Random(seed)
    return " ".join(
        f"{'wéß'[word_id % 3]}{word_id}"
        for word_id in rng.choices(range(vocabulary), k=n_words)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts; null, negative, extreme and reused IDs; and duplicates."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "One"),
        (904, "ÉCOLE école\u00a0K İ \x00 日本語 😀😀 end"),
        (905, make_random_text(905, 30_000)),
        (906, "x" * 20_000),
        (907, make_random_text(907, 70)),
        (907, make_random_text(907, 70)),
        (907, make_random_text(908, 70)),
        (None, make_random_text(907, 70)),
        (None, make_random_text(909, 70)),
        (None, None),
        (-5, make_random_text(910, 70)),
        (2**63 - 1, make_random_text(910, 70)),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples, adding `CONFLICTING_COLUMNS` as extra columns."""
    rows = [(*row, None)[:3] for row in rows]
    df = spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).coalesce(partitions)
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns as a multiset of row tuples."""
    return Counter(map(_to_hashable, df.selectExpr(*columns).collect()))


def _to_hashable(value: object) -> object:
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return bytes(value) if isinstance(value, bytearray) else value


def split_on_whitespace(text: str | None) -> list[bytes]:
    """Tokenize on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()


def split_on_whitespace_and_punctuation(text: str | None) -> list[bytes]:
    """Tokenize on ASCII whitespace and punctuation, lowercasing only A-Z."""
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def components(n_nodes: int, has_edge) -> list[int]:
    """Return each node's connected component label, checking every pair by brute force."""
    labels = list(range(n_nodes))
    for i in range(n_nodes):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                old_label = labels[i]
                labels = [
                    labels[j] if label == old_label else label for label in labels
                ]
    return labels
