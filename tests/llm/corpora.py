"""Small test corpora. All words, addresses and numbers are synthetic."""

import random
import string
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.documents import to_keyed_rows
from tests.support import create_df, collect_tuples

Row = tuple[int | None, str | None]

# Column names that collide with the operators' internal columns or that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "rank",
        "variant",
        "rest",
        "c0",
        "digest",
        "bucket",
        "start",
        "end",
        "term",
        "bits",
        "score",
    ),
    *(
        "removed",
        "lines",
        "kept",
        "hit",
        "dropped",
        "spans",
        "n_tokens",
        "_salt",
        "a.b",
        "x y",
    ),
)


def random_text(seed: Hashable, num_words: int) -> str:
    """Generate ``num_words`` random words, with almost no overlap between different seeds."""
    rng = random.Random(str(seed))
    lengths = rng.choices(range(3, 9), k=num_words)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    )


def replace_random_words(text: str, seed: int, changes: int = 1) -> str:
    """Replace ``changes`` randomly chosen words in the text with random words."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), changes):
        words[index] = random_text((seed, index), 1)
    return " ".join(words)


EDGE_CASE_ROWS: list[Row] = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\n"),
    (9004, "?!... --- 12345"),
    (None, None),
    (None, random_text("no id", 40)),
    (None, random_text("no id", 40) + "\n" + random_text("no id either", 30)),
    *[(9005, random_text("repeated row", 40))] * 3,
    (9006, random_text("same id", 40)),
    (9006, random_text("same id", 40) + " " + random_text("other text", 3)),
    (-7, "Ünïcödé 😀 İß 中文 " * 12),
    (2**62, random_text("very long", 30_000)),
]


def create_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns that have conflicting names."""
    docs = create_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    )


def distinct_in_corpus_order(docs: DataFrame) -> list[Row]:
    """Return the distinct documents, sorted by ``doc_id`` (nulls last) and then ``variant``."""
    rows = set(collect_tuples(to_keyed_rows(docs).select("variant", "doc_id", "text")))
    return [
        row[1:]
        for row in sorted(rows, key=lambda row: (row[1] is None, row[1], row[0]))
    ]


def find_connected_components(
    num_nodes: int, edges: Iterable[Sequence[int]]
) -> list[int]:
    """Label each node in ``range(num_nodes)`` with the smallest id in its connected component."""
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
