"""Synthetic texts and documents for the tests."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ka lo mi ne ru sa ti vo be du fé go".split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate ``n_words`` random pseudo-words in twelve-word sentences."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    )
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(words))


def replace_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from ``(id, text)`` tuples."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def read_sample_rows(
    data_dir: str, table_name: str = "documents", *columns: str
) -> list[tuple]:
    """Read the given columns of an input table as tuples, defaulting to the first two."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(
        zip(*(column.to_pylist() for column in table.select(columns or [0, 1]).columns))
    )


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicate counts."""
    assert Counter(repr(tuple(row)) for row in actual.collect()) == Counter(
        map(repr, expected)
    )


# Null and duplicate IDs; null, empty and blank texts; duplicate rows; special characters; a very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (None, None),
    (None, generate_text(80, 1)),
    (None, generate_text(70, 2)),
    (4, generate_text(80, 1)),
    (5, generate_text(90, 3)),
    (5, generate_text(90, 3)),
    (5, generate_text(90, 3) + " " + generate_text(60, 4)),
    (-6, "\x00 \U0001f30b   ÄÖ " + generate_text(60, 4)),
    (0, "one"),
    (
        2**63 - 1,
        generate_text(120_000, 5)
        + "\n"
        + generate_text(70, 2)
        + "\n\n"
        + generate_text(90, 3),
    ),
]
