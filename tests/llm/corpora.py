"""Small test corpora. All words, names and addresses are synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, supplied

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names the operators use internally. Extra input columns with these names must not affect them.
CONFLICTING_COLUMN_NAMES = """
    count row key start end size length shard slot spans runs passages node component_id language
    accepted id item item_id edits kind ids part digest payload head original unwanted_id _salt _block
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 11)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        position = rng.randrange(len(words))
        new_word = f"edit{seed}x{i}"
        words[position : position + 1] = rng.choice(
            [[new_word], [new_word, words[position]], []]
        )
    return " ".join(words)


LONG_TEXT = generate_text(900, 200_000)
EDGE_CASE_ROWS = [
    (-5, None),
    (1000, ""),
    (1001, " \t\n"),
    (1002, "one"),
    (1003, "Größe 😀 naïve 東京 " * 9),
    (1004, generate_text(901, 70)),
    (1004, generate_text(901, 70)),
    (1005, "a lesser text under a repeated id"),
    (1005, "the greater text under a repeated id"),
    (1005, None),
    (None, generate_text(902, 70)),
    (1006, LONG_TEXT),
    (2**62, generate_text(901, 70)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create documents with conflicting extra columns. ``(id, text)`` rows get null metadata."""
    padded_rows = [(*row, None, None, None)[:5] for row in rows]
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return (
        create_df(spark, padded_rows, DOCUMENTS_SCHEMA)
        .repartition(num_partitions)
        .withColumns(extra_columns)
    )


def normalize_texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map ids to texts in id order, handling nulls and duplicate ids as the operators do."""
    return dict(sorted((row[0], row[1] or "") for row in rows if row[0] is not None))


def load_sample_rows(table_name: str, scale: str = "sf0.01") -> list[tuple]:
    rows = pq.read_table(f"{supplied(scale)}/{table_name}.parquet").to_pylist()
    return [tuple(row.values()) for row in rows]


def collect_by_id(df: DataFrame, key: str = "doc_id") -> Mapping:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
