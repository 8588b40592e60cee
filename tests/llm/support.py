"""Helpers for building small test corpora. All prose is synthetic, generated from syllables."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import get_data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "É É é",
    "a b c\x1cd",
    "𠀀 😀 \x00 ▁",
    "12 -- 34",
    "ab " * 40,
]


def make_corpus(texts: Iterable[str | None], **columns: list) -> DataFrame:
    """Build a documents DataFrame with three partitions, using each text's index as its ``doc_id``."""
    texts = pa.array(texts, pa.string())
    table = pa.table(
        {"doc_id": pa.array(range(len(texts)), pa.int64()), "text": texts, **columns}
    )
    return SparkSession.active().createDataFrame(table).repartition(3, "doc_id")


def random_words(
    seed: object, num_words: int, syllables: str = "ka lo mi ne su ta ri vo be du fa gi"
) -> list[str]:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def random_text(seed: object, num_words: int) -> str:
    return " ".join(random_words(seed, num_words))


def apply_random_edits(words: list[str], seed: object, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with up to ``num_edits`` random substitutions, insertions and deletions."""
    rng, words = random.Random(str(seed)), list(words)
    for new_word in random_words(("edit", seed), num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [new_word] * rng.choice([0, 1, 1])
    return words


def read_sample_column(
    table_name: str, column: str, scale_factor: str = "sf0.001"
) -> list:
    """Read one column of a sample table, ordered by the table's zero-based id."""
    table = pq.read_table(f"{get_data_dir(scale_factor)}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])[column].to_pylist()


def by_id(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()
