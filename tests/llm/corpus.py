"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smeltery.sources.literals import rows_to_dataframe

# Synthetic edge cases that commonly break text processing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "\x00 nul \x00\x00 \x1c\x1f bytes \x7f",
    "ÉCOLE école İstanbul ß   　x \u0085 ▁ ▁▁y 中文 🙂🙂",
    "line\nline\n\nline \n \nline\r\nline\r\n",
    "<s> </s> <unk> <|endoftext|> x<|endoftext|>y it's   #*$%&|<> 12345 ",
]


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a DataFrame from rows and a DDL `schema` string."""
    fields = StructType.fromDDL(schema)
    return rows_to_dataframe(
        spark, fields, *(dict(zip(fields.names, row)) for row in rows)
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def generate_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnopé"
) -> str:
    """Generate reproducible random words from the given alphabet."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def read_table_rows(data_dir: Path, table_name: str) -> list[dict]:
    """Read the rows of a test dataset table without Spark."""
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()
