"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, sort_rows, rows_of

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "?!",
    "7",
    "word",
    "Ünï ÇODÉ 漢字 \u00a0 🙂",
    "nul\0byte\r\n",
]

# Names that the operators use for their output and intermediate columns.
COLLIDING_COLUMNS = (
    "row",
    "size",
    "score",
    "found",
    "outline",
    "runs",
    "start",
    "host",
    "weight",
    "vector",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: object, words: int, alphabet: str = "aeioukstrn") -> str:
    """Generate seeded random words. In practice, different seeds share no phrases."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(words)
    )


def tokenize(
    text: str | None, pattern: str = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
) -> list[str]:
    """Split a text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_LOWER))


def table(
    spark: SparkSession, rows: Sequence[tuple], **types: pa.DataType
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to test name collisions."""
    columns = {
        name: pa.array([row[i] for row in rows], types[name])
        for i, name in enumerate(types)
    }
    colliding_cols = {
        name: F.lit("clash") for name in COLLIDING_COLUMNS if name not in types
    }
    return (
        spark.createDataFrame(pa.table(columns)).withColumns(colliding_cols).coalesce(3)
    )


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a test DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, list(rows), doc_id=pa.int64(), text=pa.string())


def assert_matches_sql(result: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that the result matches the reference SQL on the columns that the SQL returns."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        assert_same_rows(
            rows_of(result.select(*expected.columns)), sort_rows(expected.fetchall())
        )
