"""Small test corpora. All texts are synthetic, including the toxic and malformed ones."""

import os
import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS = "doc_id bigint, text string, lang string, source string"
LABELS = "doc_id bigint, quality int, toxic int"
PAGES = "page_id bigint, url string, html string"

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    *"row key size draw rank count digest claim winner group label score kept host path rule".split(),
    *"verdict copies target token_ids leaves position arc first last stratum n_words _place a.b".split(),
)


def prose(seed: object, num_words: int, alphabet: str = "abcdefghiklmnoprstu") -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    )


LONG_TEXT = prose("long", 30_000)

EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\r\n\v\f", "en", "a"),
    (4, "12 345 !?", "en", None),
    (5, "ΟΔΟΣ İß 🎬 字字 e\u0301\u00a0x \x00", "el", "b"),
    (6, LONG_TEXT, "en", "b"),
    (6, LONG_TEXT, "en", "b"),
    (7, prose(7, 40), None, "a"),
    (7, prose(7, 40), None, "a"),
    (8, prose(8, 40), "en", "b"),
    (8, prose(9, 40), "en", "b"),
    (-9, "x" * 50_000, "en", "c"),
    (2**62, prose(7, 40), "en", "c"),
    (None, prose(7, 40), "en", "c"),
    (None, prose(10, 40), "en", "c"),
    (None, None, None, None),
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of English documents from a single source, with IDs starting at 0."""
    return make_df(
        spark,
        DOCUMENTS,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls in every field, empty and very long texts, duplicate rows and IDs, and name collisions."""
    return with_colliding_columns(make_df(spark, DOCUMENTS, EDGE_CASE_DOCUMENTS))


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table from a data directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(sql: str, **tables: DataFrame) -> pa.Table:
    """Run a SQL statement in DuckDB against the given DataFrames."""
    with duckdb.connect() as conn:
        for name, df in tables.items():
            conn.register(name, df.toArrow())
        return conn.sql(sql).to_arrow_table()


def tokenizer_path(name: str) -> str:
    """Return the path of a public tokenizer file, or skip the test if ``TOKENIZER_DIR`` is not set."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
