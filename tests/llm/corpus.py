"""Synthetic text, edge cases and helpers for testing corpus operators."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from basketlens.llm.tables import CORPUS_SCHEMAS
from tests.support import get_final_plan, make_df, collect_rows

SYLLABLES = "ba be do fi ga ke lo mi nu pa re si tu vo za".split()
EDGE_CASE_TEXTS = [None, "", " \n\t ", "x", "x", "\x00 😀 é\u2028ß"]


def random_words(
    rng: random.Random, count: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    """Generate random words of one to four syllables."""
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(
    rng: random.Random, sentence_count: int = 12, syllables: list[str] = SYLLABLES
) -> str:
    """Generate random sentences, with a line break after every third sentence."""
    return "".join(
        " ".join(random_words(rng, rng.randint(6, 14), syllables)).capitalize()
        + "."
        + separator
        for separator, _ in zip("  \n" * sentence_count, range(sentence_count))
    ).strip()


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids from 0, coalesced to three partitions."""
    return make_df(spark, "doc_id long, text string", enumerate(texts)).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's output or temporary columns."""
    return df.withColumns({name: lit("mine") for name in names})


def collect_ordered_by_id(df: DataFrame, column: str, id_col: str = "doc_id") -> list:
    """Collect the values of ``column``, ordered by ``id_col``."""
    return [
        value
        for _, value in sorted(
            collect_rows(df.select(id_col, column)), key=lambda r: r[0]
        )
    ]


def run_corpus_sql(folder: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in ``folder`` and return its rows."""
    connection = duckdb.connect()
    for name in CORPUS_SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection.sql(query).fetchall()


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan contains no Python UDF or RDD operators."""
    plan = get_final_plan(df)
    assert not [
        marker
        for marker in ("EvalPython", "InPandas", "InArrow", "RDD")
        if marker in plan
    ]
