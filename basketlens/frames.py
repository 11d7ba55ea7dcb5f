"""Helpers for creating, combining and collecting DataFrames."""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from functools import reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name rather than position, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


@contextmanager
def with_default_settings(
    rows: DataFrame, settings: Mapping[str, str]
) -> Iterator[DataFrame]:
    """Yield ``rows`` in a new session that uses ``settings`` as defaults for unset config keys.

    The session is isolated, so concurrent jobs keep their own configuration.
    """
    spark = rows.sparkSession
    isolated_session = rows.sparkSession.newSession()
    for key, value in {
        **settings,
        **spark.conf.getAll,
    }.items() - isolated_session.conf.getAll.items():
        # Spark rejects only static configs, which are fixed for all sessions at startup.
        with suppress(AnalysisException):
            isolated_session.conf.set(key, value)
    view_name = f"basketlens_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    return create_local_df(spark, [], schema)
