"""Shared test helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketlens.definitions import get_job_sql, with_shared_ctes
from basketlens.frames import create_local_df
from basketlens.schemas import SCHEMAS

SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def write_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Append a Parquet file to each given table in ``folder``; create missing tables as empty."""
    for name, schema in SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            rows = [
                (
                    row
                    if isinstance(row, Mapping)
                    else dict(zip(schema.names, row, strict=True))
                )
                for row in tables.get(name, [])
            ]
            table_dir.mkdir(parents=True, exist_ok=True)
            part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            # Write and then rename so that a running stream never reads a partial file.
            temp_path = folder / "unfinished"
            pq.write_table(
                pa.Table.from_pylist(rows, to_arrow_schema(schema)), temp_path
            )
            temp_path.rename(part_path)
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def run_sql(folder: str, query: str) -> list[tuple]:
    """Run a query on the tables in ``folder``, with the library's shared CTEs available."""
    return connect_duckdb(folder).sql(with_shared_ctes(query)).fetchall()


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame with a DDL schema such as ``"day int, name string"``."""
    return create_local_df(spark, rows, StructType.fromDDL(schema_ddl))


def get_file_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of every file under ``folder``, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in folder.rglob("*")
        if path.is_file()
    }


@contextmanager
def unreadable(folder: Path, chosen: Callable[[Path], bool]) -> Iterator[None]:
    """Temporarily corrupt the data files that match ``chosen`` so that reading them fails."""
    originals = {
        path: path.read_bytes() for path in folder.rglob("part-*") if chosen(path)
    }
    assert originals
    for path, content in originals.items():
        path.write_bytes(b"?" * len(content))
    yield
    for path in filter(Path.exists, originals):
        path.write_bytes(originals[path])


def collect_rows(frame: DataFrame) -> list[tuple]:
    """Collect all rows of a DataFrame as plain tuples."""
    return list(zip(*(column.to_pylist() for column in frame.toArrow().columns)))


def _sort_key(row: Sequence) -> tuple:
    exact_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_key, [
        repr(round(value, 6) + 0.0) for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing float tolerance."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} is not {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(frame: DataFrame, folder: str, query: str) -> None:
    """Assert that a DataFrame has the same schema and rows as ``query`` run on ``folder``."""
    expected = connect_duckdb(folder).sql(query)
    types = [
        SQL_TYPES.get(str(sql_type), str(sql_type).lower())
        for sql_type in expected.types
    ]
    assert frame.dtypes == list(zip(expected.columns, types))
    assert_rows_equal(frame, expected.fetchall())


def assert_matches_definition(frame: DataFrame, folder: str, job_name: str) -> None:
    """Assert that a DataFrame matches the job's SQL definition run on ``folder``."""
    assert_matches_sql(frame, folder, get_job_sql(job_name))


def get_final_plan(frame: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    execution = frame._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


def shuffled_rows(frame: DataFrame) -> list[int]:
    """Execute a DataFrame and return the number of rows written by each shuffle."""
    return _get_shuffle_metric(frame, "shuffleRecordsWritten")


def shuffled_bytes(frame: DataFrame) -> list[int]:
    """Execute a DataFrame and return the number of bytes written by each shuffle."""
    return _get_shuffle_metric(frame, "shuffleBytesWritten")


def _get_shuffle_metric(frame: DataFrame, metric: str) -> list[int]:
    execution = frame._jdf.queryExecution()
    execution.toRdd().count()
    metric_values = []
    nodes = [execution.executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        if name == "Exchange":
            metric_values.append(node.metrics().apply(metric).value())
        elif name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [children.apply(i) for i in range(children.size())]
    return metric_values
