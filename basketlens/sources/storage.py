"""Utilities for folders and small metadata files on any Hadoop-compatible file system."""

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Archive folder for replaced output. Spark's readers skip names that begin with an underscore.
SUPERSEDED_NAME = "_superseded"

# Tracks the folders of tables materialized in this thread's innermost ``interim_tables`` block.
_interim_folders: ContextVar[list[str]] = ContextVar("interim_folders")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, fs_path = _get_fs_and_path(spark, path)
    return fs.exists(fs_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, fs_path = _get_fs_and_path(spark, path)
    return fs.isFile(fs_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and its parents if needed, and return its fully qualified path."""
    fs, fs_path = _get_fs_and_path(spark, path)
    fs.mkdirs(fs_path)
    return fs.makeQualified(fs_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, fs_path = _get_fs_and_path(spark, folder)
    if not fs.exists(fs_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(fs_path))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, failing if the destination already exists."""
    fs, src_path = _get_fs_and_path(spark, path)
    _, dst_path = _get_fs_and_path(spark, new_path)
    if fs.exists(dst_path):
        raise FileExistsError(new_path)
    fs.mkdirs(dst_path.getParent())
    if not fs.rename(src_path, dst_path):
        raise OSError(f"could not rename {path} to {new_path}")


@contextmanager
def incoming_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique name for a hidden staging folder in ``parent``, and delete it on failure."""
    name = f"_incoming-{uuid.uuid4().hex}"
    try:
        yield name
    except Exception:
        fs, fs_path = _get_fs_and_path(spark, f"{parent}/{name}")
        fs.delete(fs_path, True)
        raise


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces ``folder`` only if the write succeeds.

    The previous content is moved to a sibling ``SUPERSEDED_NAME`` folder rather than deleted.
    """
    fs, fs_path = _get_fs_and_path(spark, folder)
    parent = fs.makeQualified(fs_path).getParent().toString()
    with incoming_folder(spark, parent) as staging:
        yield f"{parent}/{staging}"
    if fs.exists(fs_path):
        rename(
            spark,
            folder,
            f"{parent}/{SUPERSEDED_NAME}/{fs_path.getName()}-{uuid.uuid4().hex}",
        )
    rename(spark, f"{parent}/{staging}", folder)


def validate_folder_layout(spark: SparkSession, folder: str, pattern: str) -> None:
    """Raise if ``folder`` contains a non-hidden entry whose name does not match ``pattern``."""
    for name in list_names(spark, folder):
        if not name.startswith(("_", ".")) and not re.fullmatch(pattern, name):
            raise ValueError(f"{folder} holds {name}, which another kind of job wrote")


def write_metadata(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document, such as a step's completion marker."""
    fs, fs_path = _get_fs_and_path(spark, path)
    stream = fs.create(fs_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Read a document written by ``write_metadata``, or return None if missing or incomplete."""
    fs, fs_path = _get_fs_and_path(spark, path)
    if not fs.exists(fs_path):
        return None
    stream = fs.open(fs_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def create_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder that is shared by all executors and deleted on application exit.

    The folder is created under ``spark.checkpoint.dir``. That setting is optional only in local
    mode, which falls back to the system temporary directory.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    folder = f"{root.rstrip('/')}/basketlens-{purpose}-{uuid.uuid4().hex}"
    fs, fs_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(fs_path)
    fs.deleteOnExit(fs_path)
    return folder


def store(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back to avoid recomputation.

    The table survives executor loss, truncates the lineage, and gives the planner an accurate size.
    It is deleted when the enclosing ``interim_tables`` block exits, or else on application exit.
    """
    return store(rows, _new_table_path(rows.sparkSession, purpose), partition_by)


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables this thread materialized within the block on exit, even after an error.

    DataFrames that read them must not be used afterwards. Other work folders and outputs are kept.
    """
    folders: list[str] = []
    token = _interim_folders.set(folders)
    try:
        yield
    finally:
        _interim_folders.reset(token)
        for folder in folders:
            fs, fs_path = _get_fs_and_path(spark, folder)
            fs.delete(fs_path, True)
            fs.cancelDeleteOnExit(fs_path)


def materialize_with_cleanup(
    spark: SparkSession, steps: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``steps`` and delete its intermediate tables."""
    path = _new_table_path(spark, purpose)
    with interim_tables(spark):
        return store(steps(), path)


def _new_table_path(spark: SparkSession, purpose: str) -> str:
    folder = create_work_folder(spark, purpose)
    _interim_folders.get([]).append(folder)
    return f"{folder}/rows"
