"""Extract CSV text from zipped or uncompressed downloads on the executors."""

import io
import logging
import lzma
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from basketlens.schemas import BIGINT, BOOLEAN, TEXT, build_schema

ARCHIVE_SUFFIX = ".zip"
CHUNK_BYTES = 1024 * 1024

# Download paths end in x.csv.zip, x.csv/x.csv or x.csv, where x is the dataset name.
DOWNLOAD_PATH_PATTERN = r"\A(.*?)/([^/]+)\.csv(?:\.zip|/\2\.csv)?\z"

CHUNKS_SCHEMA = build_schema(
    file_id=BIGINT,
    export_id=BIGINT,
    dataset=TEXT,
    file_path=TEXT,
    readable=BOOLEAN,
    member_name=TEXT,
    file_text=TEXT,
)

# Errors raised by truncated, corrupt or encrypted archives, or by unsupported compression.
ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the downloads under ``folder`` as a ``source_files`` table.

    Files with the same dataset and directory are alternative formats of the same export. Spark
    loads each file as a single value, so it must be smaller than 2 GB.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    directory, dataset = (
        regexp_extract("path", DOWNLOAD_PATH_PATTERN, group) for group in (1, 2)
    )
    return files_df.where(col("path").rlike(DOWNLOAD_PATH_PATTERN)).select(
        xxhash64("path").alias("file_id"),
        xxhash64(directory, dataset).alias("export_id"),
        dataset.alias("dataset"),
        col("path").alias("file_path"),
        col("content").alias("file_bytes"),
    )


def is_archive() -> Column:
    """Return a predicate that is true when ``file_path`` has the ZIP suffix."""
    return col("file_path").endswith(ARCHIVE_SUFFIX)


def unpack_files(source_files_df: DataFrame) -> DataFrame:
    """Expand each file into one ``readable`` status row plus one row per ``file_text`` chunk.

    Each CSV file or archive member is streamed in chunks of about 1 MB, each prefixed with the
    header, so the decompressed file never has to fit in memory. An unreadable archive is logged
    and produces no chunks, even for members that are intact.
    """
    arrow_schema = to_arrow_schema(CHUNKS_SCHEMA)

    def unpack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            for row in _iter_file_rows(file):
                buffer.append(row)
                buffer_size += len(row.get("file_text", ""))
                if buffer_size >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return source_files_df.mapInArrow(unpack_partition, CHUNKS_SCHEMA)


def _iter_file_rows(file: dict) -> Iterator[dict]:
    content = io.BytesIO(file.pop("file_bytes"))
    if file["file_path"].endswith(ARCHIVE_SUFFIX):
        file["readable"] = _is_readable(file["file_path"], content)
        members = _iter_csv_members(content) if file["readable"] else []
    else:
        file["readable"] = True
        members = [(None, content)]
    yield file
    for name, stream in members:
        for chunk in _iter_chunks(stream):
            yield file | {"member_name": name, "file_text": chunk}


def _iter_csv_members(content: IO[bytes]) -> Iterator[tuple[str, IO[bytes]]]:
    with zipfile.ZipFile(content) as archive:
        for member in archive.infolist():
            if member.filename.endswith(".csv"):
                with archive.open(member) as stream:
                    yield member.filename, stream


def _is_readable(path: str, content: IO[bytes]) -> bool:
    try:
        for _, stream in _iter_csv_members(content):
            while stream.read(CHUNK_BYTES):
                pass
    except ARCHIVE_ERRORS as error:
        logging.getLogger(__name__).warning(
            "Skipping unreadable archive %s: %s", path, error
        )
        return False
    return True


def _iter_chunks(stream: IO[bytes]) -> Iterator[str]:
    header = next((line for line in stream if line not in (b"\n", b"\r\n")), b"")
    while body := stream.read(CHUNK_BYTES):
        yield (header + body + stream.readline()).decode(errors="replace")
