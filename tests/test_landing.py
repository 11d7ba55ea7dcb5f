"""Tests for landing and downstream jobs against a single-threaded reference implementation."""

import csv
import io
import re
import zipfile
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from basketlens.frames import create_local_df
from basketlens.plans.end_to_end import files_to_model
from basketlens.plans.landing import (
    export_file_choices,
    land_files,
    land_datasets,
    zip_csv_scan,
)
from basketlens.plans.staging import read_stage
from basketlens.schemas import DATASET_SCHEMAS, DOUBLE, INT, LINES_SCHEMA, SCHEMAS, TEXT
from basketlens.sources.downloads import CHUNK_BYTES, read_downloads, unpack_files
from basketlens.sources.records import split_records
from basketlens.sources.tables import open_tables
from tests.awkward import make_zip_archive
from tests.support import assert_rows_equal, collect_rows, run_sql, write_tables

parametrize_inputs = pytest.mark.parametrize("tables", ["awkward", "sample"])


def read_csv_members(
    path: str, content: bytes
) -> list[tuple[str | None, bytes]] | None:
    if not path.endswith(".zip"):
        return [(None, content)]
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return [
                (name, archive.read(name))
                for name in archive.namelist()
                if name[-4:] == ".csv"
            ]
    except zipfile.BadZipFile:
        return None


def parse_csv_records(content: bytes, columns: list[str]) -> list[tuple]:
    reader = csv.reader(filter(None, re.split("\r?\n", content.decode())))
    header = [name.lower() for name in next(reader, [])]
    return [
        tuple(dict(zip(header, row)).get(name) or None for name in columns)
        for row in reader
    ]


def expected_file_choices(folder: str) -> dict[tuple, tuple | None]:
    candidates = defaultdict(list)
    for file_id, export, dataset, path, content in run_sql(folder, "FROM source_files"):
        files, members = candidates[dataset, export], read_csv_members(path, content)
        if members is not None:
            files.append((not path.endswith(".zip"), file_id, members))
    return {
        export: min(files)[1:] if files else None
        for export, files in candidates.items()
    }


def expected_landed_records(folder: str) -> dict[str, list[tuple]]:
    records = {dataset: [] for dataset in DATASET_SCHEMAS}
    for (dataset, _), choice in expected_file_choices(folder).items():
        for _, content in choice[1] if choice else []:
            records[dataset] += parse_csv_records(
                content, DATASET_SCHEMAS[dataset].names
            )
    return records


def try_cast(text: str | None, data_type):
    try:
        return (
            None
            if text is None
            else {TEXT: str, INT: int, DOUBLE: float}[data_type](text)
        )
    except ValueError:
        return None


@parametrize_inputs
def test_landed_columns_are_profiled(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = []
    for dataset, rows in expected_landed_records(folder).items():
        for i, name in enumerate(DATASET_SCHEMAS[dataset].names):
            non_null = [row[i] for row in rows if row[i] is not None]
            counts = (
                len(rows),
                len(non_null),
                len(set(non_null)),
                sum(map(len, non_null)),
            )
            expected.append((dataset, name, *counts))
    assert_rows_equal(land_datasets(spark, folder), expected)


@parametrize_inputs
def test_archives_are_read_in_place(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = [
        (file_id, name, *record)
        for file_id, _, dataset, path, content in run_sql(folder, "FROM source_files")
        if dataset == "transaction_data" and path.endswith(".zip")
        for name, member in read_csv_members(path, content) or []
        for record in parse_csv_records(member, LINES_SCHEMA.names)
    ]
    assert expected
    assert_rows_equal(zip_csv_scan(spark, folder), expected)


@parametrize_inputs
def test_selects_preferred_file_or_null_per_export(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = [
        (*export, choice and choice[0])
        for export, choice in expected_file_choices(folder).items()
    ]
    assert None in [file_id for *_, file_id in expected]
    choices_df = export_file_choices(spark, folder)
    assert_rows_equal(choices_df.select("dataset", "export_id", "file_id"), expected)


@pytest.mark.parametrize("tables, runs", [("awkward", 2), ("sample", 1)])
def test_files_to_model_is_idempotent(spark, request, tmp_path, tables, runs):
    folder = request.getfixturevalue(tables)
    staged_tables = {
        dataset: [
            [
                try_cast(text, field.dataType)
                for text, field in zip(row, DATASET_SCHEMAS[dataset])
            ]
            for row in rows
        ]
        for dataset, rows in expected_landed_records(folder).items()
    }
    expected = run_sql(
        write_tables(tmp_path / "expected", **staged_tables),
        """SELECT day, campaign, count(*), sum(paid)::DOUBLE
        FROM attributed WHERE day IS NOT NULL GROUP BY ALL""",
    )
    for _ in range(runs):
        assert_rows_equal(
            files_to_model(spark, folder, str(tmp_path / "lake")), expected
        )
    product_ids = {row[0] for row in staged_tables["product"]} - {None}
    assert spark.table("prod.product").count() == len(product_ids)


def test_landing_from_directory_overwrites_previous_delivery(spark, tmp_path):
    def land_delivery(name: str, files: dict[str, bytes]) -> list[tuple]:
        for path, content in files.items():
            (tmp_path / name / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / name / path).write_bytes(content)
        land_files(read_downloads(spark, str(tmp_path / name)), str(tmp_path / "stage"))
        return sorted(
            collect_rows(read_stage(spark, str(tmp_path / "stage"))["coupon"])
        )

    header = "CAMPAIGN,coupon_upc,product_id\n"
    first_files = {
        "a/coupon.csv.zip": make_zip_archive({"coupon.csv": f"{header}1,zipped,p"}),
        "a/coupon.csv": f"{header}1,outdated,p".encode(),
        "b/coupon.csv/coupon.csv": f"{header}1,nested,p".encode(),
        "c/coupon.csv": f"{header}1,flat,p".encode(),
        "c/readme.txt": b"not a dataset",
    }
    assert land_delivery("first", first_files) == [
        (code, "p", "1") for code in ("flat", "nested", "zipped")
    ]
    assert land_delivery("second", {"coupon.csv": f"{header}2,new,".encode()}) == [
        ("new", None, "2")
    ]


def test_partial_delivery_preserves_other_datasets(spark, tmp_path, caplog):
    def land_delivery(dataset: str, partial: bool = False) -> int:
        files = [(1, 1, dataset, f"{dataset}.csv", b"product_id\np")]
        land_files(
            create_local_df(spark, files, SCHEMAS["source_files"]),
            str(tmp_path),
            partial,
        )
        return read_stage(spark, str(tmp_path))["coupon"].count()

    assert (land_delivery("coupon"), land_delivery("product", partial=True)) == (1, 1)
    assert "emptied" not in caplog.text
    assert (
        land_delivery("product") == 0 and "of coupon, so it is emptied" in caplog.text
    )


def test_numbers_with_type_suffix_are_invalid(spark, tmp_path):
    content = b"day,sales_value\n1,2d\n1,7f\n1,0.5\n1d,9"
    source = write_tables(
        tmp_path, source_files=[(1, 1, "transaction_data", "a.csv", content)]
    )
    assert_rows_equal(files_to_model(spark, source), [(1, None, 3, 0.5)])


def test_corrupt_archive_yields_all_records_or_none(spark, tmp_path):
    # Synthetic data: one archive truncated at every length and corrupted at every byte offset.
    archive = make_zip_archive({"coupon.csv": "coupon_upc\na\nb\n"})
    truncated = [archive[:length] for length in range(len(archive))]
    corrupted = [
        archive[:offset] + bytes([archive[offset] ^ mask]) + archive[offset + 1 :]
        for offset in range(len(archive))
        for mask in (0x01, 0x04, 0xFF)
    ]
    files = [
        (n, n, "coupon", "coupon.csv.zip", data)
        for n, data in enumerate(truncated + corrupted)
    ]
    chunks_df = unpack_files(
        open_tables(spark, write_tables(tmp_path, source_files=files))["source_files"]
    )
    assert chunks_df.select("file_id").distinct().count() == len(files)
    assert_rows_equal(
        chunks_df.select("file_text").distinct(), [(None,), ("coupon_upc\na\nb\n",)]
    )


def test_large_archive_is_chunked_and_parsed_in_parallel(spark, tmp_path):
    count = CHUNK_BYTES // 150
    text = "coupon_upc,product_id\r\n" + "".join(
        f"{n},{'é' * 100}\r\n" for n in range(count)
    )
    file = (1, 1, "coupon", "coupon.csv.zip", make_zip_archive({"coupon.csv": text}))
    chunks_df = unpack_files(
        open_tables(spark, write_tables(tmp_path, source_files=[file]))["source_files"]
    )
    assert chunks_df.dropna(subset="file_text").count() == 2

    records = collect_rows(
        split_records(chunks_df).select("fields", spark_partition_id())
    )
    assert sorted(int(fields[0]) for fields, _ in records) == list(range(count))
    assert {fields[1] for fields, _ in records} == {"é" * 100}
    assert len({partition_id for _, partition_id in records}) >= 8
