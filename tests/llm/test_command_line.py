"""Test the command-line interface for the corpus queries."""

import pytest

from basketlens.llm.__main__ import QUERIES, main
from basketlens.llm.queries import benchmark_leaks
from tests.support import assert_rows_equal, collect_rows


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in QUERIES)


def test_writes_result_as_parquet(spark, small_sample, tmp_path):
    output_path = str(tmp_path / "leaks")
    main(["benchmark_leaks", "--tables", small_sample, "--output", output_path])
    assert_rows_equal(
        spark.read.parquet(output_path),
        collect_rows(benchmark_leaks(spark, small_sample)),
    )
