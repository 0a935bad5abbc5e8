"""Tests for the corpus job CLI."""

from skyledger.llm import jobs
from skyledger.llm.__main__ import main
from tests.support import assert_same_rows


def test_writes_job_output_as_parquet(spark, data_dirs, tmp_path):
    main(["scan_for_secrets", data_dirs["small"], f"{tmp_path}/found"])
    expected = jobs.scan_for_secrets(spark, data_dirs["small"])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/found"), expected)
