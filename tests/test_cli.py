"""The command-line job runner."""

import os
import tempfile

import pytest

from newsflow.__main__ import convert, job_functions, main
from tests.conftest import data_dir


def test_runs_a_job_with_parameters(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "top")
    assert main(["top_sources", data_dir("sf0.01"), "--set", "n=3", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 3


def test_parameter_conversion():
    jobs = job_functions()
    assert convert(jobs["search_page"], ["page=3", "keywords=none", "language=de"]) == {
        "page": 3, "keywords": None, "language": "de"}
    assert convert(jobs["topic_publish"], ["key_by_source=true"]) == {"key_by_source": True}
    with pytest.raises(SystemExit):
        convert(jobs["top_sources"], ["bogus=1"])
