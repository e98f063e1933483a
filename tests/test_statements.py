"""Test that every job with a reference SQL statement returns the same result as that statement."""

from __future__ import annotations

import os

import pytest

from platewise.jobs import get_folder_jobs
from platewise.statements import has_statement
from tests.background import cases_in_background
from tests.comparison import assert_matches_statement
from tests.rows import write_tables

JOBS = {name: job for name, job in get_folder_jobs().items() if has_statement(name)}


@pytest.fixture(scope="module")
def compared(request, spark, messy_dir, tmp_path_factory):
    data_dirs = {
        "messy": messy_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
    if "TEST_DATA_DIR" in os.environ:
        data_dirs["sample"] = str(request.getfixturevalue("sample_root") / "sf0.01")

    def compare(name: str, data: str) -> None:
        if data not in data_dirs:
            pytest.skip("TEST_DATA_DIR is not set.")
        assert_matches_statement(
            JOBS[name](spark, data_dirs[data]), name, data_dirs[data]
        )

    with cases_in_background(
        request, "test_job_agrees_with_its_statement", compare
    ) as wait_for_case:
        yield wait_for_case


@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_agrees_with_its_statement(compared, name, data):
    compared(name=name, data=data)
