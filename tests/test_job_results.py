"""Tests that each job with a reference SQL statement returns the same rows as that statement."""

import re

import pytest

from tests import samples
from tests.comparison import assert_matches_sql, get_physical_plan
from tillflow.jobs import JOBS
from tillflow.schemas import TABLES
from tillflow.specs import get_job_statements

STATEMENTS = get_job_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_standard_tables(spark, tables, name):
    data_dir = str(tables / "sf0.001")
    assert_matches_sql(JOBS[name](spark, data_dir), STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    result = JOBS[name](spark, awkward_dir)
    assert_matches_sql(result, STATEMENTS[name], awkward_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_on_empty_tables(spark, tmp_path, name):
    for table in TABLES:
        samples.add_file(tmp_path, table, [])
    assert JOBS[name](spark, str(tmp_path)).collect() == []
