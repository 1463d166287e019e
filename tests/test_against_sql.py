"""Every job that has a SQL statement agrees with it on the small tables and on the odd rows."""

import os

import pytest

from repairlens import jobs
from repairlens.sql_statements import available, sql_statement
from tests.sqlcheck import duck, same_rows

NAMES = [n for n in available() if hasattr(jobs, n)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path, duck(path)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, dataset, name):
    path, con = dataset
    problems = same_rows(getattr(jobs, name)(spark, path), con, sql_statement(name))
    assert not problems, problems
