"""Every job agrees with its DuckDB reference query on real and deliberately odd tables."""

import os

import pytest

from funnelscope import jobs
from funnelscope.reference_sql import reference_sql
from tests.compare import diff, duckdb_over, rows_of_spark, rows_of_sql

NAMES = sorted(reference_sql())
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duckdb_over(os.path.join(data_root, f)) for f in FOLDERS}


def test_every_reference_query_has_a_job():
    missing = [n for n in NAMES if not hasattr(jobs, n)]
    assert not missing


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, connections, folder, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, folder))
    got = rows_of_spark(df)
    want = rows_of_sql(connections[folder], reference_sql()[name], df.columns)
    problems = diff(got, want)
    assert not problems, "\n".join(problems)
